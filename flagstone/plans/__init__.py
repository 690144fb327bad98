"""Concrete jobs and reports, one subpackage per dataset."""
