"""Airports, planes and flights: quality audit, cleansing, the flight star and its reports."""
