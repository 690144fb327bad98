"""Online-retail invoice lines: integrity checks, quality rules, cleansing and reports."""
