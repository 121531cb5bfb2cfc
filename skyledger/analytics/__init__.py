"""Reports for dashboards and analysts, implemented as functions of raw rows or payloads."""
