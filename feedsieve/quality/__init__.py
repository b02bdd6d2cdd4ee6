"""Read-only data quality reports on deliveries, staged rows, master data and posted invoices."""
