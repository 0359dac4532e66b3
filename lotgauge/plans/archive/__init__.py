"""Queries over the workbook archive: file listings, sheets, dashboard data and alert history."""
