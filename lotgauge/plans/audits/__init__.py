"""Data quality checks on inputs and reports for missing, duplicate, malformed, late or drifting data."""
