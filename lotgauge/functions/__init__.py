"""Column expressions for row-level business rules and numeric operations."""
