"""Intermediate transformations between the raw fact tables and the reports, each exposed as its own table."""
