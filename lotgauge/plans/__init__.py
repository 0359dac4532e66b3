"""Batch queries and jobs, grouped by topic.

Each module defines DataFrame transformations, each paired with a named query that takes ``(spark, data_dir)``
and applies it to the tables in that directory. Each topic's ``sql`` module provides equivalent DuckDB queries,
which the tests use as reference implementations.
"""
