"""Incremental updates of stored tables from corrections and new scorings, without a full rebuild."""
