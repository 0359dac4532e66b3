"""Fact data stored once in query-optimized formats: catalog tables, parsed model payloads, daily bitmaps
and an archive tier."""
