"""Structured Streaming jobs that process the input tables incrementally.

Rows can arrive weeks late and must not be dropped, so no job uses a watermark. Running aggregates are kept in Spark's
state store, with map-side partial aggregation reducing hot keys. Jobs that need row-level state persist it in tables
instead, where hot keys can be split and history uses storage rather than executor disk.

Each named job processes all available files and returns its output table. Given the same ``output_dir``, the next
call resumes from where the previous run finished or was interrupted.
"""
