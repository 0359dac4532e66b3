"""Helpers for rows with a duplicate or null ``doc_id``.

Operators are keyed by id, which avoids shuffling nearly all of the text. Rows without a unique id are handled
separately, based on their content.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lotgauge.operators.joins import bloom_semi_join
from lotgauge.sources.scratch import materialize


def find_duplicate_ids(docs: DataFrame) -> DataFrame:
    """Return a materialized DataFrame of the ``doc_id`` values that occur more than once."""
    return materialize(
        docs.groupBy("doc_id").count().filter("count > 1").select("doc_id")
    )


def filter_ambiguous_rows(docs: DataFrame, duplicate_ids: DataFrame) -> DataFrame:
    """Return the rows whose ``doc_id`` is in ``duplicate_ids`` or is null."""
    return bloom_semi_join(docs, duplicate_ids, "doc_id").union(
        docs.filter(F.isnull("doc_id"))
    )


def deduplicate_by_key(docs: DataFrame, key: Column) -> DataFrame:
    """Return one row per ``key`` as the struct ``row``, chosen by smallest content hash with map-side aggregation."""
    keyed = docs.select(key.alias("key"), F.struct("*").alias("row"))
    return keyed.groupBy("key").agg(
        F.min_by("row", F.xxhash64(F.to_json("row"))).alias("row")
    )
