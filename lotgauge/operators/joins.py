"""Joins between fact tables and tables aggregated to one or a few rows per key."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Maximum number of 64-bit words in a Bloom filter: 16 MB including word indices, regardless of the number of keys.
BLOOM_FILTER_WORDS = 2**20

_JOIN_KEY = "_join_key"


def skew_aware_join(
    df: DataFrame, lookup_df: DataFrame, *keys: str, how: str = "inner"
) -> DataFrame:
    """Join on keys that may be skewed in ``df``. The first key must have the same type on both sides.

    Adaptive query execution (AQE) splits a skewed join partition only if both sides come directly from a shuffle and
    no downstream operator relies on the join's partitioning. A side that was just aggregated by the key violates the
    first condition, and grouping by the key afterwards violates the second. Joining on the key's bitwise complement
    matches the same rows and satisfies both, at the cost of one extra shuffle of the small side. For a non-integer
    key, adding its hash to the join keys has the same effect.
    """
    key, *extra_keys = keys
    if dict(lookup_df.dtypes)[key] in ("int", "bigint"):
        derived_key = F.bitwise_not(key)
        right = lookup_df.withColumn(_JOIN_KEY, derived_key).drop(key)
    else:
        derived_key, extra_keys = F.xxhash64(key), keys
        right = lookup_df.withColumn(_JOIN_KEY, derived_key)
    return (
        df.withColumn(_JOIN_KEY, derived_key)
        .join(right, [_JOIN_KEY, *extra_keys], how)
        .drop(_JOIN_KEY)
    )


def bloom_prefilter(
    df: DataFrame,
    key: str,
    keys_df: DataFrame,
    how: str = "left_semi",
    words: int = BLOOM_FILTER_WORDS,
) -> DataFrame:
    """Return the rows whose integer ``key`` may be in the single-column ``keys_df``, without shuffling ``df``.

    The keys are broadcast as a fixed-size Bloom filter in which each key sets four bits of one word. There are no
    false negatives, but false positives increase as the filter fills, so an exact join must follow. With
    ``how="left_anti"``, return the remaining rows, which definitely have no match.
    """

    def build_word_and_mask_sql(column: str) -> tuple[str, str]:
        hash_sql = f"xxhash64(bigint(`{column}`))"
        mask = " | ".join(
            f"shiftleft(1L, int(shiftright({hash_sql}, {shift}) & 63))"
            for shift in (40, 46, 52, 58)
        )
        return f"pmod({hash_sql}, {words})", f"({mask})"

    word_index, mask = build_word_and_mask_sql(*keys_df.columns)
    bloom = keys_df.groupBy(F.expr(word_index).alias("_filter_word")).agg(
        F.expr(f"bit_or({mask})").alias("_filter_bits")
    )
    word_index, mask = map(F.expr, build_word_and_mask_sql(key))
    might_contain = (word_index == bloom["_filter_word"]) & (
        bloom["_filter_bits"].bitwiseAND(mask) == mask
    )
    return df.join(F.broadcast(bloom), might_contain, how)


def bloom_semi_join(df: DataFrame, include_df: DataFrame, key: str) -> DataFrame:
    """Return the rows whose integer ``key`` is in ``include_df``, without shuffling wide rows that cannot match.

    ``include_df`` is scanned twice, so it should be materialized or cheap to compute.
    """
    keys_df = include_df.select(key)
    return _exact_key_join(bloom_prefilter(df, key, keys_df), key, keys_df, "left_semi")


def bloom_anti_join(df: DataFrame, exclude_df: DataFrame, key: str) -> DataFrame:
    """Return the rows whose integer ``key`` is not in ``exclude_df``.

    Scans ``df`` twice and shuffles only the rows that match the Bloom filter.
    """
    keys_df = exclude_df.select(key)
    candidates = bloom_prefilter(df, key, keys_df)
    return bloom_prefilter(df, key, keys_df, "left_anti").union(
        _exact_key_join(candidates, key, keys_df, "left_anti")
    )


def prefilter_scores_by_sales(score_fact: DataFrame, sales: DataFrame) -> DataFrame:
    """Drop most score rows for lots that are not in ``sales``, before their responses are parsed.

    A report covering a few months needs only a fraction of the responses, and parsing them dominates its cost. The
    join after the aggregation removes the Bloom filter's false positives.
    """
    return bloom_prefilter(score_fact, "lot", sales.select("lot_nbr"))


def _exact_key_join(df: DataFrame, key: str, keys_df: DataFrame, how: str) -> DataFrame:
    complements = keys_df.distinct().select(F.bitwise_not(key).alias(_JOIN_KEY))
    return df.join(complements, F.bitwise_not(key) == complements[_JOIN_KEY], how)
