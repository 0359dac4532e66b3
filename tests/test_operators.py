"""Tests that the skew-resistant operators match their built-in Spark equivalents."""

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F

from lotgauge.operators import ordered
from lotgauge.operators.joins import (
    bloom_semi_join,
    skew_aware_join,
    bloom_prefilter,
    bloom_anti_join,
)
from lotgauge.operators.quantiles import exact_percentiles
from lotgauge.operators.reshape import repeat_rows, create_local_df
from tests.support import assert_same_rows, collect_dicts, values

EDGE_KEYS = [-(2**63), -65, -64, -1, 0, 1, 63, 64, 2**63 - 1]


def keys(spark, column, key_values):
    return create_local_df(spark, [(key,) for key in key_values], f"{column} bigint")


@pytest.mark.parametrize("block_size", [1, 7, 1000])
def test_scan_in_blocks_matches_window_functions(spark, block_size):
    df = spark.range(300).selectExpr(
        "id", "least(id % 5, 2) AS key", "if(hash(id) % 4 = 0, id % 9, NULL) AS value"
    )
    value = F.col("value")
    window = Window.partitionBy("key").orderBy("id")
    preceding_window = window.rowsBetween(Window.unboundedPreceding, -1)
    following_window = window.rowsBetween(1, Window.unboundedFollowing)
    cases = {
        "rank": (ordered.rank(), F.rank().over(window)),
        "sum_before": (
            ordered.sum_before(value),
            F.coalesce(F.sum(value).over(preceding_window), F.lit(0)),
        ),
        "group_sum": (
            ordered.group_sum(value),
            F.sum(value).over(Window.partitionBy("key")),
        ),
        "previous": (
            ordered.previous(value),
            F.last(value, True).over(preceding_window),
        ),
        "following": (
            ordered.following(value),
            F.first(value, True).over(following_window),
        ),
    }
    scans = {name: scan for name, (scan, _) in cases.items()}
    actual_df = ordered.scan_in_blocks(
        df, ["key"], [F.col("id")], F.expr(f"id DIV {block_size}"), **scans
    )
    expected_df = df.withColumns({name: column for name, (_, column) in cases.items()})
    assert values(actual_df, *expected_df.columns) == values(
        expected_df, *expected_df.columns
    )


def test_exact_percentiles_match_builtin_percentile(spark):
    df = spark.range(2000).selectExpr(
        "bit_count(id) AS key", "if(id % 3 = 0, 0, pow(hash(id) % 50, 5) / 1e4) AS x"
    )
    quantiles = {"least": 0.0, "p05": 0.05, "p50": 0.5, "p95": 0.95, "greatest": 1.0}
    builtin_aggs = (
        F.percentile("x", quantile).alias(name) for name, quantile in quantiles.items()
    )
    expected_df = df.groupBy("key").agg(F.count("*").alias("row_count"), *builtin_aggs)
    assert_same_rows(
        collect_dicts(exact_percentiles(df, ["key"], "x", quantiles)),
        collect_dicts(expected_df),
    )


@pytest.mark.parametrize("how", ["inner", "left", "left_semi", "left_anti"])
def test_skew_aware_join_matches_builtin_join(spark, how):
    df = keys(spark, "key", EDGE_KEYS * 2)
    lookup_df = keys(spark, "key", EDGE_KEYS[::2]).selectExpr("*", "key % 7 AS x")
    expected_df = df.join(lookup_df, "key", how)
    assert values(
        skew_aware_join(df, lookup_df, "key", how=how), *expected_df.columns
    ) == values(expected_df, *expected_df.columns)


def test_bloom_prefilter_has_no_false_negatives_even_when_undersized(spark):
    df = spark.range(-2000, 2000)
    keys_df = spark.range(-2000, 2000, 10)
    assert values(bloom_prefilter(df, "id", keys_df), "id") == list(
        range(-2000, 2000, 10)
    )
    passed, rejected = (
        values(bloom_prefilter(df, "id", keys_df, how, words=16), "id")
        for how in ("left_semi", "left_anti")
    )
    assert set(range(-2000, 2000, 10)) < set(passed) and sorted(
        passed + rejected
    ) == list(range(-2000, 2000))


def test_bloom_semi_and_anti_joins_are_exact_complements(spark):
    df = keys(spark, "key", [*EDGE_KEYS, *EDGE_KEYS, None])
    keys_df = keys(spark, "key", [*EDGE_KEYS[::2], None] * 2)
    assert values(bloom_semi_join(df, keys_df, "key"), "key") == sorted(
        EDGE_KEYS[::2] * 2
    )
    assert [
        row.key for row in bloom_anti_join(df, keys_df, "key").orderBy("key").collect()
    ] == [
        None,
        *sorted(EDGE_KEYS[1::2] * 2),
    ]


def test_repeat_rows_returns_exact_counts_across_chunk_boundaries(spark):
    counts = [1, 2, 3, 131_072, 131_073, 300_001]
    repeated_df = repeat_rows(
        keys(spark, "n", counts).withColumn("times", F.col("n")), "times", chunk=2
    )
    assert values(repeated_df.groupBy("n").count(), "n", "count") == [
        (count, count) for count in counts
    ]
