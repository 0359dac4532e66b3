"""Exact order statistics without collecting a group's values in a single task."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lotgauge.functions.numbers import magnitude_bucket
from lotgauge.operators import ordered


def rank_distinct_values(
    df: DataFrame, keys: Sequence[str], value_col: str, *aggregates: Column
) -> DataFrame:
    """Return one row per group and distinct non-null value, with any additional ``aggregates`` of its rows.

    ``copies`` is the value's frequency, ``smaller`` is the number of rows in the group with a smaller value, and
    ``total`` is the group's row count.
    """
    value_counts = df.groupBy(*keys, value_col).agg(
        F.count("*").alias("copies"), *aggregates
    )
    return ordered.scan_in_blocks(
        value_counts,
        keys,
        [F.col(value_col)],
        magnitude_bucket(F.col(value_col)),
        smaller=ordered.sum_before(F.col("copies")),
        total=ordered.group_sum(F.col("copies")),
    )


def exact_percentiles(
    df: DataFrame, keys: Sequence[str], value_col: str, quantiles: Mapping[str, float]
) -> DataFrame:
    """Return each group's ``row_count`` and one column per quantile, interpolated like Spark's ``percentile``.

    Unlike the built-in, this does not hold all of a group's distinct values in one task's memory.
    """

    def value_at(position: Column) -> Column:
        return F.max(F.when(F.col("smaller") <= position, F.col(value_col)))

    def interpolate_percentile(quantile: float) -> Column:
        position = (F.col("total") - 1) * quantile
        lower = value_at(F.floor(position))
        upper = value_at(F.ceil(position))
        return lower + (upper - lower) * F.max(position - F.floor(position))

    percentiles = [
        interpolate_percentile(quantile).alias(name)
        for name, quantile in quantiles.items()
    ]
    return (
        rank_distinct_values(df, keys, value_col)
        .groupBy(*keys)
        .agg(F.max("total").alias("row_count"), *percentiles)
    )
