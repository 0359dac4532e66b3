"""Detection of stale partitions in a stored copy of a table."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def find_changed_partitions(
    source_df: DataFrame,
    target_df: DataFrame,
    partition_column: str,
    compare_columns: Sequence[str] = (),
) -> list[str]:
    """Return the ``partition_column`` values for which the tables differ in row count or in ``compare_columns``.

    Row hashes are summed map-side, so no input rows are shuffled. The result is bounded by the number of date partitions.
    """
    # xxhash64 skips nulls, so also hash the null flags to detect a value that moves to an adjacent column.
    row_hash = F.xxhash64(
        F.lit(0), *compare_columns, *map(F.isnull, compare_columns)
    ).cast("decimal(28,0)")

    def select_signed_hashes(df: DataFrame, sign: int) -> DataFrame:
        return df.select(
            F.col(partition_column).cast("string"),
            F.lit(sign).alias("rows"),
            (row_hash * sign).alias("digest"),
        )

    diffs = (
        select_signed_hashes(source_df, 1)
        .union(select_signed_hashes(target_df, -1))
        .groupBy(partition_column)
        .sum("rows", "digest")
    )
    return sorted(
        partition
        for partition, count_diff, hash_diff in diffs.collect()
        if count_diff or hash_diff
    )
