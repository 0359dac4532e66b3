"""Bottom-k selection over a small number of very large groups."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

# Each group is pre-aggregated in this many buckets before the final merge in a single task.
_MERGE_BUCKETS = 64


def bottom_k_per_group(df: DataFrame, keys: Sequence[str], k: int) -> DataFrame:
    """Return the ``k`` smallest rows per group, sorted by the non-key columns in order, with a 1-based ``place``.

    Each task shuffles only its local bottom k. These are merged in two stages, so the final task for a group reads a
    bounded number of lists regardless of the number of input tasks.
    """
    order_cols = [name for name in df.columns if name not in keys]
    bucketed = df.withColumn("share", F.spark_partition_id() % _MERGE_BUCKETS)
    rank = F.row_number().over(Window.partitionBy(*keys, "share").orderBy(*order_cols))
    candidates = bucketed.withColumn("place", rank).filter(F.col("place") <= k)
    partials = candidates.groupBy(*keys, "share").agg(
        F.collect_list(F.struct(*order_cols)).alias("rows")
    )
    merged = partials.groupBy(*keys).agg(
        F.slice(F.sort_array(F.flatten(F.collect_list("rows"))), 1, k).alias("rows")
    )
    return merged.select(*keys, F.posexplode("rows")).select(
        *keys, "col.*", (F.col("pos") + 1).alias("place")
    )
