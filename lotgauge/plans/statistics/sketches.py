"""Approximate aggregations using bounded-size sketches, where exact results would shuffle one row per lot."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lotgauge.functions.errors import relative_error, row_count
from lotgauge.functions.periods import month_start, week_start
from lotgauge.operators.reshape import explode_mappings
from lotgauge.operators.sales import get_segment_sales
from lotgauge.plans.warehouse.scans import scan_estimator_values
from lotgauge.sources.scratch import TRIAL_RUN, resolve_output_dir
from lotgauge.sources.store import StoredTable
from lotgauge.sources.tables import read_table

# 2^14 HyperLogLog registers: about 8 kB per sketch and a standard error of 0.8%.
HLL_BITS = 14

# The quantile rank error is at most 1/2000 of the row count.
QUANTILE_ACCURACY = 2000
QUANTILES = {"p50": 0.5, "p90": 0.9, "p99": 0.99}

HEAVY_HITTER_SHARE = 0.001


def build_daily_sketches(lot_fact: DataFrame) -> DataFrame:
    """Compute the row count and a mergeable HyperLogLog sketch of lots per segment and sale date."""
    sketch = F.hll_sketch_agg("lot_nbr", HLL_BITS)
    return (
        get_segment_sales(lot_fact)
        .groupBy("segment", "inv_dt")
        .agg(row_count(), sketch.alias("lots"))
    )


def estimate_units_by_grain(sketches: DataFrame) -> DataFrame:
    """Estimate distinct lots per week, per month and overall from any date range of ``build_daily_sketches`` output."""
    grains = explode_mappings(
        [
            {"grain": "week", "start_dt": week_start("inv_dt")},
            {"grain": "month", "start_dt": month_start("inv_dt")},
            {"grain": "all", "start_dt": None},
        ]
    )
    totals = (
        sketches.select("*", grains)
        .groupBy("segment", "grain", "start_dt")
        .agg(
            F.sum("row_count").alias("row_count"),
            F.hll_sketch_estimate(F.hll_union_agg("lots")).alias("units_sold"),
            F.min("inv_dt").alias("first_day"),
        )
    )
    return totals.withColumn("start_dt", F.coalesce("start_dt", "first_day")).drop(
        "first_day"
    )


def compute_monthly_quantiles(estimator_values: DataFrame) -> DataFrame:
    """Compute approximate monthly quantiles of absolute relative error from ``get_estimator_values`` output."""
    quantiles = F.percentile_approx(
        F.abs(relative_error("value")), list(QUANTILES.values()), QUANTILE_ACCURACY
    )
    return estimator_values.groupBy("segment", "estimator", "sale_month").agg(
        row_count(),
        *(quantiles[index].alias(name) for index, name in enumerate(QUANTILES)),
    )


def find_heavy_hitter_lots(
    score_fact: DataFrame, min_share: float = HEAVY_HITTER_SHARE
) -> DataFrame:
    """Find every lot with at least ``min_share`` of all score records, and none below half that, in a single pass.

    A frequent-items sketch with m counters has a guaranteed error bound of 3.5 / m of the row count. With
    20 / min_share counters, the error is under a quarter of ``min_share``, so the cutoff is three quarters of it.
    Per-task sketches are merged in a two-level tree aggregation so that no single task reads them all.
    """
    num_counters = round(20 / min_share)
    top_k = round(2 / min_share)
    partial_sketches = score_fact.groupBy(
        (F.spark_partition_id() % 256).alias("branch")
    ).agg(
        F.expr(f"approx_top_k_accumulate(lot, {num_counters}) AS sketch"),
        F.count("*").alias("total"),
    )
    # Group by a constant so that empty tasks do not emit a sketch without an item type, which Spark cannot merge.
    merged = partial_sketches.groupBy(F.lit("all")).agg(
        F.expr(f"approx_top_k_combine(sketch, {num_counters}) AS sketch"),
        F.sum("total").alias("total"),
    )
    top_lots = merged.selectExpr(
        f"inline(approx_top_k_estimate(sketch, {top_k})) AS (lot, scorings)", "total"
    )
    return top_lots.filter(F.col("scorings") >= F.col("total") * (0.75 * min_share))


def approx_units_sold(
    spark: SparkSession, data_dir: str, output_dir: str = TRIAL_RUN
) -> DataFrame:
    """Write one sketch per segment and day, then use them to estimate lots sold per week, per month and overall."""
    sketch_table = StoredTable(
        spark, resolve_output_dir(spark, output_dir), "daily_lot_sketches"
    )
    sketch_table.replace(build_daily_sketches(read_table(spark, data_dir, "lot_fact")))
    return estimate_units_by_grain(sketch_table.read())


def approx_error_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the median and tail quantiles of each estimator's absolute percentage error per segment and month."""
    return compute_monthly_quantiles(scan_estimator_values(spark, data_dir))


def approx_rescored_lots(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find lots that account for at least 0.1% of all score records, without an exact count per lot."""
    return find_heavy_hitter_lots(read_table(spark, data_dir, "score_fact"))
