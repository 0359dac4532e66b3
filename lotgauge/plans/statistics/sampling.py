"""Sampling and resampling of lots.

Randomness comes from a seeded hash of the lot, so samples are deterministic regardless of row order, partitioning
or task retries after executor loss.
"""

from __future__ import annotations

import math
from datetime import date
from itertools import accumulate

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from lotgauge.functions.errors import as_double
from lotgauge.functions.periods import DEFAULT_RUN_DATE, past_month
from lotgauge.operators.sales import get_segment_sales
from lotgauge.plans.warehouse.scans import scan_scored_sales
from lotgauge.sources.tables import read_table

SAMPLE_SIZE = 50
NUM_RESAMPLES = 256


def stratified_sample(
    lot_fact: DataFrame, sample_size: int = SAMPLE_SIZE, seed: int = 1
) -> DataFrame:
    """Uniformly sample up to ``sample_size`` lots per segment and loss type, and include their sampling ``weight``."""
    stratum_keys = ["segment", "loss_type_cd"]
    lots = get_segment_sales(lot_fact).select(*stratum_keys, "lot_nbr").distinct()
    # Spark pushes the limit down to each map task, so the window only receives each task's top-ranked rows.
    window = Window.partitionBy(*stratum_keys).orderBy(
        F.xxhash64(F.lit(seed), *stratum_keys, "lot_nbr"), "lot_nbr"
    )
    sampled_lots = lots.withColumn("pick", F.row_number().over(window)).filter(
        F.col("pick") <= sample_size
    )
    stratum_sizes = lots.groupBy(*stratum_keys).agg(F.count("lot_nbr").alias("lots"))
    return (
        sampled_lots.unionByName(stratum_sizes, allowMissingColumns=True)
        .groupBy(*stratum_keys)
        .agg(
            F.max("lots").alias("lots"),
            F.count("pick").alias("sampled"),
            (F.max("lots") / F.count("pick")).alias("weight"),
            F.sort_array(F.collect_list("lot_nbr")).alias("sample_lots"),
        )
    )


def bootstrap(
    sales: DataFrame, num_resamples: int = NUM_RESAMPLES, seed: int = 1
) -> DataFrame:
    """Compute the mean error, its standard error and 95% confidence interval per segment from ``get_scored_sales``.

    Uses a Poisson bootstrap: each resample includes each whole lot a Poisson(1) number of times. Lots are drawn
    independently, so all resamples are aggregated map-side in a single pass. Resample 0 is the original data.
    """
    lot_totals = sales.groupBy("segment", "lot_nbr").agg(
        F.sum(as_double("estimate")).alias("estimate"),
        F.sum(as_double("price")).alias("price"),
    )
    # Repartition explicitly: AQE sizes partitions from the small input and cannot anticipate the explode below.
    repartitioned = lot_totals.repartition(
        sales.sparkSession.sparkContext.defaultParallelism, "lot_nbr"
    )
    draws = (
        repartitioned.selectExpr(
            "*", f"explode(sequence(0, {num_resamples})) AS resample"
        )
        .withColumn(
            "chance",
            F.shiftrightunsigned(F.xxhash64(F.lit(seed), "lot_nbr", "resample"), 11)
            / 2.0**53,
        )
        .withColumn(
            "times",
            F.when(F.col("resample") == 0, 1).otherwise(_poisson_inverse_cdf("chance")),
        )
    )
    errors = draws.groupBy("segment", "resample").agg(
        F.count("*").alias("lots"),
        F.expr("try_divide(sum(times * estimate), sum(times * price)) - 1 AS error"),
    )
    resampled_error = F.when(F.col("resample") > 0, F.col("error"))
    return errors.groupBy("segment").agg(
        F.max("lots").alias("lots"),
        F.min_by("error", "resample").alias("mean_err_pct"),
        F.stddev_samp(resampled_error).alias("std_error"),
        F.percentile(resampled_error, 0.025).alias("ci_low"),
        F.percentile(resampled_error, 0.975).alias("ci_high"),
    )


def _poisson_inverse_cdf(uniform_col: str) -> Column:
    """Map a uniform variate to a Poisson(1) count, capped at 18 as the remaining tail is below double precision."""
    cdf = accumulate(math.exp(-1) / math.factorial(count) for count in range(18))
    branches = (
        f"WHEN {uniform_col} < {bound!r}D THEN {count}"
        for count, bound in enumerate(cdf)
    )
    return F.expr(f"CASE {' '.join(branches)} ELSE 18 END")


def review_sample(spark: SparkSession, data_dir: str, seed: int = 1) -> DataFrame:
    """Draw a reproducible sample of lots per segment and loss type for manual review, with sampling weights."""
    return stratified_sample(read_table(spark, data_dir, "lot_fact"), seed=seed)


def bootstrap_mean_error(
    spark: SparkSession, data_dir: str, run_date: date = DEFAULT_RUN_DATE
) -> DataFrame:
    """Compute a 95% confidence interval for last month's AI mean error, to distinguish a real breach from noise."""
    return bootstrap(scan_scored_sales(spark, data_dir, within=past_month(run_date)))
