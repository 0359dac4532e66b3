"""Data quality checks for the lot feed, to run before relying on a report."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lotgauge.functions.buckets import make_bucket
from lotgauge.functions.gates import SEGMENTS
from lotgauge.functions.periods import (
    DEFAULT_RUN_DATE,
    DateRange,
    month_start,
    past_month,
)
from lotgauge.operators.joins import skew_aware_join
from lotgauge.operators.reshape import unpivot_features, explode_mappings
from lotgauge.operators.sales import add_sale_columns, get_segment_sales
from lotgauge.sources.tables import LOT_COLUMNS, read_table

DRIFT_FEATURES = (
    "seller_parent_company",
    "lot_type_cd",
    "loss_type_cd",
    "lot_make_cd",
    "sales_title_grp_long_desc",
)
BASELINE_MONTHS = 12


def find_duplicate_lots(lot_fact: DataFrame) -> DataFrame:
    """Classify lots with multiple rows as an exact 'repeat', a 'resale' on another day, or a same-day 'conflict'."""
    duplicate_keys = (
        lot_fact.groupBy("lot_nbr").count().filter("count > 1").select("lot_nbr")
    )
    versions = add_sale_columns(
        skew_aware_join(lot_fact, duplicate_keys, "lot_nbr")
        .groupBy(*LOT_COLUMNS)
        .count()
    )
    segment_count_sql = " + ".join(
        f"max(if(segment = '{segment}', 1L, 0L))" for segment in SEGMENTS
    )
    lot_stats = versions.groupBy("lot_nbr").agg(
        F.sum("count").alias("row_count"),
        F.count("*").alias("distinct_rows"),
        F.count_distinct("inv_dt").alias("sale_dates"),
        F.min("inv_dt").alias("first_dt"),
        F.max("inv_dt").alias("last_dt"),
        F.expr(segment_count_sql).alias("segments"),
        (F.max("price") - F.min("price")).alias("price_spread"),
    )
    kind = "CASE WHEN distinct_rows = 1 THEN 'repeat' WHEN distinct_rows > sale_dates THEN 'conflict' ELSE 'resale' END"
    return lot_stats.withColumn("kind", F.expr(kind))


def profile_columns(lot_fact: DataFrame) -> DataFrame:
    """Compute the null count, exact distinct count and top value frequency per sale month and column."""
    cells = explode_mappings(
        {"column_name": name, "value": F.col(name).cast("string")}
        for name in LOT_COLUMNS
    )
    value_counts = (
        lot_fact.select(month_start("inv_dt").alias("sale_month"), cells)
        .groupBy("sale_month", "column_name", "value")
        .agg(F.count("*").alias("sales"))
    )
    return value_counts.groupBy("sale_month", "column_name").agg(
        F.expr("sum(sales) AS row_count"),
        F.expr("sum(if(value IS NULL, sales, 0)) AS null_rows"),
        F.expr("count(value) AS distinct_values"),
        F.expr("max(if(value IS NULL, 0, sales)) AS top_rows"),
    )


def compute_feature_drift(lot_fact: DataFrame, run_date: date) -> DataFrame:
    """Compute last month's population stability index (PSI) against the prior twelve months, per segment and feature.

    Both counts of each level are smoothed by adding 0.5, so that a new or missing level has a finite effect. PSI is
    the sum of (c - b) * ln(c / b) over the levels' current and baseline shares. The two periods' totals cancel
    inside the logarithm, so it needs only one aggregation and no join back to the totals.
    """
    current = past_month(run_date)
    sales = get_segment_sales(lot_fact).filter(
        DateRange(F.add_months(current.start, -BASELINE_MONTHS), current.end).holds()
    )
    level_counts = (
        sales.select(
            "segment",
            current.holds().alias("is_current"),
            unpivot_features(DRIFT_FEATURES),
        )
        .groupBy("segment", "feature", "level")
        .agg(
            F.expr("count_if(is_current) AS now"),
            F.expr("count_if(NOT is_current) AS before"),
        )
    )
    current_count = F.col("now") + 0.5
    base_count = F.col("before") + 0.5
    log_ratio = F.log(current_count / base_count)
    psi = F.sum(current_count * log_ratio) / F.sum(current_count) - F.sum(
        base_count * log_ratio
    ) / F.sum(base_count)
    feature_stats = level_counts.groupBy("segment", "feature").agg(
        F.count("*").alias("levels"),
        F.expr("count_if(before = 0) AS new_levels"),
        F.greatest(psi, F.lit(0.0)).alias("psi"),
        F.expr("max(now) > 0 AND max(before) > 0 AS comparable"),
    )
    return feature_stats.filter("comparable").drop("comparable")


def profile_make_codes(lot_fact: DataFrame) -> DataFrame:
    """Return each make code's lot count, its group by exact and by loose match, and its share of the exact group."""
    code_counts = lot_fact.groupBy("lot_make_cd").agg(
        F.count_distinct("lot_nbr").alias("lots")
    )
    code_groups = code_counts.withColumns(
        {"make_group": make_bucket(), "loose_group": make_bucket(loose=True)}
    )
    # Safe to broadcast: at most seven rows, one per make group.
    group_totals = code_groups.groupBy("make_group").agg(
        F.sum("lots").alias("group_lots")
    )
    return code_groups.join(F.broadcast(group_totals), "make_group").selectExpr(
        "lot_make_cd",
        "make_group",
        "loose_group",
        "lots",
        "lots / group_lots AS group_share",
    )


def duplicate_lot_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report lots with multiple fact rows, which the detail reports overweight, and the cause of each duplicate."""
    return find_duplicate_lots(read_table(spark, data_dir, "lot_fact"))


def lot_column_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile the null, distinct and top value counts of every lot column per month, to detect a broken feed."""
    return profile_columns(read_table(spark, data_dir, "lot_fact"))


def input_drift(
    spark: SparkSession, data_dir: str, run_date: date = DEFAULT_RUN_DATE
) -> DataFrame:
    """Report the drift of last month's seller, make, loss, title and lot type distributions from the prior year."""
    return compute_feature_drift(read_table(spark, data_dir, "lot_fact"), run_date)


def make_code_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each make code's group, showing codes that map to 'Other' only because of case or padding."""
    return profile_make_codes(read_table(spark, data_dir, "lot_fact"))
