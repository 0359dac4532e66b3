"""Row-level sales datasets that feed the reports."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lotgauge.functions import buckets
from lotgauge.functions.errors import as_double, error
from lotgauge.functions.gates import AI, BASIC_RULES, QUOTE, is_eligible, passes
from lotgauge.functions.periods import DEFAULT_RUN_DATE, lookback_window
from lotgauge.operators.joins import skew_aware_join
from lotgauge.operators.reshape import repeat_rows
from lotgauge.operators.sales import (
    get_cleansed_values,
    add_sale_columns,
    get_segment_sales,
    with_scored_flag,
)
from lotgauge.operators.scores import AI_VALUES, lot_scores, parse_scorings
from lotgauge.plans.reports.details import get_weighted_sales
from lotgauge.plans.warehouse.scans import scan_facts
from lotgauge.sources.tables import read_table


def evaluate_gates(lot_fact: DataFrame, score_fact: DataFrame) -> DataFrame:
    """Return every sale with its segment, its quote and a row-level flag for each cleansing gate."""
    flags = [
        is_eligible(QUOTE).alias("quote_ok"),
        (is_eligible(AI) & F.col("scored")).alias("ai_ok"),
    ]
    sales = with_scored_flag(add_sale_columns(lot_fact), score_fact)
    return sales.select("lot_nbr", "inv_dt", "price", "segment", "quote", *flags)


def assign_buckets(lot_fact: DataFrame) -> DataFrame:
    """Assign every sale its ACV, price, grade and make buckets. The buckets are never null."""
    return lot_fact.select(
        "lot_nbr",
        "inv_dt",
        buckets.acv_bucket().alias("acv_bucket"),
        buckets.price_bucket().alias("price_bucket"),
        buckets.grade_bucket().alias("grade_bucket"),
        buckets.make_bucket().alias("make_bucket"),
    )


def compute_cleansed_errors(
    lot_fact: DataFrame, score_fact: DataFrame, run_date: date
) -> DataFrame:
    """Compute signed and relative errors over the lookback window, with one row per sale and eligible estimator."""
    sales = get_segment_sales(lot_fact).filter(
        lookback_window(run_date).holds() & passes(BASIC_RULES)
    )
    mean_scores = lot_scores(parse_scorings(score_fact)).select("lot_nbr", "ai")
    return get_cleansed_values(
        skew_aware_join(sales, mean_scores, "lot_nbr", how="left")
    ).select(
        "lot_nbr",
        "inv_dt",
        "segment",
        "estimator",
        "seller_parent_company",
        "loss_type_cd",
        "lot_make_cd",
        "price",
        "value",
        error("value").alias("error"),
        F.abs(F.try_divide(error("value"), as_double("price"))).alias("ape"),
    )


def expand_weighted_sales(lot_fact: DataFrame, score_fact: DataFrame) -> DataFrame:
    """Repeat each row of ``get_weighted_sales`` ``weight`` times, so that unweighted means match the reports."""
    sales = get_weighted_sales(
        lot_fact, lot_scores(parse_scorings(score_fact))
    ).selectExpr(
        "lot_nbr",
        "inv_dt",
        "segment",
        "price",
        "quote",
        *(f"{name} AS {amount}" for name, amount in AI_VALUES.items()),
        "quote_flag",
        "ai_flag",
        "bigint(weight) AS weight",
    )
    return repeat_rows(sales, "weight")


def lot_gates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return every sale's segment and effective quote, and whether it passes the quote and AI cleansing gates."""
    return evaluate_gates(*scan_facts(spark, data_dir))


def lot_buckets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return every sale's ACV band, price band, grade band and make group."""
    return assign_buckets(read_table(spark, data_dir, "lot_fact"))


def cleansed_lots(
    spark: SparkSession, data_dir: str, run_date: date = DEFAULT_RUN_DATE
) -> DataFrame:
    """Return the summary's underlying rows: 13 months of cleansed sales with their errors."""
    return compute_cleansed_errors(*scan_facts(spark, data_dir), run_date)


def detail_base(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the detail reports' underlying rows, with latest estimates and lot flags, repeated by weight."""
    return expand_weighted_sales(*scan_facts(spark, data_dir))
