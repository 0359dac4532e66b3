"""Base sales datasets for the analyses. Rows are not deduplicated, so every duplicate is counted."""

from __future__ import annotations

from collections.abc import Sequence
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lotgauge.functions import gates
from lotgauge.functions.numbers import AMOUNT_TYPE
from lotgauge.functions.periods import DateRange, month_start, explode_periods
from lotgauge.operators.joins import skew_aware_join, prefilter_scores_by_sales
from lotgauge.operators.reshape import explode_mappings
from lotgauge.operators.scores import (
    get_latest_estimates,
    parse_scorings,
    get_scored_lots,
)


def add_sale_columns(lot_fact: DataFrame) -> DataFrame:
    """Add ``segment``, ``sale_month``, ``price`` (the winning bid) and ``quote`` (the effective quote)."""
    return lot_fact.withColumns(
        {
            "segment": gates.segment(),
            "sale_month": month_start("inv_dt"),
            "price": F.col("high_bid_amt"),
            "quote": gates.effective_quote(),
        }
    )


def get_segment_sales(lot_fact: DataFrame) -> DataFrame:
    """Return sales that belong to a segment, with the derived sale columns added."""
    return add_sale_columns(lot_fact.filter(gates.in_segment()))


def get_priced_sales(lot_fact: DataFrame, *, any_unit: bool = False) -> DataFrame:
    """Return sales that have a positive price, with the derived sale columns added.

    Sales outside the segments are excluded unless ``any_unit`` is set.
    """
    sales = add_sale_columns(lot_fact) if any_unit else get_segment_sales(lot_fact)
    return sales.filter("price > 0")


def explode_by_period(sales: DataFrame, run_date: date) -> DataFrame:
    """Return one row per sale and matching ``period``. Periods are constants, so this range join is map-only."""
    period_sales = sales.select("*", explode_periods(run_date)).filter(
        "inv_dt BETWEEN start_dt AND end_dt"
    )
    return period_sales.drop("start_dt", "end_dt")


def explode_by_run_period(sales: DataFrame, run_dates: Sequence[date]) -> DataFrame:
    """Return one row per sale, ``run_date`` and ``period`` of that run date that contains the sale."""
    return sales.join(
        F.broadcast(
            build_period_calendar(sales.sparkSession, run_dates).drop("start_dt")
        ),
        "inv_dt",
    )


def build_period_calendar(spark: SparkSession, run_dates: Sequence[date]) -> DataFrame:
    """Build a calendar with one row per ``run_date``, ``period`` and ``inv_dt``, plus the period's ``start_dt``."""
    date_literals = ", ".join(f"DATE '{run_date}'" for run_date in set(run_dates))
    # Fewer than 140 rows per run date: one for each day of each of its periods.
    return (
        spark.sql(f"SELECT explode(array({date_literals})) AS run_date")
        .select("run_date", explode_periods(F.col("run_date")))
        .select(
            "run_date",
            "period",
            "start_dt",
            F.explode(F.sequence("start_dt", "end_dt")).alias("inv_dt"),
        )
    )


def get_scored_sales(
    lot_fact: DataFrame,
    score_fact: DataFrame,
    *,
    any_unit: bool = False,
    within: DateRange | None = None,
) -> DataFrame:
    """Return priced sales with their lot's latest ``estimate``, excluding lots that have none."""
    return join_latest_estimate(
        get_priced_sales(lot_fact, any_unit=any_unit), score_fact, within, "inner"
    )


def get_estimator_values(
    lot_fact: DataFrame, score_fact: DataFrame, *, within: DateRange | None = None
) -> DataFrame:
    """Return one row per priced sale and ``estimator`` with a non-null ``value`` (the quote or latest estimate)."""
    return unpivot_estimators(
        join_latest_estimate(get_priced_sales(lot_fact), score_fact, within, "left")
    )


def unpivot_estimators(sales: DataFrame) -> DataFrame:
    """Unpivot each sale's ``quote`` and ``estimate`` into ``estimator`` and ``value``, dropping null values."""
    estimator_rows = explode_mappings(
        [
            {"estimator": gates.QUOTE, "value": F.col("quote").cast(AMOUNT_TYPE)},
            {"estimator": gates.AI, "value": F.col("estimate")},
        ]
    )
    return sales.select("*", estimator_rows).filter(F.isnotnull("value"))


def get_cleansed_values(sales: DataFrame) -> DataFrame:
    """Return one row per sale and ``estimator`` it is eligible for, with the ``value`` used by the summary.

    ``sales`` must have the derived sale columns and the lot's mean estimate as ``ai``. A cleansed sale's quote may
    be null.
    """
    estimator_rows = explode_mappings(
        [
            {
                "estimator": gates.QUOTE,
                "value": F.col("quote").cast("double"),
                "passes": gates.is_eligible(gates.QUOTE),
            },
            {
                "estimator": gates.AI,
                "value": F.col("ai"),
                "passes": gates.is_eligible(gates.AI) & F.isnotnull("ai"),
            },
        ]
    )
    return sales.select("*", estimator_rows).filter("passes").drop("passes")


def with_scored_flag(sales: DataFrame, score_fact: DataFrame) -> DataFrame:
    """Add a ``scored`` flag that is true if any scoring of the sale's lot has an estimate."""
    return skew_aware_join(
        sales, get_scored_lots(parse_scorings(score_fact)), "lot_nbr", how="left"
    ).fillna({"scored": False})


def join_lot_scores(sales: DataFrame, lot_scores: DataFrame, how: str) -> DataFrame:
    """Join a per-lot table to ``sales`` and add a ``repeated`` flag for lots with more than one sales row."""
    lot_flags = sales.groupBy("lot_nbr").agg((F.count("*") > 1).alias("repeated"))
    return skew_aware_join(sales, lot_flags.join(lot_scores, "lot_nbr", how), "lot_nbr")


def join_latest_estimate(
    sales: DataFrame, score_fact: DataFrame, within: DateRange | None, how: str
) -> DataFrame:
    """Join sales to their lot's latest ``estimate``, optionally filtering them to the date range ``within``."""
    if within:
        sales = sales.filter(within.holds())
        score_fact = prefilter_scores_by_sales(score_fact, sales)
    return skew_aware_join(
        sales, get_latest_estimates(parse_scorings(score_fact)), "lot_nbr", how=how
    )
