"""The summary report: both estimators' accuracy per segment and period.

Each estimator's gate is evaluated at row level, and a lot's AI values are averaged over all its scorings. The
detail reports instead use lot-level flags and the latest scoring.
"""

from __future__ import annotations

from collections.abc import Sequence
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lotgauge.functions.gates import AI, QUOTE, is_eligible
from lotgauge.functions.periods import DEFAULT_RUN_DATE, period_rank, trailing_3_months
from lotgauge.operators.joins import prefilter_scores_by_sales
from lotgauge.operators.metrics import accuracy_metrics
from lotgauge.operators.sales import (
    explode_by_period,
    get_segment_sales,
    join_lot_scores,
)
from lotgauge.operators.scores import lot_scores, parse_scorings
from lotgauge.plans.reports.definitions import SUMMARY, summary_counts_sql
from lotgauge.plans.warehouse.statements import query_catalog_reports
from lotgauge.sources.tables import is_catalog, read_facts


def get_gated_sales(lot_fact: DataFrame) -> DataFrame:
    """Return the segments' sales with only the columns the summary needs and a flag for each gate."""
    gate_flags = [
        is_eligible(QUOTE).alias("quote_flag"),
        is_eligible(AI).alias("passes_ai_gate"),
    ]
    return get_segment_sales(lot_fact).select(
        "lot_nbr", "inv_dt", "segment", "price", "quote", *gate_flags
    )


def get_reported_lot_scores(
    lot_fact: DataFrame, score_fact: DataFrame, run_date: date
) -> DataFrame:
    """Return ``lot_scores`` for the lots in the run date's reports. The result may also include other lots."""
    reported_sales = get_segment_sales(lot_fact).filter(
        trailing_3_months(run_date).holds()
    )
    return lot_scores(
        parse_scorings(prefilter_scores_by_sales(score_fact, reported_sales))
    )


def with_weight_and_ai_flag(sales: DataFrame) -> DataFrame:
    """Add the summary's ``weight`` and ``ai_flag`` to gated sales that have per-lot means in ``EXACT_VALUES``."""
    return sales.withColumns(
        {
            "weight": F.lit(1),
            "ai_flag": F.expr("passes_ai_gate AND (ai_exact.count > 0) IS TRUE"),
        }
    )


def compute_summary_metrics(sales: DataFrame, group_keys: Sequence[str]) -> DataFrame:
    """Compute rounded accuracy metrics for gated sales that have ``repeated`` and per-lot means in ``EXACT_VALUES``.

    An estimator without cleansed sales has a null count and coverage, not 0.
    """
    return with_summary_counts(
        accuracy_metrics(with_weight_and_ai_flag(sales), group_keys)
    )


def with_summary_counts(metrics: DataFrame) -> DataFrame:
    """Set an estimator's count and coverage to null when it has no units, as the summary requires."""
    return metrics.withColumns(
        {column: F.expr(expr) for column, expr in summary_counts_sql().items()}
    )


def summarise(
    lot_fact: DataFrame, scores_by_lot: DataFrame, run_date: date
) -> DataFrame:
    """Aggregate sales to one row per segment and period, unsorted. ``scores_by_lot`` comes from ``lot_scores``."""
    sales = get_gated_sales(lot_fact).filter(trailing_3_months(run_date).holds())
    period_sales = explode_by_period(
        join_lot_scores(sales, scores_by_lot, "left"), run_date
    )
    return compute_summary_metrics(period_sales, ["segment", "period"])


def summary_of(lot_fact: DataFrame, score_fact: DataFrame, run_date: date) -> DataFrame:
    """Build the summary directly from the two fact tables."""
    return summarise(
        lot_fact, get_reported_lot_scores(lot_fact, score_fact, run_date), run_date
    )


def build_summary_from_source(
    spark: SparkSession, source: str, run_date: date
) -> DataFrame:
    """Build the summary from a data directory or the bucketed, partitioned tables in ``catalog:<database>``."""
    if is_catalog(source):
        return query_catalog_reports(spark, source, [SUMMARY], run_date).drop(
            "dimension", "bucket"
        )
    return summary_of(*read_facts(spark, source), run_date)


def summary_report(
    spark: SparkSession, data_dir: str, run_date: date = DEFAULT_RUN_DATE
) -> DataFrame:
    """Report volume, coverage, average price and error for the quote and AI estimates, per segment and period."""
    # Six rows fit in one partition. A global sort would compute them twice, as range partitioning samples them first.
    return (
        build_summary_from_source(spark, data_dir, run_date)
        .coalesce(1)
        .sortWithinPartitions("segment", period_rank("period"))
    )
