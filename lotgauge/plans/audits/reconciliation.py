"""Audits of the published metrics: summary-to-detail reconciliation and the impact of duplicates and corrections."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lotgauge.functions.periods import DEFAULT_RUN_DATE, trailing_3_months
from lotgauge.operators.metrics import PUBLISHED_METRICS, accuracy_metrics
from lotgauge.operators.reshape import explode_mappings
from lotgauge.operators.sales import explode_by_period
from lotgauge.operators.updates import apply_updates, get_latest_updates
from lotgauge.plans.reports.combined import all_reports
from lotgauge.plans.reports.details import get_weighted_sales
from lotgauge.plans.reports.summary import get_reported_lot_scores, summarise
from lotgauge.plans.warehouse.scans import scan_facts
from lotgauge.sources.scratch import materialize
from lotgauge.sources.tables import read_table


def reconcile(summary: DataFrame, details: DataFrame) -> DataFrame:
    """Compute the detail buckets' total lot counts minus the summary's, per segment, period and dimension.

    Only lots with multiple rows cause a discrepancy: such a lot may appear in two buckets, or be flagged by a row
    outside the period.
    """
    count_cols = ("units_sold", "quote_units", "ai_units")
    detail_totals = details.groupBy("segment", "period", "dimension").agg(
        *(F.sum(name).alias(f"detail_{name}") for name in count_cols)
    )
    # Safe to broadcast: the summary has at most six rows.
    gaps = detail_totals.join(F.broadcast(summary), ["segment", "period"]).selectExpr(
        "segment",
        "period",
        "dimension",
        "units_sold AS summary_units",
        "detail_units_sold AS detail_units",
        "detail_units_sold - units_sold AS units_gap",
        "detail_quote_units - coalesce(quote_units, 0) AS quote_gap",
        "detail_ai_units - coalesce(ai_units, 0) AS ai_gap",
    )
    return gaps.withColumn(
        "reconciled", F.expr("units_gap = 0 AND quote_gap = 0 AND ai_gap = 0")
    )


def diff_metrics(versioned_metrics: DataFrame) -> DataFrame:
    """Return one row per segment, period and published ``metric`` that differs between two versions of the metrics.

    The ``is_after`` column of ``versioned_metrics`` identifies the version. A metric missing from a version is null
    for that version.
    """
    unpivoted = explode_mappings(
        {"metric": name, "value": F.col(name).cast("double")}
        for name in PUBLISHED_METRICS
    )
    comparison = (
        versioned_metrics.select("segment", "period", "is_after", unpivoted)
        .groupBy("segment", "period", "metric")
        .agg(
            F.expr("max(if(is_after, NULL, value)) AS before"),
            F.expr("max(if(is_after, value, NULL)) AS after"),
        )
    )
    return comparison.filter("NOT before <=> after").withColumn(
        "change", F.expr("round(after - before, 4)")
    )


def compute_restatement_impact(
    lot_fact: DataFrame, score_fact: DataFrame, lot_updates: DataFrame, run_date: date
) -> DataFrame:
    """Return ``diff_metrics`` for the summary before and after applying the correction log."""
    corrected_lots = apply_updates(lot_fact, get_latest_updates(lot_updates))
    all_lot_versions = lot_fact.unionByName(lot_updates.select(*lot_fact.columns))
    lot_scores = materialize(
        get_reported_lot_scores(all_lot_versions, score_fact, run_date).drop("latest")
    )
    before = summarise(lot_fact, lot_scores, run_date).withColumn(
        "is_after", F.lit(False)
    )
    after = summarise(corrected_lots, lot_scores, run_date).withColumn(
        "is_after", F.lit(True)
    )
    return diff_metrics(before.unionByName(after))


def compute_weighting_impact(
    lot_fact: DataFrame, score_fact: DataFrame, run_date: date
) -> DataFrame:
    """Return ``diff_metrics`` for the detail report totals before and after weighting duplicate lots."""
    lot_scores = get_reported_lot_scores(lot_fact, score_fact, run_date)
    sales = explode_by_period(
        get_weighted_sales(lot_fact, lot_scores, within=trailing_3_months(run_date)),
        run_date,
    )
    versioned_sales = sales.withColumn("is_after", F.explode(F.lit([False, True])))
    reweighted = versioned_sales.withColumn("weight", F.expr("if(is_after, weight, 1)"))
    return diff_metrics(accuracy_metrics(reweighted, ["segment", "period", "is_after"]))


def restatement_impact(
    spark: SparkSession, data_dir: str, run_date: date = DEFAULT_RUN_DATE
) -> DataFrame:
    """Report the published summary metrics that pending corrections would change, to decide whether to rerun a date."""
    return compute_restatement_impact(
        *scan_facts(spark, data_dir),
        read_table(spark, data_dir, "lot_updates"),
        run_date,
    )


def repeat_weight_impact(
    spark: SparkSession, data_dir: str, run_date: date = DEFAULT_RUN_DATE
) -> DataFrame:
    """Report how the extra weight given to lots with multiple rows changes the detail report metrics."""
    return compute_weighting_impact(*scan_facts(spark, data_dir), run_date)


def summary_detail_reconciliation(
    spark: SparkSession, data_dir: str, run_date: date = DEFAULT_RUN_DATE
) -> DataFrame:
    """Reconcile the detail reports' unit counts with the summary's, showing discrepancies caused by duplicate lots."""
    return reconcile(*all_reports(*scan_facts(spark, data_dir), run_date))
