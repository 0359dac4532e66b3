"""Data quality checks for the model's scorings: validity, completeness, stability and timeliness."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from lotgauge.functions.answers import is_json_object
from lotgauge.functions.periods import floor_timestamp, week_start
from lotgauge.operators.scores import parse_scorings, build_score_timeline
from lotgauge.plans.warehouse.scans import scan_facts
from lotgauge.sources.tables import read_table


def compute_payload_quality(score_fact: DataFrame) -> DataFrame:
    """Count scorings and lots per model version and outcome: the first check the payload fails, or 'ok'."""
    json_col = "output_details_json"
    # Only a payload without an estimate can be malformed, so only those are parsed a second time.
    null_reason = F.when(F.expr(f"nvl({json_col}, '') = ''"), "empty").when(
        is_json_object(json_col), "no_estimate"
    )
    outcome = (
        F.when(F.isnull("estimate"), null_reason.otherwise("malformed"))
        .when(F.expr("estimate <= 0"), "not_positive")
        .when(F.expr("low IS NULL OR high IS NULL"), "no_band")
        .when(F.expr("estimate < low OR estimate > high"), "outside_band")
        .otherwise("ok")
    )
    counts = (
        parse_scorings(score_fact)
        .groupBy("lids_version", outcome.alias("outcome"))
        .agg(F.count("*").alias("scorings"), F.count_distinct("lot_nbr").alias("lots"))
    )
    # Window partitions are small: at most seven outcomes per version.
    return counts.withColumn(
        "share",
        F.col("scorings") / F.sum("scorings").over(Window.partitionBy("lids_version")),
    )


def find_coverage_gaps(lot_fact: DataFrame, score_fact: DataFrame) -> DataFrame:
    """Find lots that are 'unsold', 'unscored', have 'no_estimate', or received their first estimate 'after_sale'."""
    sold_lots = lot_fact.groupBy("lot_nbr").agg(F.max("inv_dt").alias("last_inv_dt"))
    first_estimate_day = F.min(
        F.when(F.isnotnull("estimate"), F.col("crt_dt").cast("date"))
    )
    scored_lots = (
        parse_scorings(score_fact)
        .groupBy("lot_nbr")
        .agg(
            F.count("*").alias("scorings"),
            first_estimate_day.alias("first_estimate_day"),
        )
    )
    gap = (
        F.when(F.isnull("last_inv_dt"), "unsold")
        .when(F.isnull("scorings"), "unscored")
        .when(F.isnull("first_estimate_day"), "no_estimate")
        .when(F.expr("first_estimate_day > last_inv_dt"), "after_sale")
    )
    lots = sold_lots.join(scored_lots, "lot_nbr", "full").select(
        "lot_nbr", gap.alias("gap"), "scorings", "last_inv_dt"
    )
    return lots.dropna(subset="gap").fillna({"scorings": 0})


def compute_score_revisions(score_fact: DataFrame) -> DataFrame:
    """Summarise estimate changes between consecutive scorings for each lot with at least two distinct scorings.

    A constantly rescored lot has too much history for one task. To handle this skew, revisions are first aggregated
    within each hour, then between one hour's last estimate and the next hour's first.
    """
    history = (
        parse_scorings(score_fact)
        .select("lot_nbr", "crt_dt", "estimate")
        .dropna()
        .distinct()
    )
    hour_window = Window.partitionBy("lot_nbr", "hour").orderBy("crt_dt", "estimate")
    full_hour_window = hour_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    entries = history.withColumn(
        "hour", floor_timestamp(F.col("crt_dt"), 60)
    ).withColumns(
        {
            "before": F.lag("estimate").over(hour_window),
            "opening": F.first("estimate").over(full_hour_window),
            "closing": F.last("estimate").over(full_hour_window),
        }
    )
    increases, decreases, max_change = _revision_aggregates(
        F.col("before"), F.col("estimate")
    )
    hourly_stats = entries.groupBy("lot_nbr", "hour", "opening", "closing").agg(
        F.count("*").alias("entries"),
        increases.alias("raises"),
        decreases.alias("cuts"),
        max_change.alias("largest_step"),
    )

    lagged = hourly_stats.withColumn(
        "before", F.lag("closing").over(Window.partitionBy("lot_nbr").orderBy("hour"))
    )
    increases, decreases, max_change = _revision_aggregates(
        F.col("before"), F.col("opening")
    )
    lot_stats = lagged.groupBy(F.col("lot_nbr").alias("lot")).agg(
        F.sum("entries").alias("entries"),
        F.min_by("opening", "hour").alias("first_estimate"),
        F.max_by("closing", "hour").alias("last_estimate"),
        (F.sum("raises") + increases).alias("raises"),
        (F.sum("cuts") + decreases).alias("cuts"),
        F.greatest(F.max("largest_step"), max_change).alias("largest_step"),
    )
    return lot_stats.filter("entries > 1")


def _revision_aggregates(
    before: Column, after: Column
) -> tuple[Column, Column, Column]:
    """Return aggregates for the number of increases, the number of decreases and the largest absolute change."""
    abs_change = F.abs(after.cast("double") - before.cast("double"))
    return F.count_if(after > before), F.count_if(after < before), F.max(abs_change)


def compute_late_score_impact(lot_fact: DataFrame, score_fact: DataFrame) -> DataFrame:
    """Count lots per sale week by how their estimate as loaded before the next Monday compares with the final one."""
    load_week = week_start(F.col("load_ts").cast("date"))
    lot_weeks = build_score_timeline(
        parse_scorings(score_fact), load_week, lot_fact, week_start("inv_dt")
    )
    return (
        lot_weeks.filter("sales > 0")
        .groupBy(F.col("tick").alias("week_start"))
        .agg(
            F.expr("count(*) AS lots"),
            F.expr("count_if(final_estimate IS NULL) AS never_scored"),
            F.expr(
                "count_if(final_estimate IS NOT NULL AND known_estimate IS NULL) AS arrived_late"
            ),
            F.expr("count_if(known_estimate <> final_estimate) AS changed"),
            F.expr("count_if(known_estimate = final_estimate) AS stable"),
        )
    )


def payload_quality_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report empty, malformed, incomplete and inconsistent payloads per model version."""
    return compute_payload_quality(read_table(spark, data_dir, "score_fact"))


def score_coverage_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report lots sold without a usable or timely AI estimate, and scored lots that were never sold."""
    return find_coverage_gaps(*scan_facts(spark, data_dir))


def score_revisions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report how each rescored lot's estimate changed between consecutive scorings."""
    return compute_score_revisions(read_table(spark, data_dir, "score_fact"))


def late_score_impact(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the lots per sale week whose AI estimate arrived or changed after Monday's report was due."""
    return compute_late_score_impact(*scan_facts(spark, data_dir))
