"""Freshness checks that each report job publishes weekly and that its dashboard shows the latest run."""

from __future__ import annotations

from datetime import date

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from lotgauge.functions.periods import DEFAULT_RUN_DATE, week_start
from lotgauge.plans.archive.listing import is_workbook, get_latest_workbooks
from lotgauge.sources.tables import read_table


def compute_freshness(report_files: DataFrame, as_of: date) -> DataFrame:
    """Return each job's last run date, the run date on its dashboard, missed weeks (as Mondays) and ``status``."""
    run_date = _parse_run_date(as_of)
    # The collected set is bounded by the number of calendar weeks, regardless of a job's file count.
    job_runs = report_files.groupBy("job_name").agg(
        F.max(run_date).alias("last_run_date"),
        F.collect_set(week_start(run_date)).alias("weeks"),
    )
    dashboard_runs = get_latest_workbooks(report_files, is_workbook()).select(
        "job_name", run_date.alias("shown_run_date")
    )
    current_week = week_start(F.lit(as_of))
    expected_weeks = F.sequence(
        F.array_min("weeks"), current_week, F.expr("INTERVAL 7 DAYS")
    )
    status = (
        F.when(F.isnull("last_run_date"), "never_ran")
        .when(F.expr("NOT shown_run_date <=> last_run_date"), "shadowed")
        .when(F.col("last_run_date") < current_week, "overdue")
        .otherwise("current")
    )
    missed_weeks = F.coalesce(F.array_except(expected_weeks, "weeks"), F.array())
    return job_runs.join(dashboard_runs, "job_name").select(
        "job_name",
        "last_run_date",
        "shown_run_date",
        missed_weeks.alias("missed_weeks"),
        status.alias("status"),
    )


def _parse_run_date(as_of: date) -> Column:
    """Parse the date from a file named exactly ``<job>_<YYYY-MM-DD>.xlsx``; null otherwise or if after ``as_of``."""
    date_str = F.regexp_extract(
        "file_name", r"_((?!0000)[0-9]{4}-[0-9]{2}-[0-9]{2})\.xlsx\z", 1
    )
    run_date = date_str.try_cast("date")
    return F.when(
        (
            F.col("file_name")
            == F.concat("job_name", F.lit("_"), date_str, F.lit(".xlsx"))
        )
        & (run_date <= as_of),
        run_date,
    )


def report_freshness_audit(
    spark: SparkSession, data_dir: str, run_date: date = DEFAULT_RUN_DATE
) -> DataFrame:
    """Audit report jobs for missed weekly runs and stale dashboards."""
    return compute_freshness(read_table(spark, data_dir, "report_files"), run_date)
