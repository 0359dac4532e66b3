"""Reporting periods for each requested run date."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lotgauge.functions.periods import lookback_window, explode_periods
from lotgauge.sources.tables import read_table


def get_requested_dates(run_requests: DataFrame) -> DataFrame:
    """Return the distinct, non-null ``run_date`` values in the requests."""
    return run_requests.select("run_date").dropna().distinct()


def build_report_periods(run_dates: DataFrame) -> DataFrame:
    """Build three rows per ``run_date``, each with a period's start and end dates and the 13-month lookback start."""
    run_date = F.col("run_date")
    return run_dates.select(
        run_date,
        explode_periods(run_date),
        lookback_window(run_date).start.alias("horizon_start"),
    )


def report_periods(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the three overlapping periods and the lookback start for every requested run date."""
    return build_report_periods(
        get_requested_dates(read_table(spark, data_dir, "run_requests"))
    )
