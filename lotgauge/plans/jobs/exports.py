"""Jobs that compute the reports and export them to CSV or to the dashboard tables."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lotgauge.functions.cells import number_cell
from lotgauge.functions.labels import METRIC_LABELS
from lotgauge.functions.periods import DEFAULT_RUN_DATE, period_rank
from lotgauge.plans.archive.dashboard import view_outline
from lotgauge.plans.jobs.snapshots import ReportJob
from lotgauge.plans.reports.combined import all_reports, stacked
from lotgauge.plans.reports.definitions import REPORT_KEYS
from lotgauge.plans.warehouse.scans import scan_facts
from lotgauge.sources.scratch import TRIAL_RUN, materialize, resolve_output_dir
from lotgauge.sources.store import StoredTable

# Use spreadsheet-compatible quoting. Preserve leading and trailing whitespace, which distinguishes bucket labels.
_CSV_OPTIONS = {
    "header": "true",
    "escape": '"',
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
}


def format_for_export(reports: DataFrame) -> DataFrame:
    """Sort ``stacked`` reports for display, summary first, and apply the spreadsheet column labels and number format."""
    sort_exprs = ["dimension_rank IS NOT NULL", "segment", "dimension_rank"]
    metric_columns = [
        number_cell(F.col(metric)).alias(label)
        for metric, label in METRIC_LABELS.items()
    ]
    return reports.orderBy(
        *map(F.expr, sort_exprs), period_rank(), "bucket_rank"
    ).select(*REPORT_KEYS, *metric_columns)


def report_csv_export(
    spark: SparkSession,
    data_dir: str,
    run_date: date = DEFAULT_RUN_DATE,
    output_dir: str = TRIAL_RUN,
) -> DataFrame:
    """Write all thirteen reports as spreadsheet-compatible CSV under ``<output>/csv`` and return their rows."""
    csv_table = StoredTable(
        spark,
        resolve_output_dir(spark, output_dir),
        "csv",
        file_format="csv",
        **_CSV_OPTIONS,
    )
    reports = materialize(stacked(*all_reports(*scan_facts(spark, data_dir), run_date)))
    csv_table.put(format_for_export(reports), str(run_date))
    return reports.select(*REPORT_KEYS, *METRIC_LABELS)


def live_dashboard_job(
    spark: SparkSession,
    data_dir: str,
    run_date: date = DEFAULT_RUN_DATE,
    output_dir: str = TRIAL_RUN,
) -> DataFrame:
    """Publish the reports from the fact tables and write the six dashboard views of that snapshot in a single run."""
    job = ReportJob(spark, resolve_output_dir(spark, output_dir), "live")
    job.run(*scan_facts(spark, data_dir), run_date)
    job.show_on_dashboard(run_date)
    return view_outline(job.dashboard.read())
