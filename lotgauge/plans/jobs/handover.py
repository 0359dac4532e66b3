"""Publish reports for downstream consumers to a store outside the job's working directory.

The store can be any directory or URI. It holds two plain Parquet tables per job, readable without this package::

    <store>/<job>/reports/run_date=<date>/      all thirteen reports in one table
    <store>/<job>/row_counts/run_date=<date>/   the number of rows written for each report
"""

from __future__ import annotations

import logging
from datetime import date

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from lotgauge.functions.periods import DEFAULT_RUN_DATE
from lotgauge.operators.metrics import PUBLISHED_METRICS
from lotgauge.operators.reshape import create_local_df
from lotgauge.plans.jobs.snapshots import check_job_name
from lotgauge.plans.reports.combined import snapshot_of
from lotgauge.plans.reports.definitions import REPORT_KEYS, REPORTS
from lotgauge.plans.warehouse.reports import get_published_reports
from lotgauge.sources.dated import PARQUET_SUFFIX, DatePartitionedTable
from lotgauge.sources.files import Folder
from lotgauge.sources.scratch import TRIAL_RUN, resolve_output_dir
from lotgauge.sources.store import StoredTable

_REPORT_COLUMNS = (
    "run_date date",
    *(f"{key} string" for key in REPORT_KEYS),
    *(
        f"{metric} {'bigint' if metric == 'units_sold' else 'double'}"
        for metric in PUBLISHED_METRICS
    ),
)

_log = logging.getLogger(__name__)


class ReportStore:
    """The published tables of one job. Consumers need only the store URI and the job name."""

    def __init__(self, spark: SparkSession, store_uri: str, job_name: str):
        if not store_uri:
            raise ValueError(
                "The address of the report store is required: pass a folder or URI."
            )
        check_job_name(job_name)
        self.uri = f"{store_uri.rstrip('/')}/{job_name}"
        self.job_name = job_name
        self.reports = DatePartitionedTable(
            spark, self.uri, "reports", ", ".join(_REPORT_COLUMNS)
        )
        self.row_counts = DatePartitionedTable(
            spark,
            self.uri,
            "row_counts",
            "run_date date, report string, report_rows bigint",
        )

    def publish(self, snapshot: DataFrame, run_date: date) -> dict[str, int]:
        """Overwrite a date partition with a staged snapshot, then record and return each report's observed row count."""
        observation = Observation()
        count_exprs = (
            F.expr(f"count_if({report.owns_sql()})").alias(report.name)
            for report in REPORTS
        )
        self.reports.replace(
            snapshot.filter(F.col("run_date") == run_date).observe(
                observation, *count_exprs
            ),
            [run_date],
        )
        row_counts = observation.get
        rows = [(run_date, report, count) for report, count in row_counts.items()]
        counts_df = create_local_df(
            snapshot.sparkSession,
            rows,
            "run_date date, report string, report_rows bigint",
        )
        self.row_counts.replace(counts_df.coalesce(1), [run_date])
        return row_counts

    def newest_run_date(self) -> date:
        """Return the most recently written run date, by the store's file timestamps. Ties go to the later run date.

        Raises ``FileNotFoundError`` if the store holds no snapshot.
        """
        latest_file = (
            self.reports.files()
            .agg(F.max(F.struct("written_at", "run_date")))
            .first()[0]
        )
        if latest_file is None:
            raise FileNotFoundError(
                f"No snapshot has been published: {self.reports.uri} holds no {PARQUET_SUFFIX} file."
            )
        return latest_file.run_date

    def read(self) -> DataFrame:
        """Read all published rows, adding the recorded ``report_rows`` and a ``newest`` flag for the last-written date."""
        when_clauses = (
            f"WHEN {report.owns_sql()} THEN '{report.name}'" for report in REPORTS
        )
        reports_df = self.reports.read()
        labelled_df = reports_df.withColumn(
            "report", F.expr(f"CASE {' '.join(when_clauses)} END")
        )
        is_newest = (F.col("run_date") == self.newest_run_date()).alias("newest")
        return labelled_df.join(
            self.row_counts.read(), ["run_date", "report"], "left"
        ).select(*reports_df.columns, "report_rows", is_newest)


def stage_and_publish(
    lot_fact: DataFrame,
    score_fact: DataFrame,
    run_date: date,
    output_dir: str,
    store: ReportStore,
) -> dict[str, int]:
    """Stage a date's reports in the working directory, publish them once complete, and return their row counts."""
    staging_table = _get_staging_table(lot_fact.sparkSession, output_dir, store)
    return _publish_complete_reports(
        snapshot_of(lot_fact, score_fact, run_date), run_date, staging_table, store
    )


def _get_staging_table(
    spark: SparkSession, output_dir: str, store: ReportStore
) -> StoredTable:
    staging_table = StoredTable(spark, output_dir, f"handover/{store.job_name}")
    if f"{Folder(spark, store.uri).full_uri()}/".startswith(
        f"{Folder(spark, output_dir).full_uri().rstrip('/')}/"
    ):
        raise ValueError(
            f"The report store must lie apart from the working folder {output_dir}."
        )
    return staging_table


def _publish_complete_reports(
    reports: DataFrame, run_date: date, staging_table: StoredTable, store: ReportStore
) -> dict[str, int]:
    staging_table.put(reports, str(run_date))
    row_counts = store.publish(staging_table.read([str(run_date)]), run_date)
    _log.info(
        "Published %s rows of %s to %s", sum(row_counts.values()), run_date, store.uri
    )
    return row_counts


def newest_snapshot(
    spark: SparkSession, store_uri: str, job_name: str = "weekly_report"
) -> DataFrame:
    """Read the most recently written snapshot from a report store, regardless of its run date."""
    store = ReportStore(spark, store_uri, job_name)
    return store.reports.read().filter(F.col("run_date") == store.newest_run_date())


def publish_to_store_job(
    spark: SparkSession,
    data_dir: str,
    run_date: date = DEFAULT_RUN_DATE,
    output_dir: str = TRIAL_RUN,
    store_uri: str = TRIAL_RUN,
    job_name: str = "weekly_report",
) -> DataFrame:
    """Publish the reports to the store, overwriting only the ``run_date`` partition, and return their row counts."""
    store = ReportStore(
        spark, store_uri and resolve_output_dir(spark, store_uri), job_name
    )
    staging_table = _get_staging_table(
        spark, resolve_output_dir(spark, output_dir), store
    )
    _publish_complete_reports(
        get_published_reports(spark, data_dir, run_date), run_date, staging_table, store
    )
    return store.row_counts.read().filter(F.col("run_date") == run_date)
