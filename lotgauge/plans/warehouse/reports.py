"""Run reports from the catalog, either as a job given the fact table names or through per-report SQL functions."""

from __future__ import annotations

import hashlib
from collections.abc import Iterator, Sequence
from concurrent.futures import ThreadPoolExecutor
from contextlib import ExitStack, contextmanager
from datetime import date
from functools import reduce

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lotgauge.functions.gates import SEGMENTS
from lotgauge.functions.periods import DEFAULT_RUN_DATE
from lotgauge.operators.metrics import METRICS, PUBLISHED_METRICS
from lotgauge.plans.reports.combined import snapshot_of
from lotgauge.plans.reports.definitions import (
    DETAILS,
    REPORT_KEYS,
    REPORTS,
    SUMMARY,
    Report,
)
from lotgauge.plans.warehouse.fact_tables import (
    ROWS_PER_BUCKET,
    FactTables,
    quote_identifier,
    store_facts,
)
from lotgauge.plans.warehouse.statements import joined_sales_sql, reports_sql
from lotgauge.session import clone_session
from lotgauge.sources.scratch import TRIAL_RUN, resolve_output_dir, new_scratch_path
from lotgauge.sources.tables import get_catalog_table_name, read_facts

# The views that a database's report functions read. To change what SQL users report on, redefine these.
VIEWS = {"lot_fact": "reported_lots", "score_fact": "reported_scores"}

# Query planning is single-threaded, so several statements are submitted concurrently.
_MAX_CONCURRENT_STATEMENTS = 7


def table_reports(
    spark: SparkSession,
    lot_table: str,
    score_table: str,
    run_date: date = DEFAULT_RUN_DATE,
) -> DataFrame:
    """Compute all thirteen reports for a run date from any two catalog tables or views.

    Summary rows have the dimension 'Summary' and a null bucket. Raises ``UnknownTableError`` for an unknown table and
    ``SchemaError`` for a column that is missing or has the wrong type.
    """
    query = reports_sql(
        FactTables.named(spark, lot_table, score_table), REPORTS, f"DATE '{run_date}'"
    )
    return spark.sql(query).select(F.lit(run_date).alias("run_date"), "*")


def get_published_reports(
    spark: SparkSession, source: str, run_date: date
) -> DataFrame:
    """Compute the reports to publish for a date, from a data directory or ``catalog:<database>`` (using its layout)."""
    if lot_table := get_catalog_table_name(source, "lot_fact"):
        reports_df = table_reports(
            spark, lot_table, get_catalog_table_name(source, "score_fact"), run_date
        )
        return reports_df.select("run_date", *REPORT_KEYS, *PUBLISHED_METRICS)
    return snapshot_of(*read_facts(spark, source), run_date)


def create_report_functions(
    spark: SparkSession, lot_table: str, score_table: str, database: str | None = None
) -> None:
    """Offer each report to SQL users as a table function, as in ``SELECT * FROM summary_report(DATE '2026-07-20')``.

    A function has the columns of the named query, in no order of rows. It is plain SQL, which Spark plans as part of
    the caller's statement. Functions in a ``database`` serve every session that has said ``USE`` to it; without one
    they are temporary, and may read temporary views.
    """
    facts = FactTables.named(spark, lot_table, score_table)

    def create_function(report: Report) -> None:
        function_clause = (
            f"FUNCTION {quote_identifier(database, report.name)}"
            if database
            else f"TEMPORARY FUNCTION {report.name}"
        )
        key_cols = "segment, period" if report == SUMMARY else "period, bucket"
        description = f"{' and '.join(report.segments)} accuracy per period: {report.dimension.name}"
        # Qualify the parameter so that a column of the same name cannot shadow it.
        query = reports_sql(facts, [report], f"{report.name}.run_date")
        spark.sql(
            f"CREATE OR REPLACE {function_clause}(run_date DATE COMMENT 'The day to report as of') RETURNS TABLE "
            f"COMMENT '{description}' RETURN SELECT {key_cols}, {', '.join(METRICS)} FROM ({query})"
        )

    with ThreadPoolExecutor(_MAX_CONCURRENT_STATEMENTS) as pool:
        list(pool.map(create_function, REPORTS))


def call_report_functions(
    spark: SparkSession, database: str, run_date: date
) -> DataFrame:
    """Call a database's thirteen report functions in a separate session. The result has the ``table_reports`` schema.

    The facts are joined three times: once for the summary, and once per segment for its six detail reports.
    """
    user_session = clone_session(spark)
    scratch_dir = new_scratch_path(spark, "reports")
    user_session.sql(f"USE {quote_identifier(database)}")
    facts = FactTables.named(user_session, *VIEWS.values())

    def run_report(report: Report) -> DataFrame:
        report_df = user_session.sql(f"SELECT * FROM {report.name}(DATE '{run_date}')")
        report_df.write.parquet(f"{scratch_dir}/{report.name}")
        materialized_df = spark.read.schema(report_df.schema).parquet(
            f"{scratch_dir}/{report.name}"
        )
        key_defaults = {
            "segment": report.segments[0],
            "dimension": report.dimension.name,
            "bucket": None,
        }
        key_cols = (
            (
                key
                if key in report_df.columns
                else F.lit(key_defaults[key]).cast("string").alias(key)
            )
            for key in REPORT_KEYS
        )
        return materialized_df.select(
            F.lit(run_date).alias("run_date"), *key_cols, *METRICS
        )

    report_dfs = [run_report(SUMMARY)]
    for segment in SEGMENTS:
        detail_reports = [report for report in DETAILS if segment in report.segments]
        with _cache_joined_sales(spark, facts, detail_reports, run_date):
            # Run sequentially so that the first call populates the cache for the others.
            report_dfs += map(run_report, detail_reports)
    return reduce(DataFrame.union, report_dfs)


@contextmanager
def _cache_joined_sales(
    spark: SparkSession, facts: FactTables, details: Sequence[Report], run_date: date
) -> Iterator[None]:
    """Cache the joined sales for one segment's reports on executor disks while their functions are called.

    Spark matches the same subqueries in each function and reads the cached rows instead. It wraps function arguments
    in a cast, so the date is cast here too for the plans to match.
    """
    with ExitStack() as stack:
        for bucketing_enabled, query in joined_sales_sql(
            facts, details, f"CAST(DATE '{run_date}' AS DATE)"
        ).items():
            # Without these settings, a cached plan would read and join a skewed lot in a single task.
            session = clone_session(spark)
            session.conf.set("spark.sql.sources.bucketing.enabled", bucketing_enabled)
            session.conf.set(
                "spark.sql.optimizer.canChangeCachedPlanOutputPartitioning", True
            )
            sales_df = session.sql(query).persist(StorageLevel.DISK_ONLY)
            stack.callback(sales_df.unpersist)
        yield


def load_warehouse(
    lot_fact: DataFrame,
    score_fact: DataFrame,
    database: str,
    output_dir: str,
    rows_per_bucket: int = ROWS_PER_BUCKET,
) -> FactTables:
    """Store both facts in a database and create the thirteen report functions over its ``VIEWS``.

    Reloading replaces the tables and functions but preserves existing view definitions.
    """
    spark = lot_fact.sparkSession
    facts = store_facts(
        lot_fact, score_fact, database, output_dir, rows_per_bucket=rows_per_bucket
    )
    for table, view in VIEWS.items():
        spark.sql(
            f"CREATE VIEW IF NOT EXISTS {quote_identifier(database, view)} AS SELECT * FROM {quote_identifier(database, table)}"
        )
    create_report_functions(
        spark, *(quote_identifier(database, view) for view in VIEWS.values()), database
    )
    return facts


def get_default_database(output_dir: str) -> str:
    """Derive a job's default database name from a hash of its output directory."""
    return f"auctions_{hashlib.sha256(output_dir.encode()).hexdigest()[:12]}"


def catalog_report_job(
    spark: SparkSession,
    data_dir: str,
    run_date: date = DEFAULT_RUN_DATE,
    sql_run_date: date | None = date(2025, 2, 28),
    output_dir: str = TRIAL_RUN,
    database: str | None = None,
) -> DataFrame:
    """Load the facts into the catalog, then report ``run_date`` from the tables and ``sql_run_date`` via SQL functions.

    The database name is derived from the output directory by default. Later runs can skip the load and call
    ``table_reports`` or the SQL functions directly.
    """
    output_dir = resolve_output_dir(spark, output_dir)
    database = database or get_default_database(output_dir)
    facts = load_warehouse(*read_facts(spark, data_dir), database, output_dir)
    reports_df = table_reports(spark, facts.lots, facts.scores, run_date)
    if sql_run_date in (None, run_date):
        return reports_df
    return reports_df.union(call_report_functions(spark, database, sql_run_date))
