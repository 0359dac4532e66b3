"""Drill down from report metrics to the underlying sales."""

from __future__ import annotations

import uuid
from collections.abc import Sequence
from datetime import date
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lotgauge.functions.errors import ALERT_THRESHOLD
from lotgauge.functions.gates import ESTIMATORS, QUOTE
from lotgauge.functions.periods import (
    DEFAULT_RUN_DATE,
    PAST_MONTH,
    month_start,
    explode_periods,
)
from lotgauge.operators.reshape import explode_mappings
from lotgauge.operators.scores import AI_VALUES
from lotgauge.plans.reports.definitions import REPORT_KEYS, REPORTS, SUMMARY
from lotgauge.plans.warehouse.fact_tables import MONTH, FactTables, store_facts
from lotgauge.plans.warehouse.reports import get_default_database
from lotgauge.plans.warehouse.statements import ReportLinesQuery, reports_sql
from lotgauge.sources.scratch import TRIAL_RUN, materialize, resolve_output_dir
from lotgauge.sources.tables import get_catalog_table_name, read_facts, table_in_splits

CELL_KEYS = ("run_date", *REPORT_KEYS)


def get_drilldown_sales(
    cells: DataFrame, lot_table: str, score_table: str
) -> DataFrame:
    """Return the sales underlying the report rows that ``cells`` identifies by ``CELL_KEYS``, for any run dates.

    Each sale includes the values its report derives: ``quote_flag``, ``ai_flag``, its ``weight`` in the means, and the
    AI values (the lot's means for the summary, its latest values for detail reports). Cells are deduplicated, and
    cells that match no report row return nothing. Other columns in ``cells`` are ignored.

    Periods are exploded into days, which turns a range join into an equi-join on the sales partition column. This
    enables dynamic partition pruning, so the sales scan skips the months between two distant periods.
    """
    spark = cells.sparkSession
    facts = FactTables.named(spark, lot_table, score_table)
    requested = (
        cells.select(F.struct(*CELL_KEYS).alias("cell"))
        .distinct()
        .select("*", explode_periods(F.col("cell.run_date")))
    )
    ranges = materialize(
        requested.filter("period = cell.period").select("cell", "start_dt", "end_dt")
    )
    match_exprs = (F.expr(f"bool_or({report.owns_sql()})") for report in REPORTS)
    first_day, last_day, *matches = (
        ranges.select("*", "cell.*")
        .agg(F.min("start_dt"), F.max("end_dt"), *match_exprs)
        .first()
    )
    reports = [
        report for report, is_requested in zip(REPORTS, matches) if is_requested
    ] or [SUMMARY]

    views = {name: f"{name}_{uuid.uuid4().hex}" for name in ("days", "split_lots")}
    days = ranges.select(
        F.explode(F.sequence("start_dt", "end_dt")).alias("inv_dt")
    ).distinct()
    days.withColumn(MONTH, month_start("inv_dt")).createTempView(views["days"])
    table_in_splits(spark, facts.lots).createTempView(views["split_lots"])
    try:
        bounds = (f"DATE '{day or DEFAULT_RUN_DATE}'" for day in (first_day, last_day))
        report_lines = spark.sql(
            ReportLinesQuery(facts, reports, *bounds, **views).sql()
        )
    finally:
        for view in views.values():
            spark.catalog.dropTempView(view)

    join_conditions = [
        F.expr(f"{key} <=> cell.{key}") for key in ("segment", "dimension", "bucket")
    ]
    matched_sales = report_lines.join(
        ranges, [*join_conditions, F.expr("inv_dt BETWEEN start_dt AND end_dt")]
    )
    mean_sql = "try_divide({0}_exact.whole + {0}_exact.billionths / 1e9, {0}_exact.count) AS {0}".format
    sale_columns = (
        "lot_nbr",
        "inv_dt",
        "price",
        "quote",
        "quote_flag",
        "ai_flag",
        "weight",
    )
    return matched_sales.select(
        "cell.*", *sale_columns, *(F.expr(mean_sql(name)) for name in AI_VALUES)
    )


def alerted_sales(
    spark: SparkSession, lot_table: str, score_table: str, run_dates: Sequence[date]
) -> DataFrame:
    """Return the sales underlying each threshold alert for ``run_dates``, from the given catalog tables or views.

    Each row is a cleansed sale from the previous month, in a ``segment`` where the ``estimator`` breached the threshold
    on ``mean_err_pct``. ``value`` is what the summary evaluates: the sale's nullable quote or its lot's mean estimate.
    """
    facts = FactTables.named(spark, lot_table, score_table)
    summaries = (
        spark.sql(reports_sql(facts, [SUMMARY], f"DATE '{run_date}'")).withColumn(
            "run_date", F.lit(run_date)
        )
        for run_date in set(run_dates)
    )
    errors = explode_mappings(
        {"estimator": name, "mean_err_pct": F.col(f"{name}_mean_err_pct")}
        for name in ESTIMATORS
    )
    metrics = (
        reduce(DataFrame.union, summaries)
        .filter(F.col("period") == PAST_MONTH)
        .select(*CELL_KEYS, errors)
    )
    # Each run date has only four monitored metrics, which bounds the broadcast size.
    breaches = materialize(metrics.filter(F.abs("mean_err_pct") > ALERT_THRESHOLD))
    alerts = F.broadcast(
        breaches.select("run_date", "segment", "estimator", "mean_err_pct")
    )
    sales = get_drilldown_sales(breaches, lot_table, score_table).join(
        alerts, ["run_date", "segment"]
    )
    return sales.filter(f"if(estimator = '{QUOTE}', quote_flag, ai_flag)").selectExpr(
        *alerts.columns,
        "lot_nbr",
        "inv_dt",
        "price",
        f"if(estimator = '{QUOTE}', double(quote), ai) AS value",
    )


def alert_drill_job(
    spark: SparkSession,
    data_dir: str,
    run_dates: Sequence[date] = (date(2025, 7, 21), DEFAULT_RUN_DATE),
    output_dir: str = TRIAL_RUN,
) -> DataFrame:
    """List the sales underlying the threshold alerts for ``run_dates``, such as this week and the same week last year.

    Fact tables not yet in the catalog are saved there first, with their data files under ``output_dir``.
    """
    table_names = [
        get_catalog_table_name(data_dir, fact) for fact in ("lot_fact", "score_fact")
    ]
    if not all(table_names):
        output_dir = resolve_output_dir(spark, output_dir)
        facts = store_facts(
            *read_facts(spark, data_dir),
            f"{get_default_database(output_dir)}_drill",
            output_dir,
        )
        table_names = [facts.lots, facts.scores]
    return alerted_sales(spark, *table_names, run_dates)
