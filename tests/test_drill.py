"""Tests for drilling down from report rows to sales, and for how jobs use the catalog table layout."""

from datetime import date

import pytest
from pyspark.sql import functions as F

from lotgauge.operators.reshape import create_local_df
from lotgauge.plans.jobs import sql as jobs_sql
from lotgauge.plans.jobs.handover import newest_snapshot, publish_to_store_job
from lotgauge.plans.warehouse import sql
from lotgauge.plans.warehouse.drill import (
    CELL_KEYS,
    alert_drill_job,
    get_drilldown_sales,
)
from lotgauge.plans.warehouse.fact_tables import store_facts
from lotgauge.plans.warehouse.reports import get_published_reports
from lotgauge.session import clone_session
from lotgauge.sources.tables import read_facts
from tests.support import (
    assert_matches_sql,
    assert_same_rows,
    get_executed_nodes,
    lot,
    count_scanned_partitions,
    collect_dicts,
    run_duckdb_sql,
    make_scoring,
    values,
)

CELLS_SCHEMA = (
    "run_date date, segment string, dimension string, period string, bucket string"
)
TABLES = ("drilled.lot_fact", "drilled.score_fact")


@pytest.fixture(scope="module")
def analyst(spark, awkward_dir, tmp_path_factory):
    """Load the edge-case tables into the catalog and return a session with auto-broadcast disabled to mimic large inputs."""
    store_facts(
        *read_facts(spark, awkward_dir),
        "drilled",
        str(tmp_path_factory.mktemp("catalog")),
    )
    session = clone_session(spark)
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    return session


def test_drilldown_sales_reconcile_with_every_report_row(analyst, awkward_dir):
    report_rows = [
        row
        for run_date in ("2026-07-20", "2025-02-28")
        for row in run_duckdb_sql(awkward_dir, sql.all_reports(run_date))[1]
    ]
    cells = create_local_df(
        analyst,
        [[row[key] for key in CELL_KEYS] for row in report_rows * 2],
        CELLS_SCHEMA,
    )

    def weighted_mean(value_col, flag_col):
        weight = F.when(F.col(flag_col) & F.isnotnull(value_col), F.col("weight"))
        return F.sum(weight * F.col(value_col)) / F.sum(weight)

    count_filters = {
        "units_sold": F.lit(True),
        "quote_units": F.col("quote_flag"),
        "ai_units": F.col("ai_flag"),
    }
    mean_exprs = {
        "quote_asp": weighted_mean("price", "quote_flag"),
        "quote_avg": weighted_mean("quote", "quote_flag"),
    }
    mean_exprs |= {
        f"{column}_avg": weighted_mean(column, "ai_flag")
        for column in ("ai", "ai_low", "ai_high")
    }
    totals = (
        get_drilldown_sales(cells, *TABLES)
        .groupBy(*CELL_KEYS)
        .agg(
            *(
                F.size(F.collect_set(F.when(flag, F.col("lot_nbr")))).alias(name)
                for name, flag in count_filters.items()
            ),
            *(expr.alias(name) for name, expr in mean_exprs.items()),
        )
    )
    totals_by_key = {row[: len(CELL_KEYS)]: row for row in totals.collect()}
    assert len(totals_by_key) == len(report_rows) > 100
    for row in report_rows:
        actual = totals_by_key[tuple(row[key] for key in CELL_KEYS)]
        assert [actual[name] for name in count_filters] == [
            row[name] or 0 for name in count_filters
        ]
        for name in mean_exprs:
            assert actual[name] == (
                None
                if row[name] is None
                else pytest.approx(row[name], abs=0.00501, rel=1e-12)
            )


def test_months_between_periods_are_dynamically_pruned(analyst):
    run_dates = (date(2025, 2, 3), date(2026, 7, 20))
    cells = create_local_df(
        analyst,
        [
            (run_date, "Insurance", "Summary", "Past Month", None)
            for run_date in run_dates
        ],
        CELLS_SCHEMA,
    )
    sales = get_drilldown_sales(cells, *TABLES)
    assert max(count_scanned_partitions(sales, "lot_fact")) == 2
    assert {sale_date.replace(day=1) for sale_date in values(sales, "inv_dt")} == {
        date(2025, 1, 1),
        date(2026, 6, 1),
    }
    assert analyst.table(TABLES[0]).select("inv_month").distinct().count() > 10


def test_drilldown_skips_bucketed_scan_for_skewed_lots(analyst):
    cells = create_local_df(
        analyst,
        [(date(2026, 7, 20), "Insurance", "Summary", "Past Month", None)],
        CELLS_SCHEMA,
    )
    nodes = get_executed_nodes(get_drilldown_sales(cells, *TABLES))
    scans = [
        node
        for node in nodes
        if node.nodeName().startswith("Scan") and node.nodeName().endswith("_fact")
    ]
    scan_modes = {
        ("NOT busy_lot" in scan.partitionFilters().toString(), scan.bucketedScan())
        for scan in scans
    }
    assert scan_modes == {(True, True), (False, False)}


def test_unknown_report_cells_return_no_sales(analyst):
    rows = [
        (None, "Fleet", "Summary", "Past Month", None),
        (date(2026, 7, 20), "Fleet", "Summary", "Someday", None),
    ]
    assert (
        get_drilldown_sales(
            create_local_df(analyst, rows, CELLS_SCHEMA).withColumn(
                "inv_dt", F.lit("clash")
            ),
            *TABLES,
        ).collect()
        == []
    )


def test_alert_drilldown_returns_only_cleansed_sales_for_breach(spark, tables):
    sales = [
        lot(1),
        lot(2),
        lot(3, cat_id=7),
        lot(4, inv_dt="2026-07-01"),
        lot(5, bu_hrchy_levl2="Insurance"),
    ]
    scorings = [
        make_scoring(1, 1000),
        make_scoring(1, 1200),
        make_scoring(3, 5000),
        make_scoring(4, 5000),
        make_scoring(5, 1030),
    ]
    actual_df = alert_drill_job(
        spark, tables(lot_fact=sales, score_fact=scorings), [date(2026, 7, 20)]
    )
    expected = {
        "segment": "Fleet",
        "estimator": "ai",
        "mean_err_pct": 0.1,
        "lot_nbr": 1,
        "value": 1100.0,
    }
    assert_same_rows(collect_dicts(actual_df), [expected])


def test_publish_job_uses_bucketed_tables_for_catalog_source(
    analyst, awkward_dir, tmp_path
):
    plan = (
        get_published_reports(analyst, "catalog:drilled", date(2026, 7, 20))
        ._jdf.queryExecution()
        .executedPlan()
    )
    assert (
        "Bucketed: true" in plan.toString()
        and "output_details_json" not in plan.toString()
    )
    publish_to_store_job(
        analyst,
        "catalog:drilled",
        output_dir=f"{tmp_path}/work",
        store_uri=f"{tmp_path}/store",
    )
    assert_matches_sql(
        newest_snapshot(analyst, f"{tmp_path}/store"),
        awkward_dir,
        jobs_sql.WEEKLY_REPORT_JOB,
    )
