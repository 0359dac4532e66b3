"""Tests for the catalog fact tables and the reports that jobs and SQL users run on them."""

import re
import uuid
from datetime import date, timedelta
from pathlib import Path

import pytest
from pyspark.sql import functions as F

from lotgauge import cli
from lotgauge.catalog import named_queries
from lotgauge.functions.periods import period_bounds_sql, explode_periods
from lotgauge.plans.reports import sql as reports_sql
from lotgauge.plans.reports.definitions import REPORTS
from lotgauge.plans.reports.details import detail_insurance_make
from lotgauge.plans.reports.summary import summary_report
from lotgauge.plans.warehouse import sql
from lotgauge.plans.warehouse.fact_tables import FactTables, store_facts
from lotgauge.plans.warehouse.reports import (
    call_report_functions,
    create_report_functions,
    load_warehouse,
    table_reports,
)
from lotgauge.session import clone_session
from lotgauge.sources.tables import (
    SchemaError,
    UnknownTableError,
    read_facts,
    read_table,
)
from tests.support import (
    MAX_JIT_METHOD_BYTES,
    assert_matches_sql,
    assert_same_rows,
    get_executed_nodes,
    get_max_method_sizes,
    lot,
    walk_plan,
    count_scanned_partitions,
    collect_dicts,
    make_scoring,
    values,
    written_plans,
)


def unique_name():
    return f"test_{uuid.uuid4().hex}"


def find_shuffle_free_joins(nodes):
    joins = [node for node in nodes if node.nodeName() == "SortMergeJoin"]
    return [
        join
        for join in joins
        if not any("Exchange" in node.nodeName() for node in walk_plan(join))
    ]


@pytest.fixture(scope="module")
def user(spark, awkward_dir, tmp_path_factory):
    """Return a separate session on a database of the edge-case tables, with auto-broadcast disabled to mimic large inputs."""
    database = unique_name()
    load_warehouse(
        *read_facts(spark, awkward_dir),
        database,
        str(tmp_path_factory.mktemp("catalog")),
    )
    session = clone_session(spark)
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    session.sql(f"USE {database}")
    return session


def test_load_preserves_rows_and_isolates_skewed_lot(user, awkward_dir):
    database = user.catalog.currentDatabase()
    for stored_df, source_df in zip(
        read_facts(user, f"catalog:{database}"), read_facts(user, awkward_dir)
    ):
        assert stored_df.dtypes == source_df.dtypes
        assert_same_rows(collect_dicts(stored_df), collect_dicts(source_df))
    assert set(values(user.table("score_fact").filter("busy_lot"), "lot")) == {1}
    assert set(values(user.table("lot_fact").filter("lot_nbr = 1"), "busy_lot")) == {
        True
    }


def test_non_skewed_lots_join_scorings_without_shuffle(user):
    nodes = get_executed_nodes(table_reports(user, "reported_lots", "reported_scores"))
    join_scans = [
        node
        for node in walk_plan(find_shuffle_free_joins(nodes)[0])
        if node.nodeName().startswith("Scan")
    ]
    assert sorted(scan.nodeName().rpartition(".")[2] for scan in join_scans) == [
        "lot_fact",
        "lot_fact",
        "score_fact",
    ]
    assert all(
        scan.bucketedScan() and "NOT busy_lot" in scan.partitionFilters().toString()
        for scan in join_scans
    )

    all_scans = [node for node in nodes if node.nodeName().startswith("Scan")]
    skewed_scans = [
        scan
        for scan in all_scans
        if "NOT busy_lot" not in scan.partitionFilters().toString()
    ]
    assert (
        len(all_scans) == 6
        and len(skewed_scans) == 3
        and not any(scan.bucketedScan() for scan in skewed_scans)
    )
    assert not any(
        "output_details_json" in scan.requiredSchema().toString() for scan in all_scans
    )


def test_generated_methods_stay_within_jit_limit(user):
    assert (
        max(get_max_method_sizes(table_reports(user, "lot_fact", "score_fact")))
        <= MAX_JIT_METHOD_BYTES
    )


def test_reports_prune_month_partitions(user):
    months = values(
        user.sql("SELECT DISTINCT inv_month FROM lot_fact WHERE NOT busy_lot"),
        "inv_month",
    )
    assert months[0] == date(2024, 12, 1) and len(months) > 10
    assert (
        max(
            count_scanned_partitions(
                user.sql("FROM summary_report(DATE '2026-06-15')"), "lot_fact"
            )
        )
        == 4
    )
    assert (
        max(
            count_scanned_partitions(
                user.sql("FROM detail_fleet_acv(DATE '2026-06-15')"), "lot_fact"
            )
        )
        == len(months) - 1
    )


@pytest.mark.parametrize("query", [summary_report, detail_insurance_make])
def test_sql_function_matches_dataframe_report_without_python_udfs(
    user, awkward_dir, query
):
    actual_df = user.sql(f"SELECT * FROM {query.__name__}(DATE '2026-03-01')")
    expected_df = query(user, awkward_dir, date(2026, 3, 1))
    assert actual_df.dtypes == expected_df.dtypes and actual_df.collect()
    assert_same_rows(collect_dicts(actual_df), collect_dicts(expected_df))
    assert not any(
        re.search("Python|Arrow|Pandas", node.nodeName())
        for node in get_executed_nodes(actual_df)
    )


@pytest.mark.parametrize(
    "name",
    [
        "summary_report",
        "detail_fleet_grade",
        "detail_insurance_acv",
        "all_detail_reports",
    ],
)
def test_named_report_on_catalog_joins_without_shuffle_and_prunes_json_columns(
    user, awkward_dir, name
):
    query = named_queries()[name]
    catalog_df = query(user, f"catalog:{user.catalog.currentDatabase()}")
    file_df = query(user, awkward_dir)
    assert (
        catalog_df.dtypes == file_df.dtypes
        and catalog_df.collect() == file_df.collect() != []
    )
    nodes = get_executed_nodes(catalog_df)
    scans = [node for node in nodes if node.nodeName().startswith("Scan")]
    assert find_shuffle_free_joins(nodes) and not any(
        "json" in scan.requiredSchema().toString() for scan in scans
    )


def test_named_summary_on_catalog_prunes_month_partitions(user):
    report = summary_report(
        user, f"catalog:{user.catalog.currentDatabase()}", date(2026, 6, 15)
    )
    assert max(count_scanned_partitions(report, "lot_fact")) == 4


def test_all_reports_are_registered_as_sql_functions(user):
    function_names = {
        name.rpartition(".")[2]
        for name in values(user.sql("SHOW USER FUNCTIONS"), "function")
    }
    assert (
        function_names == {report.name for report in REPORTS}
        and len(function_names) == 13
    )


def test_call_report_functions_joins_facts_once_per_segment_for_details(
    user, awkward_dir
):
    cached_before = set(user.sparkContext._jsc.getPersistentRDDs())
    with written_plans() as plans:
        reports = call_report_functions(
            user, user.catalog.currentDatabase(), date(2026, 7, 20)
        )
    assert_matches_sql(reports, awkward_dir, sql.all_reports("2026-07-20"))
    assert set(user.sparkContext._jsc.getPersistentRDDs()) <= cached_before

    has_parquet_scan = [
        any(node.nodeName().startswith("Scan parquet") for node in plan)
        for plan in plans
    ]
    assert has_parquet_scan == [True] + [False] * 12
    cached_plans = [
        node.relation().cachedPlan()
        for plan in plans
        for node in plan
        if "InMemory" in node.getClass().getName()
    ]
    assert len({plan.id() for plan in cached_plans}) == 4
    scans = [
        node
        for plan in cached_plans[:2]
        for node in walk_plan(plan)
        if node.nodeName().startswith("Scan")
    ]
    scan_modes = {
        ("NOT busy_lot" in scan.partitionFilters().toString(), scan.bucketedScan())
        for scan in scans
    }
    assert scan_modes == {(True, True), (False, False)}


def test_reports_accept_any_view_with_fact_columns(spark, awkward_dir):
    session = clone_session(spark)
    lot_fact, score_fact = read_facts(session, awkward_dir)
    conflicting_columns = dict.fromkeys(
        ["segment", "price", "run_date", "inv_month", "busy_lot", "estimate"],
        F.lit("other"),
    )
    lot_fact.withColumns(conflicting_columns).createTempView("`odd name`")
    score_fact.withColumns(conflicting_columns).createTempView("answers")
    reports = table_reports(session, "`odd name`", "answers", date(2025, 2, 28))
    assert_matches_sql(reports, awkward_dir, sql.all_reports("2025-02-28"))
    create_report_functions(session, "`odd name`", "answers")
    assert_matches_sql(
        session.sql("FROM summary_report(DATE '2026-07-20')"),
        awkward_dir,
        reports_sql.SUMMARY_REPORT,
    )


def test_unknown_table_or_missing_column_raises(user):
    with pytest.raises(
        UnknownTableError, match="no table or view named nowhere.scores"
    ):
        table_reports(user, "lot_fact", "nowhere.scores")
    user.sql("CREATE TEMPORARY VIEW partial AS SELECT * EXCEPT (cat_id) FROM lot_fact")
    with pytest.raises(
        SchemaError,
        match="partial does not match the schema of lot_fact: cat_id is missing",
    ):
        create_report_functions(user, "partial", "score_fact")


def test_reload_replaces_rows_without_deleting_files(
    spark, user, tables, output_dir, tmp_path
):
    database = unique_name()
    store_facts(
        *read_facts(spark, tables(lot_fact=[lot(1), lot(2, inv_dt="2026-05-05")])),
        database,
        output_dir,
    )
    spark.sql(f"CREATE VIEW {database}.sales AS SELECT * FROM {database}.lot_fact")
    assert values(spark.table(f"{database}.sales"), "lot_nbr") == [1, 2]
    initial_files = set(Path(output_dir).rglob("*.parquet"))

    store_facts(
        *read_facts(
            spark, tables(lot_fact=[lot(1)], score_fact=[make_scoring(1, 900)])
        ),
        database,
        output_dir,
    )
    assert values(spark.table(f"{database}.sales"), "lot_nbr") == [1]
    assert initial_files < set(Path(output_dir).rglob("*.parquet"))
    table_args = [
        "--lot-table",
        f"{database}.lot_fact",
        "--score-table",
        f"{database}.score_fact",
    ]
    cli.main(
        [
            "table_reports",
            *table_args,
            "--run-date",
            "2026-07-20",
            "--save",
            f"{tmp_path}/reports",
        ]
    )
    assert values(spark.read.parquet(f"{tmp_path}/reports"), "ai_avg") == [900] * 14
    # Separate loads may classify different lots as skewed.
    assert not FactTables.named(user, f"{database}.lot_fact", "score_fact").busy_apart


def test_load_refuses_to_overwrite_table_it_did_not_create(
    spark, empty_dir, output_dir
):
    database = unique_name()
    spark.sql(f"CREATE DATABASE {database}")
    spark.range(3).write.saveAsTable(f"{database}.score_fact")
    with pytest.raises(ValueError, match="was not made by a load"):
        store_facts(*read_facts(spark, empty_dir), database, output_dir)
    assert (
        spark.table(f"{database}.score_fact").count() == 3
        and not Path(output_dir).exists()
    )


def test_catalog_timestamps_are_read_as_utc(spark, tables):
    session = clone_session(spark)
    database = unique_name()
    requests = [{"request_id": 1, "requested_at": "2026-11-01 04:00:00.000001"}]
    source_df = read_table(session, tables(run_requests=requests), "run_requests")
    session.sql(f"CREATE DATABASE {database}")
    timestamp_df = source_df.withColumn(
        "requested_at", F.col("requested_at").cast("timestamp")
    )
    timestamp_df.write.saveAsTable(f"{database}.run_requests")
    session.conf.set("spark.sql.session.timeZone", "America/St_Johns")
    assert (
        read_table(session, f"catalog:{database}", "run_requests").collect()
        == source_df.collect()
    )


def test_sql_period_bounds_match_dataframe_periods(spark):
    start_date = date(2023, 12, 25)
    end_date = date(2025, 1, 10)
    days = spark.sql(
        f"SELECT explode(sequence(DATE '{start_date}', DATE '{end_date}')) AS day"
    )
    stack_args = (
        f"'{name}', {start}, {end}"
        for name, (start, end) in period_bounds_sql("day").items()
    )
    sql_rows = days.selectExpr("day", f"stack(3, {', '.join(stack_args)})").collect()
    assert sorted(sql_rows) == sorted(
        days.select("day", explode_periods(F.col("day"))).drop("period_rank").collect()
    )
    assert len(sql_rows) == 3 * (end_date - start_date + timedelta(1)).days
