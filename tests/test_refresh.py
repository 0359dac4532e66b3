"""Tests for incrementally refreshing the catalog fact tables without a full reload."""

from pathlib import Path
from unittest import mock

import pytest
from pyspark.sql import SparkSession

from lotgauge.plans.warehouse import sql
from lotgauge.plans.warehouse.fact_tables import store_facts
from lotgauge.plans.warehouse.refresh import catalog_refresh_job, refresh_facts
from lotgauge.plans.warehouse.reports import get_default_database, table_reports
from lotgauge.session import clone_session
from lotgauge.sources.tables import read_facts
from tests.support import (
    Stopped,
    assert_matches_sql,
    assert_same_rows,
    get_executed_nodes,
    lot,
    walk_plan,
    collect_dicts,
    make_scoring,
    update,
    values,
)

NO_CHANGES = {"lot_fact": [], "score_fact": []}
SALES = [
    lot(month, inv_dt=f"2026-0{month}-10", quote_amt=None) for month in range(1, 7)
]
SCORINGS = [
    make_scoring(1, 900, "2026-05-01 08:00"),
    make_scoring(2, 900, "2026-06-01 08:00"),
    make_scoring(3, 900, load_ts=None),
]


@pytest.fixture
def database(spark, tables, output_dir):
    store_facts(
        *read_facts(spark, tables(lot_fact=SALES, score_fact=SCORINGS)),
        get_default_database(output_dir),
        output_dir,
    )
    return get_default_database(output_dir)


def assert_catalog_matches_source(spark, database, data_dir):
    for catalog_df, source_df in zip(
        read_facts(spark, f"catalog:{database}"), read_facts(spark, data_dir)
    ):
        assert_same_rows(collect_dicts(catalog_df), collect_dicts(source_df))


def test_refresh_writes_only_changed_partitions_and_preserves_existing_files(
    spark, tables, database, output_dir
):
    mtimes = {
        file: file.stat().st_mtime_ns for file in Path(output_dir).rglob("*.parquet")
    }
    swapped_quote_sale = {**SALES[1], "quote_amt_new": None, "quote_amt": 1000}
    sales = [
        SALES[0],
        swapped_quote_sale,
        SALES[3],
        SALES[4],
        SALES[4],
        SALES[5],
        lot(7, inv_dt="2026-07-01"),
    ]
    scorings = [
        *SCORINGS,
        make_scoring(2, 950, "2026-06-01 08:00"),
        make_scoring(7, 800, "2026-06-08 00:00"),
    ]
    updated_dir = tables(lot_fact=sales, score_fact=scorings)

    assert refresh_facts(*read_facts(spark, updated_dir), database) == {
        "lot_fact": ["2026-02-01", "2026-03-01", "2026-05-01", "2026-07-01"],
        "score_fact": ["2026-06-01", "2026-06-08"],
    }
    assert_catalog_matches_source(spark, database, updated_dir)
    assert values(spark.table(f"{database}.score_fact"), "estimate") == [
        800,
        900,
        900,
        900,
        950,
    ]
    assert refresh_facts(*read_facts(spark, updated_dir), database) == NO_CHANGES
    assert mtimes == {file: file.stat().st_mtime_ns for file in mtimes}
    assert [table.name for table in spark.catalog.listTables(database)] == [
        "lot_fact",
        "score_fact",
    ]


def test_interrupted_refresh_resumes_and_loads_late_and_undated_scorings(
    spark, tables, database
):
    late_scorings = [
        make_scoring(4, 700, "2025-01-01 08:00"),
        make_scoring(5, 700, load_ts=None),
    ]
    updated_dir = tables(
        lot_fact=[{**SALES[0], "inv_dt": "2026-02-10"}, *SALES[1:]],
        score_fact=SCORINGS + late_scorings,
    )
    original_sql = SparkSession.sql

    def fail_on_february_partition(session, statement):
        if "2026-02-01" in statement:
            raise Stopped
        return original_sql(session, statement)

    with mock.patch.object(
        SparkSession, "sql", fail_on_february_partition
    ), pytest.raises(Stopped):
        refresh_facts(*read_facts(spark, updated_dir), database)
    remaining_partitions = {
        "lot_fact": ["2026-02-01"],
        "score_fact": ["earliest", "undated"],
    }
    assert (
        refresh_facts(*read_facts(spark, updated_dir), database) == remaining_partitions
    )
    assert_catalog_matches_source(spark, database, updated_dir)


def test_refreshed_tables_match_reference_reports_and_keep_shuffle_free_joins(
    spark, awkward_dir, output_dir
):
    lot_fact, score_fact = read_facts(spark, awkward_dir)
    initial_facts = lot_fact.filter("inv_dt < '2026-06-20'"), score_fact.filter(
        "load_ts < '2026-06-01'"
    )
    facts = store_facts(
        *initial_facts, get_default_database(output_dir), output_dir, buckets=5
    )
    session = clone_session(spark)
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    assert 0 < session.table(facts.scores).count() < score_fact.count()

    refresh_facts(lot_fact, score_fact, get_default_database(output_dir))
    assert values(
        session.table(facts.scores).filter("lot = 1").select("busy_lot").distinct(),
        "busy_lot",
    ) == [True]
    reports_df = table_reports(session, facts.lots, facts.scores)
    assert_matches_sql(reports_df, awkward_dir, sql.all_reports("2026-07-20"))
    join_subtrees = [
        walk_plan(node)
        for node in get_executed_nodes(reports_df)
        if node.nodeName() == "SortMergeJoin"
    ]
    assert (
        sum(
            not any("Exchange" in node.nodeName() for node in subtree)
            for subtree in join_subtrees
        )
        == 2
    )


def test_refresh_job_applies_corrections_only_to_affected_partitions(
    spark, tables, database, output_dir
):
    corrections = [update(1, 1, "delete"), update(2, 2), update(2, 2)]
    updated_dir = tables(lot_fact=SALES, score_fact=SCORINGS, lot_updates=corrections)
    assert values(
        catalog_refresh_job(spark, updated_dir, output_dir),
        "fact",
        "part",
        "row_count",
        "refreshed",
    ) == [
        *(("lot_fact", f"2026-0{month}-01", 1, False) for month in (3, 4, 5)),
        ("lot_fact", "2026-06-01", 2, True),
        *(
            ("score_fact", batch, 1, False)
            for batch in ("2026-06-01", "earliest", "undated")
        ),
    ]


def test_refresh_rejects_tables_not_created_by_initial_load(
    spark, empty_dir, output_dir
):
    database = get_default_database(output_dir)
    facts = read_facts(spark, empty_dir)
    spark.sql(f"CREATE DATABASE {database}")
    for name, df in zip(("lot_fact", "score_fact"), facts):
        df.write.saveAsTable(f"{database}.{name}")
    with pytest.raises(ValueError, match="holds no load"):
        refresh_facts(*facts, database)
