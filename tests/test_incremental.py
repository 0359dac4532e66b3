"""Tests that stored tables remain correct when jobs are interrupted, rerun or given new input."""

from datetime import date

import pytest

from lotgauge.plans.incremental import sql
from lotgauge.plans.incremental.corrections import (
    daily_totals_refresh,
    lot_updates_merge,
)
from lotgauge.plans.incremental.latest_scores import (
    LatestScoringsTable,
    latest_score_upsert,
)
from lotgauge.plans.preparation.loading import lot_fact_load
from lotgauge.sources.store import StoredTable
from tests.support import (
    Stopped,
    append_parquet_file,
    assert_matches_sql,
    lot,
    make_scoring,
    stop_at_commit,
    update,
    values,
)


def test_load_partitions_by_month_quarantines_invalid_rows_and_overwrites(
    spark, tables, output_dir
):
    lot_fact_load(
        spark,
        tables(lot_fact=[lot(9, inv_dt="2020-01-01"), lot(8, acv=-1)]),
        output_dir=output_dir,
    )
    lots = [
        lot(1),
        lot(1),
        lot(2, inv_dt="2026-05-31", acv=None),
        lot(3, inv_dt="2026-07-21", acv=-1),
        lot(4, acv=-1),
    ]
    lot_fact_load(spark, tables(lot_fact=lots), output_dir=output_dir)
    loaded_table = StoredTable(spark, output_dir, "loaded_lots")
    assert {
        partition: values(loaded_table.read([partition]), "lot_nbr")
        for partition in loaded_table.names()
    } == {
        "2026-05-01": [2],
        "2026-06-01": [1, 1],
    }
    quarantined_df = StoredTable(spark, output_dir, "quarantined_lots").read()
    assert values(quarantined_df, "lot_nbr", "outcome") == [
        (3, "future_sale"),
        (4, "negative_amount"),
    ]


def test_merge_resumes_idempotently_and_rewrites_only_affected_months(
    spark, tables, output_dir
):
    lots = [lot(1, inv_dt="2026-01-05"), lot(2, inv_dt="2026-02-05"), lot(3), lot(3)]
    updates = [
        update(1, 2, "delete", "2026-07-02"),
        update(2, 2, "upsert", "2026-07-01"),
        update(3, 3, high_bid_amt=5),
        update(4, 1, "UPSERT"),
        update(5, 1, inv_dt=None),
    ]
    data_dir = tables(lot_fact=lots, lot_updates=updates)
    target_table = StoredTable(spark, output_dir, "merged_lots")
    with stop_at_commit(2), pytest.raises(Stopped):
        lot_updates_merge(spark, data_dir, output_dir)
    assert values(target_table.read(), "lot_nbr") == [1, 2, 3, 3]
    january_path = target_table.location("2026-01-01")

    for _ in range(2):
        merged_df = lot_updates_merge(spark, data_dir, output_dir)
        assert values(merged_df, "lot_nbr", "high_bid_amt", "update_id") == [
            (1, 1000, None),
            (3, 5, 3),
        ]
    assert target_table.location("2026-01-01") == january_path
    assert values(
        StoredTable(spark, output_dir, "quarantined_updates").read(), "update_id"
    ) == [4, 5]


def test_daily_totals_refresh_applies_appended_updates(spark, tables, output_dir):
    data_dir = tables(
        lot_fact=[lot(1), lot(2, inv_dt="2026-01-05")],
        lot_updates=[update(1, 1, inv_dt="2026-06-11")],
    )
    for _ in range(2):
        totals = daily_totals_refresh(spark, data_dir, output_dir)
        assert values(totals, "inv_dt", "refreshed") == [
            (date(2026, 1, 5), False),
            (date(2026, 6, 11), True),
        ]
    append_parquet_file(data_dir, "lot_updates", [update(2, 1, inv_dt="2026-06-12")])
    assert_matches_sql(
        daily_totals_refresh(spark, data_dir, output_dir),
        data_dir,
        sql.DAILY_TOTALS_REFRESH,
    )


def test_upsert_resumes_from_last_committed_batch_and_is_idempotent(
    spark, awkward_dir, output_dir
):
    with stop_at_commit(2), pytest.raises(Stopped):
        latest_score_upsert(spark, awkward_dir, output_dir)
    assert LatestScoringsTable(spark, output_dir).table.last_batch() == 2

    for commits_needed in (2, 1):
        with stop_at_commit(commits_needed):
            latest_df = latest_score_upsert(spark, awkward_dir, output_dir)
        assert_matches_sql(latest_df, awkward_dir, sql.LATEST_SCORE_UPSERT)


def test_upsert_applies_rows_appended_to_last_batch_and_ignores_stale_scorings(
    spark, tables, output_dir
):
    data_dir = tables(
        score_fact=[make_scoring(nbr, 100, "2026-06-10") for nbr in (1, 2)]
    )
    latest_score_upsert(spark, data_dir, output_dir)
    append_parquet_file(
        data_dir,
        "score_fact",
        [
            make_scoring(1, 7, "2026-06-09", load_ts="2026-07-05"),
            make_scoring(2, 7, "2026-07-05"),
        ],
    )
    latest_df = latest_score_upsert(spark, data_dir, output_dir)
    assert values(latest_df, "lot", "estimate", "batch_nbr") == [(1, 100, 2), (2, 7, 3)]
