"""Test that streaming results match batch results regardless of arrival order, micro-batch size or restarts."""

import pytest
from pyspark.errors import StreamingQueryException
from pyspark.sql import functions as F

from lotgauge.catalog import named_queries
from lotgauge.sources.batches import BatchLog, BatchTable
from lotgauge.sources.store import Store
from lotgauge.sources.tables import stream_table
from lotgauge.streaming import sql
from lotgauge.streaming.corrections import stream_lot_updates
from lotgauge.streaming.ingest import ScoreIngest, stream_score_ingest
from lotgauge.streaming.sales import stream_monthly_error_alerts
from lotgauge.streaming.scorings import aggregate_lot_state, stream_rescoring_sessions
from lotgauge.streaming.sinks import RunningTotals, run_available_now
from tests.awkward import generate_edge_case_tables
from tests.support import (
    Stopped,
    append_parquet_file,
    answer,
    assert_matches_sql,
    lot,
    make_scoring,
    get_reference_sql,
    update,
    values,
)

STREAMED_TABLES = {
    "stream_score_ingest": ["score_fact"],
    "stream_lot_score_state": ["score_fact"],
    "stream_scoring_health": ["score_fact"],
    "stream_rescoring_sessions": ["score_fact"],
    "stream_sale_score_join": ["lot_fact", "score_fact"],
    "stream_monthly_error_alerts": ["lot_fact"],
    "stream_lot_updates": ["lot_updates"],
}


@pytest.mark.parametrize("name", STREAMED_TABLES)
def test_handles_out_of_order_data_and_failure_after_write(
    spark, tables, output_dir, monkeypatch, name
):
    query = named_queries()[name]
    rows = generate_edge_case_tables(seed=11)
    streamed_tables = STREAMED_TABLES[name]
    data_dir = tables(
        **{
            table: rows[table][::3] if table in streamed_tables else rows[table]
            for table in rows
        }
    )
    assert_matches_sql(
        query(spark, data_dir, output_dir), data_dir, get_reference_sql(query)
    )

    original_write = BatchTable.write

    def write_then_fail(*args):
        original_write(*args)
        raise Stopped

    for table in streamed_tables:
        append_parquet_file(data_dir, table, rows[table][1::3])
    with monkeypatch.context() as patch, pytest.raises(
        StreamingQueryException, match="Stopped"
    ):
        patch.setattr(BatchTable, "write", write_then_fail)
        query(spark, data_dir, output_dir)

    for table in streamed_tables:
        append_parquet_file(data_dir, table, rows[table][2::3])
    assert_matches_sql(
        query(spark, data_dir, output_dir), data_dir, get_reference_sql(query)
    )
    append_parquet_file(data_dir, streamed_tables[0], [])
    assert_matches_sql(
        query(spark, data_dir, output_dir), data_dir, get_reference_sql(query)
    )


def test_one_file_per_batch(spark, tables, output_dir):
    data_dir = tables()
    scorings = generate_edge_case_tables(seed=5)["score_fact"]
    for file_index in range(3):
        append_parquet_file(data_dir, "score_fact", scorings[file_index::3])
    state = RunningTotals(spark, output_dir, "state", ["lot"])
    run_available_now(
        state.writer(
            aggregate_lot_state(
                stream_table(spark, data_dir, "score_fact", files_per_batch=1)
            )
        )
    )
    assert len(Store(spark, output_dir, "state").names()) == 4
    assert_matches_sql(state.read(), data_dir, sql.STREAM_LOT_SCORE_STATE)


def test_compaction_counts_a_replayed_batch_once(spark, output_dir):
    table = BatchTable(
        spark,
        output_dir,
        "sums",
        lambda df: df.agg(F.sum("id").alias("id")),
        max_parts=2,
    )
    for batch_id in (0, 1, 2, 2, 3, 3):
        table.write(spark.range(10**batch_id, 10**batch_id + 1), batch_id)
    assert values(table.read(), "id") == [1111]
    assert len(Store(spark, output_dir, "sums").names()) == 2
    with pytest.raises(RuntimeError, match="cannot follow batch 3"):
        table.write(spark.range(1), 0)


def test_batch_log_prunes_batches_outside_the_lookup_range(spark, output_dir):
    log = BatchLog(spark, output_dir, "log", ordered_by="id")
    for batch_id, bounds in enumerate([(0, 10), (0, 0), (10, 20), (20, 30)]):
        log.write(spark.range(*bounds), batch_id)
    in_range_df = log.earlier_near(spark.range(21, 23), batch_id=3, reach=3)
    assert values(in_range_df, "id") == [18, 19]
    assert all("batch-2" in path for path in in_range_df.inputFiles())


def test_late_scoring_merges_two_sessions(spark, tables, output_dir):
    data_dir = tables(
        score_fact=[
            make_scoring(1, 5, f"2026-06-01 {time}")
            for time in ("10:00", "10:10", "11:10", "11:40")
        ]
    )
    assert values(
        stream_rescoring_sessions(spark, data_dir, output_dir), "scorings"
    ) == [2, 2]
    within_gap = make_scoring(1, None, "2026-06-01 10:40")
    beyond_gap = make_scoring(1, 5, "2026-06-01 12:10:00.000001")
    append_parquet_file(data_dir, "score_fact", [within_gap, beyond_gap])
    assert values(
        stream_rescoring_sessions(spark, data_dir, output_dir), "scorings", "failed"
    ) == [(5, 1)]


def test_stale_upsert_does_not_restore_a_deleted_sale(spark, tables, output_dir):
    delete_event = update(1, 7, "delete", "2026-07-02")
    data_dir = tables(lot_updates=[delete_event])
    stream_lot_updates(spark, data_dir, output_dir)
    append_parquet_file(
        data_dir, "lot_updates", [update(2, 7, "upsert", "2026-07-01"), delete_event]
    )
    assert values(
        stream_lot_updates(spark, data_dir, output_dir), "deleted", "price", "updates"
    ) == [(True, None, 2)]


def test_ingest_deduplicates_valid_and_quarantined_rows_by_raw_payload(
    spark, tables, output_dir
):
    # The truncated JSON payload is a synthetic case.
    payloads = [answer(5), answer(5) + " ", answer(5)[:-1], "", None]
    initial_rows = [
        make_scoring(1, None, output_details_json=payload) for payload in payloads
    ]
    data_dir = tables(score_fact=initial_rows * 2)
    stream_score_ingest(spark, data_dir, output_dir)
    append_parquet_file(
        data_dir,
        "score_fact",
        [{**row, "load_ts": "2026-07-20"} for row in initial_rows],
    )
    assert values(stream_score_ingest(spark, data_dir, output_dir), "estimate") == [
        5,
        5,
    ]
    assert values(
        ScoreIngest(spark, output_dir).quarantine.read(), "output_details_json"
    ) == [None, "", payloads[2]]


def test_later_scorings_update_alerts_for_earlier_sales(spark, tables, output_dir):
    def collect_ai_alerts():
        alerts_df = stream_monthly_error_alerts(spark, data_dir, output_dir).filter(
            "estimator = 'ai'"
        )
        return values(alerts_df, "row_count", "mean_err_pct", "breached")

    data_dir = tables(
        lot_fact=[lot(1), lot(1), lot(2)], score_fact=[make_scoring(1, 1000)]
    )
    assert collect_ai_alerts() == [(2, 0.0, False)]
    append_parquet_file(
        data_dir, "score_fact", [make_scoring(1, 2000), make_scoring(2, 600)]
    )
    assert collect_ai_alerts() == [(3, 0.2, True)]
