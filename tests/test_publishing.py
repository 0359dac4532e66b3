"""Tests for publishing multiple run dates and for incremental weekly reporting from persisted state."""

import inspect
from datetime import date
from pathlib import Path
from unittest import mock

import pyarrow.parquet as pq
import pytest

from lotgauge.plans.incremental import reports
from lotgauge.plans.incremental.reports import incremental_report_job
from lotgauge.plans.jobs import sql
from tests.support import (
    Stopped,
    append_parquet_file,
    assert_same_rows,
    lot,
    collect_dicts,
    make_scoring,
    stop_at_commit,
    update,
    values,
)

DASH = "\N{EM DASH}"


def make_request(request_id, run_date, requested_at="2026-07-21 06:00"):
    return {
        "request_id": request_id,
        "run_date": run_date,
        "requested_at": requested_at,
    }


def test_weekly_run_ingests_only_new_rows_and_resumes_after_failure(
    spark, tables, output_dir
):
    first_date = date(2026, 7, 13)
    second_date = date(2026, 7, 20)
    initial_scorings = [
        make_scoring(1, 1000, "2026-06-05", load_ts=None),
        make_scoring(2, 500),
    ]
    new_rows = {
        "score_fact": [
            make_scoring(1, 2000, "2026-06-01", load_ts="2026-07-13"),
            make_scoring(1, 9, load_ts="2026-07-20"),
        ],
        "lot_updates": [
            update(1, 2, "delete", "2026-07-13"),
            update(2, 3, at="2026-07-19"),
            update(3, 4, at=second_date),
        ],
    }
    lots = [lot(1), lot(2), lot(3, inv_dt="2026-05-05")]
    full_dir = tables(
        lot_fact=lots,
        score_fact=initial_scorings + new_rows["score_fact"],
        lot_updates=new_rows["lot_updates"],
    )
    # The first week takes five commits; interrupt the second after its scorings are committed.
    with stop_at_commit(6), pytest.raises(Stopped):
        incremental_report_job(spark, full_dir, [first_date, second_date], output_dir)

    snapshots_df = incremental_report_job(
        spark, tables(**new_rows), [first_date, second_date], output_dir
    )
    monthly_df = snapshots_df.filter(
        "period = 'Past Month' AND dimension IN ('Summary', 'ACV_Bucket')"
    )
    assert values(
        monthly_df, "run_date", "dimension", "units_sold", "ai_coverage", "ai_avg"
    ) == [
        (first_date, "ACV_Bucket", 2, 1.0, 750),
        (first_date, "Summary", 2, 1.0, 750),
        (second_date, "ACV_Bucket", 2, 0.5, 1000),
        (second_date, "Summary", 2, 0.5, 1500),
    ]
    with pytest.raises(ValueError, match="cannot go back"):
        incremental_report_job(spark, full_dir, [date(2026, 7, 6)], output_dir)


def test_incremental_run_with_late_arriving_rows_matches_full_recompute(
    spark, tables, output_dir
):
    first_date = date(2026, 7, 13)
    second_date = date(2026, 7, 20)
    data_dir = tables(
        lot_fact=[lot(1), lot(2), lot(3), lot(4)],
        score_fact=[
            make_scoring(1, 1000, load_ts=None),
            make_scoring(2, 1000),
            make_scoring(3, 500),
        ],
        lot_updates=[
            update(1, 3, at="2026-07-12", high_bid_amt=700),
            update(2, 4, "delete", "2026-07-11"),
        ],
    )
    incremental_report_job(spark, data_dir, [first_date], output_dir)
    back_dated_delete = update(3, 2, "delete", "2026-07-10")
    stale_upserts = [
        update(4, 3, at="2026-07-09", high_bid_amt=9),
        update(5, 4, at="2026-07-09"),
    ]
    append_parquet_file(data_dir, "lot_updates", [back_dated_delete, *stale_upserts])
    append_parquet_file(data_dir, "score_fact", [make_scoring(1, 3000, load_ts=None)])

    incremental_df = incremental_report_job(spark, data_dir, [second_date], output_dir)
    summary_df = incremental_df.filter(
        "period = 'Past Month' AND dimension = 'Summary'"
    )
    assert values(summary_df, "units_sold", "ai_asp", "ai_avg") == [(2, 850, 1250)]
    assert_same_rows(
        collect_dicts(incremental_df),
        collect_dicts(incremental_report_job(spark, data_dir, [second_date])),
    )


def test_multi_date_run_shares_scans_and_matches_separate_runs(
    spark, tables, output_dir
):
    run_dates = [date(2026, 7, 6), date(2026, 7, 13), date(2026, 7, 20)]
    load_times = [
        None,
        "2026-07-05",
        "2026-07-06",
        "2026-07-12",
        "2026-07-13",
        "2026-07-20",
    ]
    scorings = [
        make_scoring(nbr, 100 * 2**i, load_ts=ts)
        for i, ts in enumerate(load_times)
        for nbr in (1, None)
    ]
    null_payload_scorings = [
        {**make_scoring(2, 1, load_ts=ts), "output_details_json": None}
        for ts in load_times
    ]
    data_dir = tables(
        lot_fact=[lot(1), lot(1), lot(2), lot(3), lot(None)],
        score_fact=scorings + scorings[:6] + null_payload_scorings,
        lot_updates=[
            update(1, 3, "delete", "2026-07-14"),
            update(2, 2, at="2026-07-07", high_bid_amt=700),
        ]
        * 2,
    )
    df_class = type(spark.range(0))
    with (
        mock.patch.object(
            reports, "parse_scorings", wraps=reports.parse_scorings
        ) as parse_spy,
        mock.patch.object(
            df_class, "count", autospec=True, side_effect=df_class.count
        ) as count_spy,
    ):
        multi_date_df = incremental_report_job(
            spark, data_dir, run_dates[::-1] + run_dates
        )
    files_per_call = [
        call.args[0].inputFiles()
        for call in parse_spy.call_args_list + count_spy.call_args_list
    ]
    assert (
        sum(
            any("score_fact.parquet" in file for file in files)
            for files in files_per_call
        )
        == 2
    )

    per_date_rows = [
        row
        for day in run_dates
        for row in collect_dicts(
            incremental_report_job(spark, data_dir, [day], output_dir)
        )
    ]
    assert {row["run_date"] for row in per_date_rows} == set(run_dates)
    assert_same_rows(collect_dicts(multi_date_df), per_date_rows)


def test_multi_date_run_returns_empty_snapshots_for_empty_input(spark, empty_dir):
    assert incremental_report_job(spark, empty_dir).isEmpty()
