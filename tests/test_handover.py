"""Tests for publishing to the report store and finding the most recently written snapshot."""

import os
import time
from datetime import date
from pathlib import Path

import duckdb
import pytest
from pyspark.sql import functions as F

from lotgauge.operators.metrics import PUBLISHED_METRICS
from lotgauge.operators.reshape import create_local_df
from lotgauge.plans.jobs import sql
from lotgauge.plans.jobs.handover import (
    ReportStore,
    newest_snapshot,
    publish_to_store_job,
)
from tests.support import assert_matches_sql, values

JULY_6, JULY_13, JULY_20 = (date(2026, 7, day) for day in (6, 13, 20))


@pytest.fixture
def folder(tmp_path):
    return tmp_path / "store"


@pytest.fixture
def store(spark, folder):
    return ReportStore(spark, folder.as_uri(), "weekly")


def make_snapshot(spark, run_date, buckets):
    """Build a snapshot with one summary row and one detail row per bucket, or no rows if ``buckets`` is empty."""
    rows = (
        [("Summary", None), *(("ACV_Bucket", bucket) for bucket in buckets)]
        if buckets
        else []
    )
    constants = {
        "run_date": run_date,
        "segment": "Fleet",
        "period": "Past Week",
        **dict.fromkeys(PUBLISHED_METRICS, 1),
    }
    df = create_local_df(spark, rows, "dimension string, bucket string")
    return df.withColumns({name: F.lit(value) for name, value in constants.items()})


def get_file_mtimes(folder, run_date):
    return {
        path: path.stat().st_mtime_ns
        for path in Path(folder, f"weekly/reports/run_date={run_date}").iterdir()
    }


def read_with_duckdb(folder, columns):
    return duckdb.sql(
        f"SELECT {columns} FROM '{folder}/weekly/reports/*/*.parquet' ORDER BY ALL"
    ).fetchall()


def test_rerun_overwrites_only_its_partition_even_with_empty_snapshot(
    spark, store, folder
):
    store.publish(make_snapshot(spark, JULY_6, ["a", "b"]), JULY_6)
    store.publish(make_snapshot(spark, JULY_20, ["", " c"]), JULY_20)
    july_20_mtimes = get_file_mtimes(folder, JULY_20)
    july_6_mtimes = get_file_mtimes(folder, JULY_6)
    july_20_rows = [(JULY_20, ""), (JULY_20, " c"), (JULY_20, None)]

    store.publish(
        make_snapshot(spark, JULY_6, ["d"]).union(
            make_snapshot(spark, JULY_20, ["stray"])
        ),
        JULY_6,
    )
    assert read_with_duckdb(folder, "run_date, bucket") == [
        (JULY_6, "d"),
        (JULY_6, None),
        *july_20_rows,
    ]
    row_counts = store.publish(make_snapshot(spark, JULY_6, []), JULY_6)
    assert read_with_duckdb(folder, "run_date, bucket") == july_20_rows
    assert list(row_counts.values()) == [0] * 13
    assert (
        values(
            store.row_counts.read().filter(F.col("run_date") == JULY_6), "report_rows"
        )
        == [0] * 13
    )
    assert get_file_mtimes(folder, JULY_20) == july_20_mtimes
    assert {path.name for path in july_6_mtimes} <= {
        path.name for path in Path(folder, "weekly/_history").rglob("*")
    }


def test_failed_write_leaves_partition_unchanged(spark, store):
    store.publish(make_snapshot(spark, JULY_6, ["a"]), JULY_6)
    failing_df = (
        make_snapshot(spark, JULY_6, ["b"])
        .repartition(2)
        .withColumn("ai_mae", F.expr("double(raise_error('stop'))"))
    )
    with pytest.raises(Exception, match="USER_RAISED_EXCEPTION"):
        store.publish(failing_df, JULY_6)
    assert values(store.read(), "bucket", "report_rows") == [(None, 1), ("a", 1)]


def test_publish_counts_rows_without_recomputing_snapshot(spark, store):
    evaluations = spark.sparkContext.accumulator(0)

    @F.udf("double")
    def count_evaluation(_):
        evaluations.add(1)
        return 1.0

    row_counts = store.publish(
        make_snapshot(spark, JULY_6, ["a", None]).withColumn(
            "ai_mae", count_evaluation("bucket")
        ),
        JULY_6,
    )
    assert evaluations.value == 3
    assert len(row_counts) == 13 and {
        name: count for name, count in row_counts.items() if count
    } == {
        "summary_report": 1,
        "detail_fleet_acv": 2,
    }
    assert values(store.read(), "dimension", "report_rows") == [
        ("ACV_Bucket", 2),
        ("ACV_Bucket", 2),
        ("Summary", 1),
    ]


def test_newest_snapshot_is_selected_by_parquet_file_mtime(spark, store, folder):
    for run_date in (JULY_6, JULY_20, JULY_13):
        store.publish(make_snapshot(spark, run_date, [str(run_date)]), run_date)
    for unrelated_file in (
        "run_date=2026-07-20/notes.txt",
        "run_date=2026-07-20/part.parquet.tmp",
        "loose.parquet",
    ):
        Path(folder, "weekly/reports", unrelated_file).write_text("not a snapshot")
    assert values(newest_snapshot(spark, str(folder), "weekly"), "bucket") == [
        None,
        "2026-07-13",
    ]
    assert set(values(store.read(), "run_date", "newest")) == {
        (JULY_6, False),
        (JULY_13, True),
        (JULY_20, False),
    }

    reupload_time = int(time.time()) + 60
    for path in get_file_mtimes(folder, JULY_6):
        os.utime(path, (reupload_time, reupload_time))
    assert store.newest_run_date() == JULY_6
    for path in get_file_mtimes(folder, JULY_20):
        os.utime(path, (reupload_time, reupload_time))
    assert store.newest_run_date() == JULY_20


def test_newest_run_date_raises_when_no_snapshot_exists(store, folder):
    with pytest.raises(FileNotFoundError, match="No snapshot has been published"):
        store.newest_run_date()
    Path(folder, "weekly/reports/run_date=2026-07-20").mkdir(parents=True)
    Path(folder, "weekly/reports/run_date=2026-07-20/report.csv").write_text("a,b")
    with pytest.raises(FileNotFoundError, match="No snapshot has been published"):
        store.newest_run_date()


def test_publish_job_requires_store_uri_outside_output_dir(
    spark, empty_dir, output_dir
):
    for missing_uri in ("", None):
        with pytest.raises(ValueError, match="address of the report store is required"):
            publish_to_store_job(spark, empty_dir, JULY_20, output_dir, missing_uri)
    with pytest.raises(ValueError, match="apart from the working folder"):
        publish_to_store_job(
            spark, empty_dir, JULY_20, output_dir, f"file:{output_dir}/store"
        )
    assert not Path(output_dir).exists()


def test_published_snapshot_matches_weekly_reports(
    spark, awkward_dir, output_dir, folder
):
    publish_to_store_job(spark, awkward_dir, JULY_20, output_dir, str(folder))
    assert_matches_sql(
        newest_snapshot(spark, str(folder)), awkward_dir, sql.WEEKLY_REPORT_JOB
    )
