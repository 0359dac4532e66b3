"""Tests for reading inputs and committing outputs atomically."""

import os
from datetime import UTC, datetime
from pathlib import Path
from types import SimpleNamespace

import pytest
from pyspark.sql import functions as F

from lotgauge.plans.archive.listing import is_workbook, get_latest_workbooks
from lotgauge.sources.files import Folder, list_report_files
from lotgauge.sources.scratch import materialize, new_scratch_path
from lotgauge.sources.store import StoredTable, TextStore
from lotgauge.sources.tables import LOT_COLUMNS, SchemaError, read_table, stream_table
from tests.support import lot, values


@pytest.fixture
def table(spark, output_dir):
    return StoredTable(spark, output_dir, "numbers")


@pytest.mark.parametrize("reader", [read_table, stream_table])
def test_schema_error_lists_missing_columns_and_type_mismatches(
    spark, tables, tmp_path, reader
):
    lots_df = read_table(spark, tables(lot_fact=[lot(1)]), "lot_fact")
    lots_df.drop("cat_id").withColumn("acv", F.col("acv").cast("double")).write.parquet(
        f"{tmp_path}/lot_fact.parquet"
    )
    with pytest.raises(
        SchemaError, match=r"cat_id is missing; acv is double, not decimal\(12,2\)"
    ):
        reader(spark, str(tmp_path), "lot_fact")


def test_partitioned_table_with_extra_columns_is_read_with_declared_schema(
    spark, tables, tmp_path
):
    lots_df = read_table(
        spark, tables(lot_fact=[lot(1), lot(2, inv_dt="2026-01-01")]), "lot_fact"
    )
    lots_df.withColumn("yard", F.lit(7)).write.partitionBy("inv_dt").parquet(
        f"{tmp_path}/lot_fact.parquet"
    )
    reloaded_df = read_table(spark, str(tmp_path), "lot_fact")
    assert reloaded_df.columns == list(LOT_COLUMNS)
    assert sorted(reloaded_df.collect()) == sorted(lots_df.collect())


def test_staged_rows_are_visible_only_after_commit(spark, table):
    table.put(spark.range(2), "a")
    table.put(spark.range(5, 6), "b")
    snapshot_df = table.read()
    staged = table.stage(spark.range(10, 12), "a")
    assert values(table.read(), "id") == [0, 1, 5]
    table.commit(staged)
    assert values(table.read(), "id") == [5, 10, 11]
    assert values(snapshot_df, "id") == [0, 1, 5]
    assert table.names() == ["b", "a"]


def test_failed_write_leaves_table_unchanged(spark, table):
    table.replace(spark.range(3))
    with pytest.raises(Exception, match="stopped"):
        table.replace(
            spark.range(100).selectExpr("if(id < 99, id, raise_error('stopped')) AS id")
        )
    assert values(table.read(), "id") == [0, 1, 2]


def test_replaced_partitions_are_listed_as_unused_but_not_deleted(spark, table):
    table.put(spark.range(1), "a")
    old_location = table.location("a")
    table.put(spark.range(2), "a")
    assert table.unused_folders() == [old_location]
    assert Path(old_location).is_dir()


def test_empty_overwrite_clears_date_partition(spark, table):
    daily_df = spark.range(2).selectExpr(
        "id", "date_add(DATE '2026-01-01', int(id)) AS day"
    )
    table.commit(table.stage_by_date(daily_df, F.col("day")))
    table.commit(
        table.stage_by_date(
            daily_df.filter("id > 5"), F.col("day"), covering=["2026-01-02"]
        )
    )
    assert values(table.read(), "id") == [0]
    assert table.read(["2026-01-02"]).columns == ["id", "day"]


def test_reading_missing_table_or_partition_raises_file_not_found(spark, table):
    with pytest.raises(FileNotFoundError, match="Nothing has been stored"):
        table.read()
    table.put(spark.range(1), "a")
    with pytest.raises(FileNotFoundError, match="nothing named b"):
        table.read(["b"])


def test_text_store_replaces_entries_without_overwriting_files(spark, output_dir):
    store = TextStore(spark, output_dir, "texts", "note.txt")
    store.put("first", "a")
    store.put("zweite \N{EM DASH} 車", "a")
    assert store.read("a") == "zweite \N{EM DASH} 車"
    with pytest.raises(FileExistsError):
        Folder(spark, store.location("a")).create_text("note.txt", "third")


def test_scratch_tables_are_written_to_checkpoint_dir(spark):
    files = materialize(spark.range(3)).inputFiles()
    assert files and all(
        spark.conf.get("spark.checkpoint.dir") in path for path in files
    )


def test_scratch_path_requires_checkpoint_dir_on_cluster():
    context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(ValueError, match="spark.checkpoint.dir"):
        new_scratch_path(SimpleNamespace(conf={}, sparkContext=context), "table")


def test_scratch_path_falls_back_to_warehouse_dir_in_local_mode():
    context = SimpleNamespace(master="local[2]", getCheckpointDir=lambda: None)
    session = SimpleNamespace(
        conf={"spark.sql.warehouse.dir": "file:/data/warehouse/"}, sparkContext=context
    )
    assert new_scratch_path(session, "table").startswith(
        "file:/data/warehouse/_scratch/table-"
    )


def test_directory_listing_is_compatible_with_report_files_table(spark, tmp_path):
    names = [
        "weekly/b.xlsx",
        "weekly/old/a (1).xlsx",
        "weekly/c.csv",
        "idle/d.csv",
        "stray.xlsx",
    ]
    for day, name in enumerate(names, 1):
        path = tmp_path / name
        path.parent.mkdir(parents=True, exist_ok=True)
        path.write_text("x")
        os.utime(path, (0, datetime(2026, 7, day, tzinfo=UTC).timestamp()))
    latest_df = get_latest_workbooks(
        list_report_files(spark, str(tmp_path)), is_workbook()
    )
    assert values(latest_df, "job_name", "workbooks", "file_name", "updated_at") == [
        ("idle", 0, None, None),
        ("weekly", 2, "old/a (1).xlsx", datetime(2026, 7, 2)),
    ]
