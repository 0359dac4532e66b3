"""Tests that data volume per task stays bounded as the catalog fact tables grow. All rows are synthetic."""

from collections import Counter
from pathlib import Path
from unittest import mock

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from lotgauge.plans.warehouse import fact_tables
from lotgauge.plans.warehouse.fact_tables import LoadMetadata, store_facts
from lotgauge.plans.warehouse.layout import catalog_layout_audit, get_reload_reasons
from lotgauge.plans.warehouse.refresh import refresh_facts
from lotgauge.plans.warehouse.reports import get_default_database
from lotgauge.sources.tables import SCHEMAS
from tests.support import Stopped, values


def generate_fact(spark, table_name, num_rows, **column_exprs):
    """Generate a single-partition fact DataFrame from SQL expressions over ``id``, with other columns set to null."""
    columns = (
        F.expr(column_exprs.get(name, "NULL")).cast(dtype).alias(name)
        for name, dtype in SCHEMAS[table_name].items()
    )
    return spark.range(num_rows, numPartitions=1).select(*columns)


def assert_no_misplaced_rows(spark, database, score_fact):
    stored_df = spark.table(f"{database}.score_fact").select(*score_fact.columns)
    assert Counter(stored_df.collect()) == Counter(score_fact.collect())
    assert set(
        values(catalog_layout_audit(spark, f"catalog:{database}"), "misplaced_rows")
    ) == {0}


@pytest.mark.parametrize(
    ("sales", "scorings", "answer_bytes", "buckets"),
    [
        (0, 0, 0, 4),
        (10, 6_000_000, 2, 6),
        (7_000_000, 10, 2, 7),
        (10, 30_000, 70_000, 8),
    ],
)
def test_bucket_count_scales_with_row_count_and_text_size(
    spark, output_dir, sales, scorings, answer_bytes, buckets
):
    lot_fact = generate_fact(spark, "lot_fact", sales, lot_nbr="id % 1000")
    payload_expr = f"repeat('x', {answer_bytes})"
    score_fact = generate_fact(
        spark, "score_fact", scorings, lot="id % 1000", output_details_json=payload_expr
    )
    with mock.patch.object(
        LoadMetadata, "write", autospec=True, side_effect=Stopped
    ) as mock_write, pytest.raises(Stopped):
        store_facts(lot_fact, score_fact, get_default_database(output_dir), output_dir)
    assert mock_write.call_args.args[0].buckets == buckets


def test_skewed_lot_in_single_input_split_is_written_by_multiple_tasks(
    spark, output_dir
):
    score_fact = generate_fact(spark, "score_fact", 2000, lot="1", lids_version="id")
    store_facts(
        generate_fact(spark, "lot_fact", 0),
        score_fact,
        get_default_database(output_dir),
        output_dir,
        buckets=32,
    )
    files = Path(output_dir).rglob("score_fact/busy_lot=true/*/*.parquet")
    row_counts = [pq.read_metadata(file).num_rows for file in files]
    assert sum(row_counts) == 2000 and max(row_counts) < 1000


@pytest.mark.parametrize("long_answers", [300, 900])
def test_lot_with_large_payloads_is_written_by_multiple_tasks(
    spark, output_dir, monkeypatch, long_answers
):
    monkeypatch.setattr(fact_tables, "TEXT_BYTES_PER_BUCKET", 100_000)
    lot_expr = f"if(id < {long_answers}, 0, id)"
    payload_expr = f"if(id < {long_answers}, lpad(id, 1000, 'x'), NULL)"
    score_fact = generate_fact(
        spark, "score_fact", 20_000, lot=lot_expr, output_details_json=payload_expr
    )
    store_facts(
        generate_fact(spark, "lot_fact", 0),
        score_fact,
        get_default_database(output_dir),
        output_dir,
    )
    files = Path(output_dir).rglob("score_fact/busy_lot=false/*/*.parquet")
    payload_counts = [
        len(pq.ParquetFile(file).read()["output_details_json"].drop_null())
        for file in files
    ]
    assert sum(payload_counts) == long_answers and max(payload_counts) < 130
    assert_no_misplaced_rows(spark, get_default_database(output_dir), score_fact)


@pytest.mark.parametrize("scorings", [1000, 3000])
def test_refresh_parallelism_scales_with_skewed_lot_size(
    spark, output_dir, monkeypatch, scorings
):
    monkeypatch.setattr(fact_tables, "ROWS_PER_BUCKET", 100)
    lot_fact = generate_fact(spark, "lot_fact", 0)
    database = get_default_database(output_dir)
    store_facts(
        lot_fact,
        generate_fact(spark, "score_fact", 10, lot="1", lids_version="id"),
        database,
        output_dir,
    )
    larger_score_fact = generate_fact(
        spark, "score_fact", scorings, lot="1", lids_version="id"
    )
    assert refresh_facts(lot_fact, larger_score_fact, database) == {
        "lot_fact": [],
        "score_fact": ["undated"],
    }
    files = Path(output_dir).rglob("score_fact/busy_lot=true/*/*.parquet")
    assert max(pq.read_metadata(file).num_rows for file in files) < 500
    assert_no_misplaced_rows(spark, database, larger_score_fact)


def test_three_million_rows_per_bucket_requires_reload(spark, output_dir):
    lot_fact = generate_fact(spark, "lot_fact", 0)
    database = get_default_database(output_dir)
    store_facts(
        lot_fact, generate_fact(spark, "score_fact", 10, lot="id"), database, output_dir
    )
    larger_score_fact = generate_fact(spark, "score_fact", 12_000_000, lot="id")
    (reason,) = get_reload_reasons(
        LoadMetadata.of(spark, database), lot_fact, larger_score_fact
    )
    assert reason.startswith("a bucket of score_fact would hold")
