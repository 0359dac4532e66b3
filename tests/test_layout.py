"""Tests for detecting oversized fact table buckets and files that violate the bucket layout."""

from pathlib import Path

import pyarrow.parquet as pq
import pytest

from lotgauge.plans.reports.summary import summary_report
from lotgauge.plans.warehouse import fact_tables
from lotgauge.plans.warehouse.fact_tables import LoadMetadata, store_facts
from lotgauge.plans.warehouse.layout import catalog_layout_audit, get_reload_reasons
from lotgauge.plans.warehouse.refresh import catalog_refresh_job
from lotgauge.plans.warehouse.reports import get_default_database
from lotgauge.sources.tables import read_facts
from tests.support import (
    assert_same_rows,
    get_executed_nodes,
    lot,
    collect_dicts,
    make_scoring,
    values,
)

SALES = [lot(nbr) for nbr in range(80)]
SCORINGS = [make_scoring(nbr, 900) for nbr in range(80)] + [make_scoring(1, 950)] * 60
ROWS_PER_BUCKET = 25


@pytest.fixture
def load(spark, tables, output_dir):
    store_facts(
        *read_facts(spark, tables(lot_fact=SALES, score_fact=SCORINGS)),
        get_default_database(output_dir),
        output_dir,
    )
    return LoadMetadata.of(spark, get_default_database(output_dir))


def test_growth_new_skew_or_too_many_batches_require_reload(spark, tables, load):
    def get_reasons(sales, scorings, **limits):
        facts = read_facts(spark, tables(lot_fact=sales, score_fact=scorings))
        return [
            reason.split(" would")[0]
            for reason in get_reload_reasons(load, *facts, ROWS_PER_BUCKET, **limits)
        ]

    assert (
        get_reasons([], [])
        == get_reasons(SALES, SCORINGS + [make_scoring(1, 950)] * 500)
        == []
    )
    assert get_reasons([lot(nbr) for nbr in range(300)], SCORINGS) == [
        "a bucket of lot_fact"
    ]
    assert get_reasons(SALES, SCORINGS + [make_scoring(2, 950)] * 50) == [
        "a bucket of score_fact"
    ]
    assert get_reasons(SALES, SCORINGS, most_batches=0) == [
        "score_fact lies in 1 batches"
    ]


def test_refresh_job_reloads_on_oversized_buckets_then_resumes_incremental_refresh(
    spark, tables, load, output_dir
):
    updated_dir = tables(
        lot_fact=SALES, score_fact=SCORINGS + [make_scoring(2, 950)] * 60
    )
    catalog_refresh_job(spark, updated_dir, output_dir, rows_per_bucket=ROWS_PER_BUCKET)
    reload_metadata = LoadMetadata.of(spark, load.database)
    assert (load.buckets, reload_metadata.buckets) == (4, 8)
    assert values(
        spark.table(f"{load.database}.lot_fact").filter("busy_lot"), "lot_nbr"
    ) == [1, 2]
    assert_same_rows(
        collect_dicts(summary_report(spark, f"catalog:{load.database}")),
        collect_dicts(summary_report(spark, updated_dir)),
    )

    catalog_refresh_job(spark, updated_dir, output_dir, rows_per_bucket=ROWS_PER_BUCKET)
    assert LoadMetadata.of(spark, load.database) == reload_metadata


def test_audit_statistics_match_parquet_files(spark, awkward_dir, output_dir):
    audit = catalog_layout_audit(spark, awkward_dir, output_dir)
    files_by_bucket = {}
    for path in Path(output_dir).rglob("busy_lot=*/*/*.parquet"):
        bucket = int(path.name.partition(".")[0].rpartition("_")[2])
        files_by_bucket.setdefault(
            (path.parts[-4], path.parts[-3].endswith("true"), bucket), []
        ).append(path)

    def compute_expected_stats(paths):
        lots = [
            nbr for path in paths for nbr in pq.ParquetFile(path).read()[0].to_pylist()
        ]
        total_bytes = sum(path.stat().st_size for path in paths)
        return (
            len(paths),
            total_bytes,
            len(lots),
            len(set(lots)),
            max(map(lots.count, set(lots))),
            0,
        )

    assert values(audit, *audit.columns) == sorted(
        (*key, *compute_expected_stats(paths)) for key, paths in files_by_bucket.items()
    )
    assert len(files_by_bucket) == 10
    assert not any(
        node.bucketedScan()
        for node in get_executed_nodes(audit)
        if node.nodeName().startswith("Scan")
    )


def test_audited_bucket_sizes_stay_bounded_as_facts_grow(spark, tables, monkeypatch):
    monkeypatch.setattr(fact_tables, "TEXT_BYTES_PER_BUCKET", 100_000, raising=False)
    for num_buckets in (5, 15):
        # Synthetic payloads pad each scoring to 1,000 bytes of text.
        scorings = [
            make_scoring(nbr, 900, output_details_json="x" * 998)
            for nbr in range(100 * num_buckets)
        ]
        row_counts = values(
            catalog_layout_audit(spark, tables(score_fact=scorings)), "row_count"
        )
        assert (len(row_counts), sum(row_counts)) == (
            num_buckets,
            len(scorings),
        ) and max(row_counts) < 130


def test_audit_counts_rows_misplaced_by_external_writer(spark, load, output_dir):
    (non_skewed_file,) = Path(output_dir).rglob(
        "lot_fact/busy_lot=false/*/*_00000.*.parquet"
    )
    (skewed_file,) = Path(output_dir).rglob("lot_fact/busy_lot=true/*/*.parquet")
    non_skewed_file.with_name("copied_00003.parquet").write_bytes(
        non_skewed_file.read_bytes()
    )
    non_skewed_file.with_name(f"copied-{skewed_file.name}").write_bytes(
        skewed_file.read_bytes()
    )
    audit = (
        catalog_layout_audit(spark, f"catalog:{load.database}")
        .groupBy("fact")
        .sum("misplaced_rows")
    )
    assert sorted(audit.collect()) == [
        ("lot_fact", pq.read_metadata(non_skewed_file).num_rows + 1),
        ("score_fact", 0),
    ]


def test_audit_returns_no_rows_for_empty_facts(spark, empty_dir):
    assert catalog_layout_audit(spark, empty_dir).collect() == []
