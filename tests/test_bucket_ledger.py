"""Tests for computing detail report unit counts over any date range using only the daily bitmaps."""

from datetime import date

from pyspark.sql import functions as F

from lotgauge.operators.reshape import create_local_df
from lotgauge.plans.reports.definitions import REPORT_KEYS
from lotgauge.plans.reports.details import all_detail_reports
from lotgauge.plans.warehouse.bucket_ledger import (
    BucketLedger,
    bucket_ledger_job,
    ledger_bucket_units,
)
from lotgauge.sources.tables import read_facts
from tests.support import lot, count_scanned_partitions, make_scoring, values

COUNT_COLUMNS = ("units_sold", "quote_units", "ai_units")


def get_units_by_loss_type(spark, output_dir, start_date, end_date):
    units = ledger_bucket_units(spark, output_dir, start_date, end_date)
    return values(
        units.filter("dimension = 'Loss_Type_Bucket'"),
        "segment",
        "bucket",
        *COUNT_COLUMNS,
    )


def test_units_match_all_detail_reports_with_duplicate_lots(spark, awkward_dir):
    units = bucket_ledger_job(spark, awkward_dir).filter("period <> 'Horizon'")
    assert values(units, *REPORT_KEYS, *COUNT_COLUMNS) == values(
        all_detail_reports(spark, awkward_dir), *REPORT_KEYS, *COUNT_COLUMNS
    )
    assert all("/units_ledger/" in path for path in units.inputFiles())


def test_later_sale_flags_lot_in_earlier_month_without_rewriting_it(
    spark, tables, output_dir
):
    ineligible_fields = {"inv_dt": "2026-05-05", "cat_id": 7}
    sales = [
        lot(1, **ineligible_fields),
        lot(1, **ineligible_fields),
        lot(1, loss_type_desc=None, **ineligible_fields),
        lot(2, **ineligible_fields),
    ]
    # Neither sale flags lot 2 in Fleet: one predates the detail reports' start date, and the other is in another segment.
    sales += [
        lot(2, inv_dt="2024-12-31"),
        lot(2, inv_dt="2026-04-01", bu_hrchy_levl2="Insurance"),
    ]
    ledger = BucketLedger(spark, output_dir)
    may_range = (date(2026, 5, 1), date(2026, 5, 31))
    ledger.record(*read_facts(spark, tables(lot_fact=sales)))
    assert get_units_by_loss_type(spark, output_dir, *may_range) == [
        ("Fleet", None, 1, 0, 0),
        ("Fleet", "Collision", 2, 0, 0),
    ]

    initial_files = set(ledger.days.read().inputFiles())
    updated_dir = tables(lot_fact=[*sales, lot(1)], score_fact=[make_scoring(1, 900)])
    ledger.record(*read_facts(spark, updated_dir), months=[date(2026, 6, 10)])
    assert initial_files < set(ledger.days.read().inputFiles())
    assert get_units_by_loss_type(spark, output_dir, *may_range) == [
        ("Fleet", None, 1, 1, 1),
        ("Fleet", "Collision", 2, 1, 1),
    ]

    date_ranges = [
        (*may_range, "clash"),
        (*may_range, "clash"),
        (*reversed(may_range), "backwards"),
        (None, may_range[1], "open"),
    ]
    units = ledger.units(
        create_local_df(spark, date_ranges, "start_dt date, end_dt date, bucket string")
    )
    assert (
        count_scanned_partitions(units, "bucket_days") == [1]
        and len(units.collect()) == 2 * 7
    )


def test_counts_are_summed_across_bitmap_blocks(spark, tables, output_dir):
    single_lot_df, score_fact = read_facts(
        spark, tables(lot_fact=[lot(1)], score_fact=[make_scoring(69_999, 900)])
    )
    resold_lots_df = single_lot_df.withColumn(
        "nbr", F.explode(F.sequence(F.lit(0), F.lit(139_999)))
    ).withColumns(
        {
            "lot_nbr": F.expr("bigint(nbr % 70000)"),
            "inv_dt": F.expr("inv_dt + nbr % 3"),
            "loss_type_desc": F.expr("if(nbr % 2 = 0, 'Fire', 'Hail')"),
            "cat_id": F.expr("if(nbr < 100000, 7, -1)"),
        }
    )
    BucketLedger(spark, output_dir).record(resold_lots_df, score_fact)
    assert get_units_by_loss_type(
        spark, output_dir, date(2026, 6, 2), date(2026, 6, 20)
    ) == [
        ("Fleet", "Fire", 35_000, 20_000, 0),
        ("Fleet", "Hail", 35_000, 20_000, 1),
    ]
