"""Tests for reports and archive readers on small inputs with hand-computed expected values."""

from collections import Counter
from datetime import datetime

import pytest

from lotgauge.plans.accuracy.spread import error_percentiles
from lotgauge.plans.archive.listing import latest_report_file
from lotgauge.plans.archive.summary_sheets import archive_summary_values
from lotgauge.plans.reports import details
from tests.support import (
    make_report_file,
    lot,
    make_priced_facts,
    make_scoring,
    make_sheet_rows,
    update,
    values,
    write_tables,
)

# Overrides that put a lot in a non-default bucket of every tested dimension and make it fail all quality gates.
CONTRASTING_LOT_VALUES = {
    "acv": None,
    "high_bid_amt": 20_000,
    "sales_title_grp_long_desc": None,
    "loss_type_desc": "Flood",
    "lot_type_cd": "B",
    "lot_make_cd": "ford",
}


@pytest.fixture(scope="module")
def four_lots_a_segment(tmp_path_factory):
    """Write four lots per segment, three of them in the default buckets, and return the data directory.

    Of those three, one has a repair cost too low for the Insurance quote gate and one is a non-collision loss.
    """
    variants = [
        {"quote_amt_new": 1100},
        {"quote_amt_new": 700, "repair_cost": 1000},
        {"loss_type_cd": "F"},
        CONTRASTING_LOT_VALUES,
    ]
    sales, scorings = [], []
    for base_nbr, segment in ((10, "Fleet"), (20, "Insurance")):
        sales += [
            lot(base_nbr + i, bu_hrchy_levl2=segment, **overrides)
            for i, overrides in enumerate(variants)
        ]
        scorings += [
            make_scoring(base_nbr + i, estimate)
            for i, estimate in enumerate([1300, 900, 1100, 5])
        ]
        scorings += [make_scoring(base_nbr, 9999, "2026-05-01 12:00")]
    return write_tables(
        tmp_path_factory.mktemp("tables"), lot_fact=sales, score_fact=scorings
    )


@pytest.mark.parametrize(
    ("report", "usual", "other"),
    [
        (details.detail_fleet_acv, "a. Less than 5k", "h. 50k+"),
        (details.detail_fleet_price, "c. 1000-2500", "g. 20000+"),
        (details.detail_fleet_title, "Clean title", None),
        (details.detail_fleet_loss, "Collision", "Flood"),
        (details.detail_insurance_price, "c. 1000-2500", "g. 20000+"),
        (details.detail_insurance_title, "Clean title", None),
        (details.detail_insurance_make, "Domestic Standard", "Other"),
        (details.detail_insurance_loss, "Collision", "Flood"),
        (details.detail_insurance_lot_type, "V", "B"),
    ],
)
def test_detail_report_metrics_per_bucket(
    spark, four_lots_a_segment, report, usual, other
):
    columns = (
        "units_sold",
        "quote_coverage",
        "quote_avg",
        "quote_mean_err_pct",
        "ai_avg",
        "ai_mae",
        "ai_mape",
    )
    fleet = (3, 1.0, 933.33, -0.0667, 1100.0, 166.67, 0.1667)
    insurance = (3, 0.6667, 1050.0, 0.05, 1100.0, 200.0, 0.2)
    expected = {
        usual: fleet if "fleet" in report.__name__ else insurance,
        other: (1, 0.0, *[None] * 5),
    }
    actual = (
        report(spark, four_lots_a_segment)
        .select("period", "bucket", *columns)
        .collect()
    )
    periods = ("Past Month", "Trailing 3 Months")
    assert Counter(actual) == Counter(
        (period, bucket, *metrics)
        for period in periods
        for bucket, metrics in expected.items()
    )


def test_latest_report_file_is_selected_by_modification_time_then_name(spark, tables):
    files = [
        make_report_file(1, "weekly_2026-07-20.xlsx", "2026-07-20 06:00"),
        make_report_file(2, "weekly_2026-07-06.xlsx", "2026-07-21 06:00"),
        make_report_file(3, "Weekly_2026-07-13.xlsx", "2026-07-21 06:00"),
        make_report_file(4, "weekly.XLSX", "2026-07-22 06:00"),
        make_report_file(5, "notes.txt", job_name="idle"),
    ]
    assert sorted(latest_report_file(spark, tables(report_files=files)).collect()) == [
        ("idle", 0, None, None, None),
        ("weekly", 3, 3, "Weekly_2026-07-13.xlsx", datetime(2026, 7, 21, 6)),
    ]


def test_summary_sheet_columns_are_read_up_to_first_blank_header(spark, tables):
    rows = [
        ["period", "Units Sold", None, "notes"],
        ["Past Week", "-12.5", "x", "y"],
        [None, None, "aside"],
        ["1,204"],
    ]
    sheets = (
        make_sheet_rows(1, "Summary", rows)
        + make_sheet_rows(1, "summary", rows)
        + make_sheet_rows(2, "Summary", rows[1:], first_row=2)
    )
    assert sorted(
        archive_summary_values(spark, tables(sheet_rows=sheets)).collect()
    ) == [
        (1, 2, 1, "period", "Past Week", None),
        (1, 2, 2, "Units Sold", "-12.5", -12.5),
        (1, 4, 1, "period", "1,204", None),
        (1, 4, 2, "Units Sold", None, None),
    ]


def test_error_percentiles_use_linear_interpolation(spark, tables):
    facts = make_priced_facts(
        [(1000, 500), (1000, 1000), (1000, 1100), (1000, 2000), (0, 700), (500, None)]
    )
    actual = {
        row.estimator: row[2:]
        for row in error_percentiles(spark, tables(**facts)).collect()
    }
    assert actual == {
        "ai": pytest.approx((4, -0.425, -0.125, 0.05, 0.325, 0.865)),
        "quote": pytest.approx((5, 0, 0, 0, 0, 0.8)),
    }
