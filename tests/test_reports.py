"""Tests for the report business rules, using cases small enough to verify by hand."""

import calendar
from datetime import date, timedelta

from lotgauge.plans.preparation.estimates import score_estimates
from lotgauge.plans.preparation.lots import detail_base, lot_buckets, lot_gates
from lotgauge.plans.reports.calendar import report_periods
from lotgauge.plans.reports.details import (
    all_detail_reports,
    detail_fleet_grade,
    detail_fleet_lot_type,
)
from lotgauge.plans.reports.summary import summary_of, summary_report
from lotgauge.sources.tables import read_table
from tests.support import lot, make_scoring, values


def get_past_month_row(report_df):
    (row,) = report_df.filter("period = 'Past Month'").collect()
    return row


def subtract_months(day, months):
    year, month = divmod(day.year * 12 + day.month - 1 - months, 12)
    return date(year, month + 1, min(day.day, calendar.monthrange(year, month + 1)[1]))


def test_period_boundaries_for_every_run_date_over_two_years(spark, tables):
    run_dates = [date(2023, 12, 1) + timedelta(offset) for offset in range(730)]
    requests = [
        {"request_id": i, "run_date": day, "requested_at": day}
        for i, day in enumerate(run_dates)
    ]
    expected = []
    for day in run_dates:
        week_start = day - timedelta(day.weekday())
        month_start = day.replace(day=1)
        date_ranges = [
            (week_start - timedelta(7), week_start - timedelta(1)),
            (subtract_months(month_start, 1), month_start - timedelta(1)),
            (subtract_months(week_start, 3), day),
        ]
        assert all(
            date_ranges[2][0] <= start <= end <= date_ranges[2][1]
            for start, end in date_ranges
        )
        expected += [
            (day, rank, *bounds, subtract_months(day, 13))
            for rank, bounds in enumerate(date_ranges, 1)
        ]
    periods_df = report_periods(spark, tables(run_requests=requests))
    assert (
        values(
            periods_df, "run_date", "period_rank", "start_dt", "end_dt", "horizon_start"
        )
        == expected
    )


def test_segment_assignment_and_quality_gates(spark, tables):
    insurance = {"bu_hrchy_levl2": "Insurance"}
    cases = [
        ({}, ("Fleet", 1000, True, True)),
        ({"seller_parent_company": None}, (None, 1000, False, False)),
        ({**insurance, "seller_parent_company": None}, ("Insurance", 1000, True, True)),
        (
            {"bu_hrchy_levl2": None, "seller_parent_company": "ZQFS"},
            ("Insurance", 1000, True, True),
        ),
        ({"quote_amt_new": 0}, ("Fleet", 900, True, True)),
        ({"quote_amt_new": None}, ("Fleet", 900, False, True)),
        ({"quote_amt_new": 0, "quote_amt": -1}, ("Fleet", None, True, True)),
        ({"acv": 100000}, ("Fleet", 1000, False, False)),
        ({"repair_cost": 6000, "loss_type_cd": "T"}, ("Fleet", 1000, True, True)),
        (
            {**insurance, "repair_cost": 6000, "loss_type_cd": "T"},
            ("Insurance", 1000, False, False),
        ),
        ({**insurance, "high_bid_amt": 500}, ("Insurance", 1000, False, True)),
        ({**insurance, "high_bid_amt": "500.01"}, ("Insurance", 1000, True, True)),
    ]
    data_dir = tables(
        lot_fact=[lot(nbr, **overrides) for nbr, (overrides, _) in enumerate(cases)],
        score_fact=[make_scoring(nbr, 1000) for nbr in range(len(cases))],
    )
    actual = values(
        lot_gates(spark, data_dir), "lot_nbr", "segment", "quote", "quote_ok", "ai_ok"
    )
    assert actual == [(nbr, *expected) for nbr, (_, expected) in enumerate(cases)]


def test_bucket_edges_and_nulls(spark, tables):
    lots = [
        lot(1, acv=None, high_bid_amt=None, auto_grade_orig=None, lot_make_cd=None),
        lot(2, acv=5000, high_bid_amt=500, auto_grade_orig=1, lot_make_cd="01BMW"),
        lot(
            3, acv=-1, high_bid_amt="499.99", auto_grade_orig="9.9", lot_make_cd="ford"
        ),
    ]
    columns = ["lot_nbr", "acv_bucket", "price_bucket", "grade_bucket", "make_bucket"]
    assert values(lot_buckets(spark, tables(lot_fact=lots)), *columns) == [
        (1, "h. 50k+", "g. 20000+", "Blank", "Other"),
        (2, "b. 5-10k", "b. 500-1000", "1 - 1.9", "Asian Standard"),
        (3, "a. Less than 5k", "a. 0-500", "4 - 5", "Other"),
    ]


def test_summary_uses_mean_estimate_and_details_use_latest(spark, tables):
    scorings = [
        make_scoring(1, 10, "2026-06-01", low=4),
        make_scoring(1, 20, "2026-06-02"),
    ]
    scorings.append(make_scoring(1, None, "2026-06-03", low=8))
    data_dir = tables(lot_fact=[lot(1)], score_fact=scorings)
    summary = get_past_month_row(summary_report(spark, data_dir))
    detail = get_past_month_row(detail_fleet_lot_type(spark, data_dir))
    assert (summary.ai_avg, summary.ai_low_avg) == (15, 6)
    assert (detail.ai_avg, detail.ai_low_avg) == (20, None)


def test_counts_are_null_in_summary_and_zero_in_details_without_cleansed_sales(
    spark, tables
):
    data_dir = tables(lot_fact=[lot(1)])
    summary = get_past_month_row(summary_report(spark, data_dir))
    detail = get_past_month_row(detail_fleet_lot_type(spark, data_dir))
    assert (summary.ai_units, summary.ai_coverage, summary.ai_asp) == (None, None, None)
    assert (detail.ai_units, detail.ai_coverage, detail.ai_asp) == (0, 0, None)


def test_means_ignore_nulls_independently_and_mape_excludes_zero_prices(spark, tables):
    lots = [
        lot(1, high_bid_amt=800),
        lot(2, high_bid_amt=0),
        lot(3, high_bid_amt=None, quote_amt_new=400),
    ]
    row = get_past_month_row(summary_report(spark, tables(lot_fact=lots)))
    assert (row.quote_asp, row.quote_avg, row.quote_mean_err_pct) == (400, 800, 1)
    assert (row.quote_mae, row.quote_mape) == (600, 0.25)


def test_exact_halves_round_away_from_zero(spark, tables):
    lots = [
        lot(1, high_bid_amt="100.01", quote_amt_new="100.02"),
        lot(2, high_bid_amt="100.02", quote_amt_new="100.04"),
        lot(3, bu_hrchy_levl2="Insurance", high_bid_amt=2000, quote_amt_new="1753.10"),
    ]
    fleet, insurance = (
        summary_report(spark, tables(lot_fact=lots))
        .filter("period = 'Past Month'")
        .collect()
    )
    assert (fleet.quote_asp, fleet.quote_mae) == (100.02, 0.02)
    assert (insurance.quote_mean_err_pct, insurance.quote_mape) == (-0.1235, 0.1235)


def test_out_of_period_rows_affect_lot_flags_and_weights_in_details(spark, tables):
    earlier_valid_lots = [lot(1, inv_dt="2025-03-01")] * 2 + [
        lot(1, inv_dt="2024-12-31")
    ]
    lots = [
        *earlier_valid_lots,
        lot(1, cat_id=7, high_bid_amt=2000),
        lot(2, high_bid_amt=1000),
    ]
    data_dir = tables(lot_fact=lots, score_fact=[make_scoring(1, 1000)])
    detail = get_past_month_row(detail_fleet_lot_type(spark, data_dir))
    assert (detail.units_sold, detail.quote_units, detail.ai_units) == (2, 2, 1)
    assert detail.quote_asp == (4 * 2000 + 1000) / 5
    assert get_past_month_row(summary_report(spark, data_dir)).quote_units == 1
    assert values(detail_base(spark, data_dir), "lot_nbr") == [1] * 12 + [2]


def test_heavily_duplicated_lot_is_weighted_without_join_fan_out(spark, tables):
    data_dir = tables(
        lot_fact=[lot(1)] * 30_000 + [lot(2, high_bid_amt=9000)],
        score_fact=[make_scoring(1, 1100)],
    )
    detail = get_past_month_row(detail_fleet_lot_type(spark, data_dir))
    assert (detail.units_sold, detail.quote_asp, detail.ai_mean_err_pct) == (
        2,
        1000,
        0.1,
    )


def test_parsed_and_raw_scorings_produce_same_summary(spark, awkward_dir):
    lot_fact = read_table(spark, awkward_dir, "lot_fact")
    parsed_df = score_estimates(spark, awkward_dir)
    summary_df = summary_of(lot_fact, parsed_df, date(2026, 7, 20))
    assert sorted(summary_df.collect()) == sorted(
        summary_report(spark, awkward_dir).collect()
    )


def test_reports_are_sorted_in_display_order(spark, tables):
    lots = [
        lot(nbr, inv_dt="2026-07-14", auto_grade_orig=grade)
        for nbr, grade in enumerate([None, 4, 0])
    ]
    data_dir = tables(
        lot_fact=[
            *lots,
            lot(8),
            lot(9, bu_hrchy_levl2="Insurance", inv_dt="2026-07-20"),
        ]
    )
    assert [
        (row.segment, row.period) for row in summary_report(spark, data_dir).collect()
    ] == [
        ("Fleet", "Past Week"),
        ("Fleet", "Past Month"),
        ("Fleet", "Trailing 3 Months"),
        ("Insurance", "Trailing 3 Months"),
    ]
    grades = [row.bucket for row in detail_fleet_grade(spark, data_dir).collect()]
    assert grades == [
        "0 - 0.9",
        "4 - 5",
        "Blank",
        "3 - 3.9",
        "0 - 0.9",
        "3 - 3.9",
        "4 - 5",
        "Blank",
    ]
    rows = all_detail_reports(spark, data_dir).collect()
    sort_keys = [
        (row.segment, row.dimension_rank, row.period_rank, row.bucket_rank)
        for row in rows
    ]
    assert sort_keys == sorted(sort_keys)
