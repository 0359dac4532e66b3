"""Tests for the audits and accuracy analyses, using inputs small enough to verify by hand."""

import math
from datetime import date, datetime
from decimal import Decimal

import pytest

from lotgauge.catalog import named_queries
from lotgauge.plans.accuracy.breakdowns import breach_drivers, worst_misses
from lotgauge.plans.accuracy.comparisons import (
    estimator_head_to_head,
    pre_sale_accuracy,
)
from lotgauge.plans.accuracy.trends import (
    error_mix_shift,
    monthly_breach_streaks,
    rolling_accuracy,
)
from lotgauge.plans.audits.score_feed import late_score_impact, score_revisions
from lotgauge.plans.incremental.corrections import lot_version_history
from tests.support import (
    lot,
    make_priced_facts,
    collect_dicts,
    make_scoring,
    update,
    values,
)

MAX_DECIMAL = "9" * 29 + "." + "9" * 9


def test_rolling_window_counts_resold_lot_once(spark, tables):
    sales = [(1, "2026-01-01"), (1, "2026-01-10"), (2, "2026-02-06"), (3, "2026-02-07")]
    data_dir = tables(
        lot_fact=[lot(nbr, inv_dt=day) for nbr, day in sales],
        score_fact=[make_scoring(nbr, 1000) for nbr in (1, 2, 3)],
    )
    windows = values(rolling_accuracy(spark, data_dir), "inv_dt", "lots", "row_count")
    assert [window[1:] for window in windows] == [(1, 1), (1, 2), (2, 2), (2, 2)]


def test_breach_streak_ends_on_sign_change_non_breach_or_missing_month(spark, tables):
    quotes = {
        "2025-11": 1100,
        "2025-12": 1200,
        "2026-01": 900,
        "2026-02": 970,
        "2026-03": 900,
        "2026-05": 900,
    }
    lots = [
        lot(nbr, inv_dt=f"{month}-15", quote_amt_new=quote)
        for nbr, (month, quote) in enumerate(quotes.items())
    ]
    assert values(
        monthly_breach_streaks(spark, tables(lot_fact=lots)),
        "first_month",
        "months",
        "peak_error",
    ) == [
        (date(2025, 11, 1), 2, 0.2),
        (date(2026, 1, 1), 1, -0.1),
        (date(2026, 3, 1), 1, -0.1),
        (date(2026, 5, 1), 1, -0.1),
    ]


def test_new_loss_type_contributes_only_to_mix_effect(spark, tables):
    lots = [lot(1, inv_dt="2026-05-10"), lot(2), lot(3, loss_type_cd=None)]
    data_dir = tables(
        lot_fact=lots,
        score_fact=[make_scoring(1, 1100), make_scoring(2, 900), make_scoring(3, 1500)],
    )
    assert values(
        error_mix_shift(spark, data_dir),
        "previous_mae",
        "mae",
        "mix_effect",
        "rate_effect",
    ) == [(100, 300, 200, 0)]


def test_pre_sale_excludes_scoring_at_midnight_on_sale_date(spark, tables):
    scorings = [
        make_scoring(1, 1400, "2026-06-09 23:59:59.999999"),
        make_scoring(1, 1000, "2026-06-10 00:00"),
    ]
    data_dir = tables(
        lot_fact=[lot(1), lot(1, inv_dt="2026-06-09")], score_fact=scorings
    )
    assert values(pre_sale_accuracy(spark, data_dir), "choice", "row_count", "mae") == [
        ("latest", 1, 0),
        ("mean", 1, 200),
        ("pre_sale", 1, 400),
    ]


def test_estimate_is_on_time_if_loaded_before_monday(spark, tables):
    scorings = [
        make_scoring(1, 5, load_ts="2026-06-14 23:59"),
        make_scoring(2, 5, load_ts="2026-06-15 00:00"),
        make_scoring(3, 5, load_ts=None),
        make_scoring(4, 5),
        make_scoring(4, 6, "2026-06-02", load_ts="2026-06-20"),
    ]
    weekly_df = late_score_impact(
        spark, tables(lot_fact=[lot(nbr) for nbr in range(1, 6)], score_fact=scorings)
    )
    assert values(
        weekly_df, "lots", "never_scored", "arrived_late", "changed", "stable"
    ) == [(5, 1, 2, 1, 1)]


def test_counts_revisions_across_hour_boundaries_and_timestamp_ties(spark, tables):
    history = [
        ("10:58", 100),
        ("10:59", 120),
        ("11:00", 50),
        ("11:00", 50),
        ("11:00", 60),
        ("15:00", 60),
    ]
    data_dir = tables(
        score_fact=[
            make_scoring(1, estimate, f"2026-06-01 {time}")
            for time, estimate in history
        ]
    )
    assert tuple(score_revisions(spark, data_dir).first()) == (1, 5, 100, 60, 2, 1, 70)


def test_unchanged_upsert_creates_new_version_only_after_delete(spark, tables):
    changelog = [
        update(day, 1, op, f"2026-07-0{day}")
        for day, op in enumerate(["upsert", "upsert", "delete", "upsert"], 1)
    ]
    assert values(
        lot_version_history(spark, tables(lot_updates=changelog)),
        "version_nbr",
        "valid_from",
        "valid_to",
    ) == [
        (1, datetime(2026, 7, 1), datetime(2026, 7, 3)),
        (2, datetime(2026, 7, 4), None),
    ]


def test_errors_are_compared_to_nine_decimal_places(spark, tables):
    estimates = ["2000000000", "2000000000.000000001", "1999999999.999999999"]
    facts = make_priced_facts([(1_000_000_000, estimate) for estimate in estimates])
    for row in facts["lot_fact"]:
        row.update(quote_amt_new=2_000_000_000, lot_make_cd=str(row["lot_nbr"]))
    data_dir = tables(**facts)
    assert values(worst_misses(spark, data_dir), "miss_rank", "lot_nbr") == [
        (1, 1),
        (2, 0),
        (3, 2),
    ]
    assert values(
        estimator_head_to_head(spark, data_dir), "ai_wins", "quote_wins", "ties"
    ) == [(1, 1, 1)]
    makes_df = breach_drivers(spark, data_dir).filter(
        "estimator = 'ai' AND feature = 'lot_make_cd'"
    )
    assert values(makes_df, "driver_rank", "level") == [(1, "1"), (2, "0"), (3, "2")]


@pytest.mark.parametrize(
    "name", ["breach_drivers", "calibration_deciles", "learned_monotone_calibration"]
)
def test_max_decimal_estimates_do_not_overflow(spark, tables, name):
    data_dir = tables(
        **make_priced_facts([(Decimal("0.01"), MAX_DECIMAL)] * 3 + [(1000, 1000)])
    )
    rows = collect_dicts(named_queries()[name](spark, data_dir))
    assert rows and all(
        math.isfinite(value)
        for row in rows
        for value in row.values()
        if isinstance(value, float)
    )
