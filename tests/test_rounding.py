"""Tests that report metrics equal exact fractions rounded once, half away from zero."""

import random
from datetime import date
from decimal import Decimal
from fractions import Fraction
from statistics import mean

import pytest

from lotgauge.operators.sales import join_lot_scores
from lotgauge.operators.scores import lot_scores, parse_scorings
from lotgauge.plans.reports.summary import get_gated_sales, compute_summary_metrics
from lotgauge.sources.tables import read_facts
from tests.support import lot, make_scoring, values


def round_half_away_from_zero(value, decimals):
    magnitude = int(abs(value) * 10**decimals + Fraction(1, 2))
    return (magnitude if value > 0 else -magnitude) / 10**decimals


def test_metrics_at_and_near_rounding_ties_match_exact_fractions(spark, tables):
    rng = random.Random(5)
    deltas = [
        Decimal(delta)
        for delta in "0 0 0.005 0.01 0.01 0.05 0.004999999 0.005000001 -0.015 0.000000001".split()
    ]
    groups = []
    for _ in range(1500):
        base = rng.choice([3, 100, 300, 1000, -100, 20_000_000])
        prices = [base, base, base + Decimal("0.01"), 100, 3]
        sale_indices = range(rng.choice([1, 1, 2, 3, 4]))
        estimates_per_sale = (
            [
                base + delta
                for delta in rng.choices(deltas, k=rng.choice([1, 2, 3, 3, 6]))
            ]
            for _ in sale_indices
        )
        groups.append(
            [(rng.choice(prices), estimates) for estimates in estimates_per_sale]
        )
    # Three per-lot means with repeating decimals whose average falls exactly on a half cent.
    groups.append(
        [(100, [100, 100, Decimal(last)]) for last in ("100.01", "100.01", "100.025")]
    )

    sales_by_lot = {
        10 * group_id + i: sale
        for group_id, group in enumerate(groups)
        for i, sale in enumerate(group)
    }
    data_dir = tables(
        lot_fact=[
            lot(nbr, high_bid_amt=price) for nbr, (price, _) in sales_by_lot.items()
        ],
        score_fact=[
            make_scoring(nbr, str(estimate))
            for nbr, (_, estimates) in sales_by_lot.items()
            for estimate in estimates
        ],
    )
    lot_fact, score_fact = read_facts(spark, data_dir)
    scored_df = join_lot_scores(
        get_gated_sales(lot_fact), lot_scores(parse_scorings(score_fact)), "left"
    )
    metrics_df = compute_summary_metrics(
        scored_df.selectExpr("*", "lot_nbr div 10 AS nbr"), ["nbr"]
    )
    metric_rows = values(
        metrics_df, "nbr", "ai_asp", "ai_avg", "ai_mae", "ai_mean_err_pct", "ai_mape"
    )
    for (_, *actual), group in zip(metric_rows, groups, strict=True):
        pairs = [
            (Fraction(price), mean(map(Fraction, estimates)))
            for price, estimates in group
        ]
        asp, avg = (mean(column) for column in zip(*pairs))
        mae = mean(abs(estimate - price) for price, estimate in pairs)
        mape = mean(abs((estimate - price) / price) for price, estimate in pairs)
        amounts, ratios = (asp, avg, mae), (avg / asp - 1 if asp else None, mape)
        assert actual == [
            *(round_half_away_from_zero(amount, 2) for amount in amounts),
            *(ratio and round_half_away_from_zero(ratio, 4) for ratio in ratios),
        ], group
