"""Test sketches, sampling and model fits against exact reference results computed locally."""

import random
from collections import Counter
from datetime import timedelta

import numpy as np
import pytest

from lotgauge.plans.statistics.bias import FEATURES, bias_factors
from lotgauge.plans.statistics.price_bands import price_band_clusters
from lotgauge.plans.statistics.raking import mix_adjusted_error
from lotgauge.plans.statistics.robust import (
    clipped_error_stats,
    robust_calibration_line,
)
from lotgauge.plans.statistics.sampling import bootstrap_mean_error, review_sample
from lotgauge.plans.statistics.sketches import (
    approx_error_quantiles,
    approx_rescored_lots,
    approx_units_sold,
)
from tests.support import (
    NULL,
    assert_same_rows,
    query_as_pandas,
    lot,
    make_priced_facts,
    collect_dicts,
    make_scoring,
    values,
)


@pytest.fixture(params=["sample_dir", "awkward_dir"])
def data_dir(request):
    return request.getfixturevalue(request.param)


def test_approximate_units_are_within_five_percent(spark, data_dir):
    sales = query_as_pandas(data_dir, "FROM sales WHERE segment NOTNULL")
    sales["monday"] = [day - timedelta(day.weekday()) for day in sales.inv_dt]
    sales["first_day"] = sales.groupby("segment").inv_dt.transform("min")
    expected = {
        (segment, grain, start): (len(rows), rows.lot_nbr.nunique())
        for grain, column in {
            "week": "monday",
            "month": "sale_month",
            "all": "first_day",
        }.items()
        for (segment, start), rows in sales.groupby(["segment", column])
    }
    result = approx_units_sold(spark, data_dir).collect()
    assert sorted(row[:3] for row in result) == sorted(expected)
    for row in result:
        row_count, lot_count = expected[row[:3]]
        assert row.row_count == row_count and abs(row.units_sold - lot_count) <= max(
            2, 0.05 * lot_count
        )


def test_approximate_quantile_rank_error_is_within_half_a_percent(spark, data_dir):
    groups = query_as_pandas(data_dir, "FROM valued").groupby(
        ["segment", "estimator", "sale_month"]
    )
    result = approx_error_quantiles(spark, data_dir).collect()
    assert len(result) == groups.ngroups
    for row in result:
        rows = groups.get_group(row[:3])
        errors = np.sort(abs(rows.value - rows.price) / rows.price)
        assert row.row_count == len(errors)
        for quantile, actual in ((0.5, row.p50), (0.9, row.p90), (0.99, row.p99)):
            ranks = np.floor((quantile - 0.005) * len(errors)), np.ceil(
                (quantile + 0.005) * len(errors)
            )
            low, high = errors[np.clip(ranks, 1, len(errors)).astype(int) - 1]
            assert low - 1e-9 <= actual <= high + 1e-9


def test_finds_heavy_hitters_when_cardinality_exceeds_sketch_size(spark, tables):
    counts = Counter(
        {**dict.fromkeys(range(60_000), 1), -1: 30_000, -2: 91, -3: 44, -4: 500}
    )
    lots = list(counts.elements())
    random.Random(1).shuffle(lots)
    result = approx_rescored_lots(
        spark, tables(score_fact=[{"lot": nbr, "crt_dt": "2026-01-01"} for nbr in lots])
    )
    assert values(result, "lot", "total") == [(nbr, len(lots)) for nbr in (-4, -2, -1)]
    assert all(
        abs(row.scorings - counts[row.lot]) <= 0.0005 * len(lots)
        for row in result.collect()
    )


def test_stratified_sample_has_expected_sizes_and_is_unbiased(spark, data_dir):
    groups = query_as_pandas(data_dir, "FROM sales WHERE segment NOTNULL").groupby(
        ["segment", "loss_type_cd"]
    )
    result = review_sample(spark, data_dir).collect()
    relative_ranks = []
    assert len(result) == groups.ngroups
    for row in result:
        stratum = row.segment, NULL if row.loss_type_cd is None else row.loss_type_cd
        lots = sorted(set(groups.get_group(stratum).lot_nbr))
        assert (row.lots, row.sampled, row.weight) == (
            len(lots),
            min(len(lots), 50),
            len(lots) / min(len(lots), 50),
        )
        assert (
            row.sample_lots == sorted(set(row.sample_lots) & set(lots))
            and len(row.sample_lots) == row.sampled
        )
        if len(lots) > 50:
            relative_ranks += [
                (lots.index(sampled_lot) + 0.5) / len(lots)
                for sampled_lot in row.sample_lots
            ]
    assert abs(np.mean(relative_ranks) - 0.5) <= 1.5 / np.sqrt(len(relative_ranks))


def test_sample_depends_on_seed_but_not_on_row_order_or_duplicates(spark, tables):
    lots = [lot(nbr) for nbr in range(500)]
    baseline_dir = tables(lot_fact=lots)
    reordered_dir = tables(lot_fact=lots[::-1] + lots[:20] * 50)
    assert (
        review_sample(spark, baseline_dir).collect()
        == review_sample(spark, reordered_dir).collect()
    )
    assert (
        review_sample(spark, baseline_dir).collect()
        != review_sample(spark, baseline_dir, seed=2).collect()
    )


def test_bootstrap_agrees_with_the_delta_method(spark, sample_dir):
    sales = query_as_pandas(
        sample_dir, "FROM scored WHERE sale_month = DATE '2026-06-01'"
    )
    result = collect_dicts(bootstrap_mean_error(spark, sample_dir))
    assert_same_rows(collect_dicts(bootstrap_mean_error(spark, sample_dir)), result)
    assert len(result) == 2
    for row in result:
        lot_totals = (
            sales[sales.segment == row["segment"]]
            .groupby("lot_nbr")[["estimate", "price"]]
            .sum()
        )
        ratio = lot_totals.estimate.sum() / lot_totals.price.sum()
        std_error = (
            np.sqrt(((lot_totals.estimate - ratio * lot_totals.price) ** 2).sum())
            / lot_totals.price.sum()
        )
        assert (row["lots"], row["mean_err_pct"]) == (
            len(lot_totals),
            pytest.approx(ratio - 1),
        )
        assert row["std_error"] == pytest.approx(std_error, rel=0.3)
        assert 0.8 * std_error <= row["mean_err_pct"] - row["ci_low"] <= 3.5 * std_error
        assert (
            0.8 * std_error <= row["ci_high"] - row["mean_err_pct"] <= 3.5 * std_error
        )


def test_bootstrap_resamples_at_lot_level(spark, tables):
    data_dir = tables(
        lot_fact=[lot(1, high_bid_amt=500), lot(1, high_bid_amt=1500)],
        score_fact=[make_scoring(1, 1100)],
    )
    assert bootstrap_mean_error(spark, data_dir).first()[1:] == pytest.approx(
        (1, 0.1, 0, 0.1, 0.1)
    )


def check_clipping(spark, data_dir):
    expected = []
    for segment, rows in query_as_pandas(
        data_dir, "FROM scored WHERE estimate > 0"
    ).groupby("segment"):
        x = np.log(rows.estimate / rows.price).to_numpy()
        iterations = 0
        while (
            iterations < 20
            and np.ptp(x) > 0
            and not (inlier_mask := abs(x - x.mean()) <= 3 * x.std()).all()
        ):
            x, iterations = x[inlier_mask], iterations + 1
        expected.append(
            (
                segment,
                len(rows),
                len(x),
                iterations,
                pytest.approx(x.mean()),
                pytest.approx(x.std()),
            )
        )
    assert (
        sorted(map(tuple, clipped_error_stats(spark, data_dir).collect())) == expected
    )
    return expected


def test_sigma_clipping(spark, data_dir):
    check_clipping(spark, data_dir)


def test_sigma_clipping_stops_after_twenty_iterations(spark, tables):
    estimates = [1e9] * 12 + [
        round(1e9 * np.exp(20 * 0.33**step), 2) for step in range(23)
    ]
    ((_, _, _, iterations, _, _),) = check_clipping(
        spark, tables(**make_priced_facts([(1e9, estimate) for estimate in estimates]))
    )
    assert iterations == 20


def test_sigma_clipping_keeps_value_at_exactly_three_standard_deviations(spark, tables):
    result = clipped_error_stats(
        spark, tables(**make_priced_facts([(1000, 1100)] * 9 + [(1000, 1700)]))
    )
    assert values(result, "kept_rows", "rounds") == [(10, 0)]


def check_huber_lines(spark, data_dir):
    def huber_loss(residuals):
        return np.where(
            abs(residuals) <= 0.2, residuals**2 / 2, 0.2 * (abs(residuals) - 0.1)
        ).mean()

    result = {
        row.segment: row for row in robust_calibration_line(spark, data_dir).collect()
    }
    for segment, rows in query_as_pandas(
        data_dir, "FROM scored WHERE estimate > 0"
    ).groupby("segment"):
        x = np.log(rows.estimate.to_numpy())
        y = np.log(rows.price.to_numpy())
        residuals = np.zeros(len(x))
        for _ in range(3000):
            coefficients = np.polyfit(
                x, y, 1, w=np.sqrt(0.2 / np.maximum(abs(residuals), 0.2))
            )
            residuals = y - np.polyval(coefficients, x)
        actual = result.pop(segment)
        assert actual.row_count == len(rows)
        assert actual.loss == pytest.approx(
            huber_loss(y - actual.intercept - actual.slope * x), rel=1e-9, abs=1e-13
        )
        assert actual.loss <= huber_loss(residuals) * (1 + 1e-8) + 1e-13
    assert not result


def test_huber_regression(spark, data_dir):
    check_huber_lines(spark, data_dir)


@pytest.mark.parametrize(
    "sales",
    [
        [(100, 5), (9000, 6)],
        [(100, 100), (200, 200), (400, 400)],
        [(1, 10), (50_000, 10), (3, 20), (80_000, 20), (7, 1e6)],
        [(10, 1000), (1000, 1000.01), (90_000, 1000.02), (5, 1000.03)],
    ],
)
def test_huber_regression_handles_small_samples_and_outliers(spark, tables, sales):
    check_huber_lines(spark, tables(**make_priced_facts(sales)))


def test_huber_regression_is_empty_for_a_single_distinct_estimate(spark, tables):
    assert robust_calibration_line(
        spark, tables(**make_priced_facts([(100, 5), (200, 5)]))
    ).isEmpty()


def test_raking(spark, data_dir):
    expected = []
    for segment, sales in query_as_pandas(data_dir, "FROM scored").groupby("segment"):
        for month, rows in sales.groupby("sale_month"):
            weight = rows.price * 0 + 1
            for feature in ["loss_type_cd", "sales_title_grp_long_desc"] * 10:
                targets = rows[feature].map(sales[feature].value_counts())
                weight *= targets / weight.groupby(rows[feature]).transform("sum")
            expected.append(
                {
                    "segment": segment,
                    "sale_month": month,
                    "row_count": len(rows),
                    "raw_err_pct": rows.estimate.sum() / rows.price.sum() - 1,
                    "adjusted_err_pct": (weight @ rows.estimate) / (weight @ rows.price)
                    - 1,
                    "effective_rows": weight.sum() ** 2 / (weight @ weight),
                }
            )
    assert_same_rows(collect_dicts(mix_adjusted_error(spark, data_dir)), expected)


def reference_ridge(data_dir):
    sales = query_as_pandas(data_dir, "FROM scored_any_unit WHERE estimate > 0").assign(
        common=NULL
    )
    terms = [
        (feature, level)
        for feature in ("common", *FEATURES)
        for level in sales[feature].unique()
    ]
    design = np.column_stack(
        [sales[feature] == level for feature, level in terms]
    ).astype(float)
    penalty = np.diag([0] + [10] * (len(terms) - 1))
    effects = np.linalg.solve(
        design.T @ design + penalty, design.T @ np.log(sales.estimate / sales.price)
    )
    return [
        {
            "feature": feature,
            "level": None if level == NULL else level,
            "row_count": int(row_count),
            "factor": factor,
        }
        for (feature, level), row_count, factor in zip(
            terms, design.sum(axis=0), np.exp(effects)
        )
    ]


def test_bias_factors(spark, data_dir):
    assert_same_rows(
        collect_dicts(bias_factors(spark, data_dir)), reference_ridge(data_dir)
    )


def test_bias_factors_handle_empty_and_single_row_input(spark, empty_dir, tables):
    assert bias_factors(spark, empty_dir).collect() == []
    factors = dict(
        values(
            bias_factors(spark, tables(**make_priced_facts([(100, 150)]))),
            "feature",
            "factor",
        )
    )
    assert factors == pytest.approx({"common": 1.5, **dict.fromkeys(FEATURES, 1)})


def test_price_bands(spark, data_dir):
    expected = []
    for segment, rows in query_as_pandas(
        data_dir, "FROM sales WHERE segment NOTNULL AND price > 0"
    ).groupby("segment"):
        prices = rows.price.to_numpy()
        x = np.log(prices)
        centroids = np.log([250, 750, 1750, 3750, 7500, 15000, 30000])
        for _ in range(20):
            bands = abs(x[:, None] - centroids).argmin(axis=1)
            for band in set(bands):
                centroids[band] = x[bands == band].mean()
        for band in sorted(set(bands)):
            cluster = prices[bands == band]
            expected.append(
                (
                    segment,
                    band + 1,
                    len(cluster),
                    cluster.min(),
                    cluster.max(),
                    pytest.approx(np.exp(centroids[band])),
                )
            )
    result = sorted(price_band_clusters(spark, data_dir).collect())
    assert [(*row[:3], *map(float, row[3:])) for row in result] == expected
