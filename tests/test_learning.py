"""Tests for the ML models: holdout accuracy, data leakage and edge-case inputs."""

import random
from datetime import date

import numpy as np
import pytest

from lotgauge.catalog import named_queries
from lotgauge.operators.sales import add_sale_columns
from lotgauge.plans.learning.calibration import learned_monotone_calibration
from lotgauge.plans.learning.features import with_features
from lotgauge.plans.learning.linear import ModelStore
from lotgauge.plans.learning.lot_models import (
    learned_large_miss_risk,
    learned_price_band,
    learned_sale_price,
    predict_price,
)
from lotgauge.plans.learning.slices import learned_error_slices
from lotgauge.sources.tables import read_facts
from tests.awkward import generate_edge_case_tables
from tests.support import (
    query_as_pandas,
    lot,
    make_priced_facts,
    make_scoring,
    get_reference_sql,
    values,
)

OUTPUT_COLUMNS = {
    learned_sale_price: ["predicted"],
    learned_price_band: ["band_low", "band_high"],
    learned_large_miss_risk: ["risk"],
}


def held_out(query, spark, data_dir):
    """Return the query result as a pandas DataFrame, asserting that it contains exactly the holdout sales."""
    result = (
        query(spark, data_dir).toPandas().astype({"price": float, "estimate": float})
    )
    expected = query_as_pandas(
        data_dir,
        "FROM scored_any_unit WHERE estimate > 0 AND inv_dt >= DATE '2026-04-20'",
    )
    columns = ["lot_nbr", "inv_dt", "price", "estimate"]
    assert sorted(result[columns].values.tolist()) == sorted(
        expected[columns].values.tolist()
    )
    return result


def test_predicted_price_has_lower_mae_than_estimate(spark, sample_dir):
    holdout = held_out(learned_sale_price, spark, sample_dir)
    assert (
        abs(holdout.predicted - holdout.price).mean()
        <= 0.9 * abs(holdout.estimate - holdout.price).mean()
    )


def test_price_band_meets_coverage_and_width_targets(spark, sample_dir):
    holdout = held_out(learned_price_band, spark, sample_dir)
    assert (
        0.76
        <= holdout.price.between(holdout.band_low, holdout.band_high).mean()
        <= 0.85
    )
    assert np.log(holdout.band_high / holdout.band_low).mean() <= 0.58


def test_miss_risk_meets_auc_and_calibration_targets(spark, sample_dir):
    holdout = held_out(learned_large_miss_risk, spark, sample_dir)
    misses = holdout.missed.sum()
    hits = (~holdout.missed).sum()
    assert (holdout.risk.rank()[holdout.missed].sum() - misses * (misses + 1) / 2) / (
        misses * hits
    ) >= 0.62
    assert abs(holdout.risk.mean() - holdout.missed.mean()) <= 0.08


@pytest.mark.parametrize("query", OUTPUT_COLUMNS)
def test_edge_case_predictions_are_valid_and_independent_of_row_order_and_holdout_prices(
    spark, tables, query
):
    inputs = generate_edge_case_tables(seed=2)
    repriced = [
        (
            {**row, "high_bid_amt": 77}
            if row["inv_dt"] >= "2026-04-20" and float(row["high_bid_amt"] or 0) > 0
            else row
        )
        for row in reversed(inputs["lot_fact"])
    ]
    columns = ["lot_nbr", "inv_dt", *OUTPUT_COLUMNS[query]]
    result = values(query(spark, tables(**inputs)), *columns)
    assert result == values(
        query(spark, tables(lot_fact=repriced, score_fact=inputs["score_fact"][::-1])),
        *columns
    )
    outputs = np.array([row[2:] for row in result], dtype=float)
    assert len(outputs) > 100 and np.isfinite(outputs).all() and (outputs > 0).all()
    assert (outputs[:, 0] <= outputs[:, -1]).all()


def test_models_fall_back_to_estimate_without_training_data(spark, tables):
    data_dir = tables(**make_priced_facts([(1000, 1250), (1000, 1250.000000001)]))
    assert values(learned_sale_price(spark, data_dir), "predicted") == [
        1250,
        1250.000000001,
    ]
    assert values(learned_price_band(spark, data_dir), "band_low", "band_high")[0] == (
        1250,
        1250,
    )
    assert values(learned_large_miss_risk(spark, data_dir), "missed", "risk") == [
        (False, 0.5),
        (True, 0.5),
    ]


@pytest.mark.parametrize("prices", [[1000], [500, 500], [500, 1000]])
def test_models_fit_one_or_two_training_rows_with_identical_features(
    spark, tables, prices
):
    lots = [lot(1, inv_dt="2026-01-05", high_bid_amt=price) for price in prices] + [
        lot(1, loss_type_cd="new")
    ]
    data_dir = tables(lot_fact=lots, score_fact=[make_scoring(1, 1000)])
    ((low, high),) = values(
        learned_price_band(spark, data_dir), "band_low", "band_high"
    )
    assert 499 < low <= high < 1001
    assert 0 < learned_large_miss_risk(spark, data_dir).first().risk < 1


def test_saved_model_predicts_prices_for_unsold_lots(spark, tables, output_dir):
    # Synthetic seller name that would break SQL built without proper escaping.
    seller = "O'Brien \\ ${env:HOME} 車"
    lots = [
        (
            lot(nbr, seller_parent_company=seller, high_bid_amt=2000)
            if nbr % 2
            else lot(nbr)
        )
        for nbr in range(2000)
    ]
    sold_dir = tables(
        lot_fact=lots, score_fact=[make_scoring(nbr, 1000) for nbr in range(2000)]
    )
    learned_sale_price(spark, sold_dir, cutoff=date(2027, 1, 1), output_dir=output_dir)

    unsold = [
        lot(1, high_bid_amt=None),
        lot(2, high_bid_amt=None, seller_parent_company=seller),
    ]
    lot_fact, score_fact = read_facts(
        spark,
        tables(
            lot_fact=unsold, score_fact=[make_scoring(1, 1000), make_scoring(2, 1000)]
        ),
    )
    model = ModelStore(spark, output_dir).load("sale_price")
    predictions_df = predict_price(
        with_features(add_sale_columns(lot_fact), score_fact), model
    )
    assert values(predictions_df, "predicted") == pytest.approx([1000, 2000], rel=0.02)


@pytest.mark.parametrize("source", ["sample_dir", "awkward_dir"])
def test_monotone_calibration_matches_isotonic_min_max_formula(
    spark, set_conf, request, source
):
    set_conf({"spark.sql.adaptive.coalescePartitions.enabled": "false"})
    data_dir = request.getfixturevalue(source)
    expected = []
    for segment, sales in query_as_pandas(
        data_dir, "FROM scored WHERE estimate > 0"
    ).groupby("segment"):
        buckets = sales.groupby(sales.estimate // 100 * 100).price.agg(
            ["count", "sum", "mean"]
        )
        counts, sums = (
            np.concatenate([[0], buckets[name].cumsum()]) for name in ("count", "sum")
        )
        for i, bucket in enumerate(buckets.itertuples()):
            pooled = (sums[None, i + 1 :] - sums[: i + 1, None]) / (
                counts[None, i + 1 :] - counts[: i + 1, None]
            )
            expected.append(
                (
                    segment,
                    *bucket[:2],
                    pytest.approx(bucket.mean),
                    pytest.approx(pooled.min(axis=1).max()),
                )
            )
    assert (
        sorted(map(tuple, learned_monotone_calibration(spark, data_dir).collect()))
        == expected
    )


def test_error_slices_detect_injected_errors_without_redundant_predicates(
    spark, tables
):
    rng, lots, scorings = random.Random(4), [], []
    for nbr in range(6000):
        loss = rng.choice("CFTM")
        title = rng.choice(["Clean title", "Parts only", None])
        day = rng.choice(["2026-01-05", "2026-06-10"])
        lot_type = rng.choice("VMT")
        lots.append(
            lot(
                nbr,
                inv_dt=day,
                loss_type_cd=loss,
                sales_title_grp_long_desc=title,
                lot_type_cd=lot_type,
            )
        )
        is_persistent = (loss, title) == ("F", None)
        is_transient = (loss, day) == ("T", "2026-01-05")
        scorings.append(
            make_scoring(
                nbr, 1000 + rng.gauss(0, 500 if is_persistent or is_transient else 100)
            )
        )
    slices_df = learned_error_slices(spark, tables(lot_fact=lots, score_fact=scorings))
    confirmed_by_slice = dict(values(slices_df, "slice", "confirmed"))
    assert confirmed_by_slice.pop('loss_type = "F" AND title is missing') is True
    assert confirmed_by_slice.pop('loss_type = "T"') is False
    assert set(confirmed_by_slice) <= {'loss_type = "F"', "title is missing"}


QUERIES_WITHOUT_SQL = {
    name: query
    for name, query in named_queries().items()
    if not get_reference_sql(query)
}


@pytest.mark.parametrize(
    "name", sorted(QUERIES_WITHOUT_SQL.keys() - {"live_dashboard_job"})
)
def test_models_and_statistics_return_no_rows_for_empty_input(spark, empty_dir, name):
    assert QUERIES_WITHOUT_SQL[name](spark, empty_dir).collect() == []
