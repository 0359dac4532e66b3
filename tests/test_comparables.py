"""Tests that paginated pricing matches a brute-force comparison of each sale with all its candidates."""

import random
from datetime import date, timedelta

import pytest

from lotgauge.plans.learning import comparables, sql
from lotgauge.plans.learning.comparables import comparable_sales_baseline
from tests.support import (
    assert_matches_sql,
    get_executed_nodes,
    lot,
    make_scoring,
    write_tables,
)


@pytest.fixture(scope="module")
def market_dir(tmp_path_factory):
    """Write sales with ties, a skewed ACV value, sparse months, resales, duplicate rows and null keys."""
    choice = random.Random(3).choice
    sale_dates = [
        date(2026, 1, 1) + timedelta(offset)
        for offset in [*range(0, 120, 9)] * 8 + [*range(120, 400, 20)]
    ]
    sales = [
        lot(
            choice(range(700)),
            inv_dt=choice(sale_dates),
            acv=choice([5000, choice(range(4000, 6000, 250)), choice(range(1, 9000))]),
            high_bid_amt=choice(range(100, 3000, 100)),
            lot_make_cd=choice(["FORD"] * 8 + ["ford", None]),
            loss_type_cd=choice(["C"] * 12 + ["", None]),
        )
        for _ in range(900)
    ]
    invalid_sales = [
        lot(1, acv=None),
        lot(2, acv=0),
        lot(3, high_bid_amt=None),
        lot(4, lot_type_cd=None),
    ]
    scorings = [
        make_scoring(nbr, choice([None, 700, 900.5])) for nbr in range(0, 700, 2)
    ]
    return write_tables(
        tmp_path_factory.mktemp("market"),
        lot_fact=sales + sales[:50] + invalid_sales,
        score_fact=scorings,
    )


@pytest.mark.parametrize("page", [7, 150, 10_000])
def test_comparables_are_independent_of_page_size(spark, market_dir, monkeypatch, page):
    monkeypatch.setattr(comparables, "_PAGE", page)
    assert_matches_sql(
        comparable_sales_baseline(spark, market_dir),
        market_dir,
        sql.COMPARABLE_SALES_BASELINE,
    )


def test_plan_has_no_joins_or_shuffled_arrays(spark, market_dir):
    nodes = get_executed_nodes(comparable_sales_baseline(spark, market_dir))
    exchange_schemas = [
        node.schema().catalogString() for node in nodes if "Exchange" in node.nodeName()
    ]
    assert exchange_schemas and not any(
        "array" in schema for schema in exchange_schemas
    )
    assert not any("Join" in node.nodeName() for node in nodes)
