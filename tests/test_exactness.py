"""Tests that formatted cells and summed differences match exact decimal arithmetic at any magnitude."""

import random
from decimal import Decimal, localcontext

from pyspark.sql import functions as F

from lotgauge.functions.cells import format_percent, format_integer
from lotgauge.functions.numbers import decimal_parts, sum_differences
from lotgauge.operators.reshape import create_local_df
from lotgauge.plans.accuracy.breakdowns import (
    CONTRIBUTING_FEATURES,
    compute_error_contributions,
)

EXTREME_AMOUNT = "9" * 29


def test_cells_of_any_length_are_rounded_half_to_even(spark):
    rng = random.Random(0)

    def random_digits(*lengths):
        return "".join(rng.choices("000124555999", k=rng.choice(lengths)))

    texts = [
        "0",
        "-0",
        "-0.0004",
        "0.5",
        "1.5",
        "2.5",
        "999.5",
        "0.99995",
        "007",
        "9" * 400 + ".99999",
    ]
    texts += [
        f"{rng.choice(['', '-'])}{random_digits(1, 2, 4, 30, 60)}.{random_digits(1, 2, 3, 4, 5, 40)}"
        for _ in range(2000)
    ]
    text_col = F.col("text")
    cells = create_local_df(
        spark, [(text,) for text in [*texts, "n/a.7", None]], "text string"
    )
    actual = cells.select(
        text_col,
        format_percent(text_col),
        format_percent(text_col, 1),
        format_integer(text_col),
    ).collect()
    with localcontext(prec=500):
        expected = {
            (
                text,
                f"{Decimal(text) * 100:.1f}%",
                f"{Decimal(text):.1f}%",
                f"{Decimal(text):,.0f}",
            )
            for text in texts
        }
    assert set(actual) == expected | {
        ("n/a.7", None, None, None),
        (None, None, None, None),
    }


def test_decimal_parts_are_exact_within_and_beyond_long_range(spark):
    integer_parts = [
        0,
        1,
        10**9,
        2**63 - 1,
        2**63,
        2**63 + 1,
        10**19 - 1,
        10**19,
        EXTREME_AMOUNT,
    ]
    amounts = [
        Decimal(f"{sign}{whole}.{fraction:09}")
        for sign in "+-"
        for whole in integer_parts
        for fraction in (0, 1, 10**9 - 1)
    ]
    df = create_local_df(
        spark, [(amount,) for amount in [*amounts, None]], "amount decimal(38,9)"
    )
    with localcontext(prec=60):
        expected = {(amount, int(amount), amount - int(amount)) for amount in amounts}
    assert set(
        df.select("amount", *decimal_parts("amount").values()).collect()
    ) == expected | {(None, None, None)}


def test_sum_differences_preserves_precision(spark):
    rng = random.Random(1)
    amounts = [
        "0",
        "0.000000001",
        "0.5",
        "7",
        "7.25",
        "123.999999999",
        f"{EXTREME_AMOUNT}.999999999",
    ]
    rows = [
        (
            rng.randrange(300),
            Decimal(rng.choice("+-") + rng.choice(amounts)),
            Decimal(rng.choice(amounts[2:5])),
        )
        for _ in range(900)
    ]
    df = create_local_df(
        spark, rows, "level int, value decimal(38,9), price decimal(12,2)"
    )
    totals = df.groupBy("level").agg(sum_differences("value", "price")).collect()
    with localcontext(prec=60):
        for level, (sign, whole, fraction) in totals:
            assert whole >= 0 and 0 <= fraction < 1
            assert sign * (whole + fraction) == sum(
                value - price for row_level, value, price in rows if row_level == level
            )


def test_contributions_exceeding_decimal_range_are_ranked_exactly(spark):
    amounts_by_level = {
        "a": [EXTREME_AMOUNT, EXTREME_AMOUNT],
        "b": [EXTREME_AMOUNT, f"{EXTREME_AMOUNT}.000000001"],
        "c": [EXTREME_AMOUNT, EXTREME_AMOUNT],
        "d": ["0"],
        "e": ["2"],
    }
    rows = [
        ("Fleet", "ai", level, Decimal(value), Decimal(1))
        for level, amounts in amounts_by_level.items()
        for value in amounts
    ]
    schema = "segment string, estimator string, name string, value decimal(38,9), price decimal"
    df = create_local_df(spark, rows, schema)
    ranked_df = compute_error_contributions(
        df.withColumns(dict.fromkeys(CONTRIBUTING_FEATURES, F.col("name")))
    )
    assert set(ranked_df.select("level", "driver_rank").collect()) == {
        ("b", 1),
        ("a", 2),
        ("c", 2),
        ("d", 4),
        ("e", 4),
    }
