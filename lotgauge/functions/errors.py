"""Error metrics that compare an estimate column with the sale price, over sales with a positive ``price``."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from lotgauge.functions.numbers import total_in_thousandths

# A mean error of more than this fraction, in either direction, is a breach.
ALERT_THRESHOLD = 0.03


def as_double(column: str) -> Column:
    return F.expr(f"double({column})")


def error(estimate_col: str) -> Column:
    """Return the signed error for each sale."""
    return as_double(estimate_col) - as_double("price")


def relative_error(estimate_col: str) -> Column:
    """Return the signed error for each sale as a fraction of its price."""
    return error(estimate_col) / as_double("price")


def mean_err_pct(estimate_col: str) -> Column:
    """Return the relative bias: the sum of the estimates divided by the sum of the prices, minus 1."""
    total_price = total_in_thousandths("price")
    return ((total_in_thousandths(estimate_col) - total_price) / total_price).alias(
        "mean_err_pct"
    )


def relative_bias_sql(estimate_prefix: str, price_prefix: str) -> str:
    """Return SQL for the ratio of two means minus 1, using a single division.

    Each prefix identifies a pair of ``_total`` and ``_weight`` columns.
    """
    divisor = f"{price_prefix}_total * {estimate_prefix}_weight"
    return f"try_divide({estimate_prefix}_total * {price_prefix}_weight - {divisor}, {divisor})"


def mae(estimate_col: str) -> Column:
    """Return the mean absolute error."""
    return F.avg(F.abs(error(estimate_col))).alias("mae")


def mape(estimate_col: str) -> Column:
    """Return the mean absolute percentage error, as a fraction of each sale's price."""
    return F.avg(F.abs(relative_error(estimate_col))).alias("mape")


def row_count() -> Column:
    return F.count("*").alias("row_count")
