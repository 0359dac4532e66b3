"""Exact summation, rounding, exact comparison and bucketing of amounts.

Amounts have nine decimal places. Summing the integer part and the billionths separately preserves full precision,
prevents overflow from outlier estimates, and makes the result independent of row order. A mean then takes a single
division and is rounded only once.
"""

from __future__ import annotations

from typing import NamedTuple

from pyspark.sql import Column
from pyspark.sql import functions as F

AMOUNT_TYPE = "decimal(38,9)"
PLAIN_DECIMAL = r"\A-?[0-9]+(?:\.[0-9]+)?\z"

# ``SplitNumber.rest`` is accurate to about 1e-16. A value within this tolerance of a half is rounded as an exact tie,
# e.g. when it comes from summing thirds.
_HALF_TOLERANCE = "1e-14"


class SplitNumber(NamedTuple):
    """SQL for a number stored as two doubles: an integer ``whole`` and a small residual ``rest`` (None means zero).

    Doubles add and multiply integers exactly up to 2^53, many times faster than wide decimals, and division remainders
    are exact too. The residual therefore keeps sixteen decimal places regardless of the size of the integer part.
    """

    whole: str
    rest: str | None = None

    def value(self) -> str:
        return f"({self.whole} + {self.rest})" if self.rest else self.whole

    def plus(self, int_expr: str) -> SplitNumber:
        return SplitNumber(f"({self.whole} + {int_expr})", self.rest)

    def times(self, int_expr: str) -> SplitNumber:
        return SplitNumber(
            f"({self.whole} * {int_expr})", self.rest and f"({self.rest} * {int_expr})"
        )

    def over(self, int_expr: str) -> SplitNumber:
        """Divide by an integer, leaving a residual of at most 0.5; null if the divisor is zero."""
        whole = f"rint(try_divide({self.value()}, {int_expr}))"
        return SplitNumber(
            whole,
            f"try_divide({self.plus(f'-{whole} * {int_expr}').value()}, {int_expr})",
        )

    def magnitude(self) -> SplitNumber:
        return self.times(f"signum({self.value()})")

    def total(self, weight: str) -> SplitNumber:
        """Aggregate to a weighted sum. The residuals' first nine decimal places are also summed as integers."""
        whole_sum = f"sum({weight} * {self.whole})"
        if not self.rest:
            return SplitNumber(whole_sum)
        billionths = f"rint({self.rest} * 1e9)"
        remainder = f"({self.rest} * 1e9 - {billionths})"
        return SplitNumber(
            whole_sum,
            f"((sum({weight} * {billionths}) + sum({weight} * {remainder})) / 1e9)",
        )

    def rounded(self) -> str:
        """Round to the nearest integer, with ties away from zero; never returns negative zero."""
        return f"({self.whole} + rint({self.rest} + signum({self.value()}) * {_HALF_TOLERANCE}) + 0D)"


def decimal_parts_sql(amount: str) -> dict[str, str]:
    """Return SQL for a decimal column's ``whole`` and ``fraction`` parts, as decimals with headroom for summing."""
    whole = f"if({amount} < 0, ceil({amount}), floor({amount}))"
    # Subtraction is equivalent to the modulo and ten times faster, but returns null outside the bigint range.
    difference = f"cast(try_cast({amount} AS decimal(28,9)) - try_cast({amount} AS bigint) AS decimal(10,9))"
    return {"whole": whole, "fraction": f"coalesce({difference}, {amount} % 1)"}


def decimal_parts(amount: str) -> dict[str, Column]:
    return {name: F.expr(part) for name, part in decimal_parts_sql(amount).items()}


def mean_state_sql(whole: str, fraction: str, count: str = "1") -> str:
    """Return SQL for a mean's full-precision aggregation state: a struct of the ``decimal_parts`` sums and a count."""
    billionths = f"rint(double({fraction}) * 1e9)"
    return f"named_struct('whole', double({whole}), 'billionths', {billionths}, 'count', double({count}))"


def amount_as_mean_state_sql(amount: str) -> str:
    """Return SQL that converts a single decimal amount to a ``mean_state_sql`` struct."""
    return mean_state_sql(**decimal_parts_sql(amount))


def total_in_cents(mean_state: str) -> SplitNumber:
    """Return the sum stored in a ``mean_state_sql`` struct, in cents."""
    return (
        SplitNumber(f"{mean_state}.billionths")
        .over("1e7")
        .plus(f"{mean_state}.whole * 100")
    )


def mean_from_parts(whole: Column, fraction: Column, count: Column) -> Column:
    """Compute the mean from the sums of ``decimal_parts``; null if there are no values."""
    return F.try_divide(whole.cast("double") + fraction.cast("double"), count)


def exact_mean(amount: str) -> Column:
    """Aggregate a decimal column of any magnitude to its mean."""
    return mean_from_parts(*map(F.sum, decimal_parts(amount).values()), F.count(amount))


def fixed_point_parts_sql(expr: str) -> dict[str, str]:
    """Return SQL that splits a double into its nearest integer, ``whole``, and the remaining ``billionths``.

    Both are integers, which doubles add exactly up to 2^53 and many times faster than 38-digit decimals. A double
    preserves all nine decimal places for amounts up to four million.
    """
    return {
        "whole": f"rint({expr})",
        "billionths": f"rint(({expr} - rint({expr})) * 1e9)",
    }


def thousandths_from_parts_sql(whole: str, billionths: str) -> str:
    """Return SQL for a total in thousandths, from the sums of ``fixed_point_parts_sql``.

    The total is an exact integer whenever the mean falls on a half-cent rounding tie.
    """
    return f"({whole} * 1e3 + {billionths} / 1e6)"


def total_in_thousandths(amount: str, weight: str = "1") -> Column:
    """Aggregate a column to its weighted sum in thousandths, using ``thousandths_from_parts_sql``."""
    parts = fixed_point_parts_sql(f"double({amount})").values()
    return F.expr(
        thousandths_from_parts_sql(*(f"sum({weight} * {part})" for part in parts))
    )


def round_ratio(value: Column) -> Column:
    """Round to four decimal places, with ties away from zero.

    Spark rounds a double by its decimal representation, so 0.00015 rounds up.
    """
    return F.round(value, 4)


def exact_difference(estimate: Column, price: Column) -> Column:
    """Compute ``estimate - price`` to all nine decimal places; null if the magnitude is 1e29 or more.

    With plain subtraction, Spark would reduce the scale to eight to make room for a carry digit.
    """
    return F.coalesce(
        estimate.try_cast("decimal(37,9)") - price,
        (estimate - price).try_cast(AMOUNT_TYPE),
    )


def sum_differences(estimate_col: str, price_col: str) -> Column:
    """Sum ``estimate_col - price_col`` exactly at any magnitude, as a struct of ``sign``, ``whole`` and ``fraction``.

    The last two fields hold the absolute value, so sorting by them orders totals by magnitude.
    """
    parts = decimal_parts(estimate_col)
    residual = F.sum(
        (parts["fraction"].cast("decimal(10,9)") - F.col(price_col)).cast(
            "decimal(24,9)"
        )
    )
    whole = F.sum(parts["whole"]) + F.floor(residual)
    fraction = F.pmod(residual, F.lit(1))
    return F.struct(
        F.when(whole < 0, -1).otherwise(1).alias("sign"),
        F.when(whole < 0, -whole - F.ceil(fraction)).otherwise(whole).alias("whole"),
        F.when(whole < 0, F.ceil(fraction) - fraction)
        .otherwise(fraction)
        .alias("fraction"),
    )


def magnitude_bucket(value: Column) -> Column:
    """Return a monotonically non-decreasing bucket index. Each bucket spans about 0.02% of the value's magnitude."""
    return F.floor(F.asinh(value.cast("double") * 1000) * 4096)
