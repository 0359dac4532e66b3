"""Parse and format the cells of a stored sheet. A row's ``cells`` are strings, addressed by 1-based position."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from lotgauge.functions.numbers import PLAIN_DECIMAL


def cell(position: int | Column) -> Column:
    """Return the cell at a position; null if the cell is empty or the position is out of range, 0 or null."""
    return F.get("cells", position - 1)


def is_numeric(text: Column) -> Column:
    """Return whether the cell is a plain decimal. Manual entries like '3.1%', '1,204' and 'n/a' are treated as text."""
    return text.rlike(PLAIN_DECIMAL)


def number(text: Column) -> Column:
    """Cast a numeric cell to double; null for any other cell."""
    return F.when(is_numeric(text), text.cast("double"))


def number_cell(value: Column) -> Column:
    """Format a metric as a numeric cell, with up to four decimal places and no scientific notation."""
    return F.regexp_replace(
        value.cast("decimal(38,4)").cast("string"), r"\.?0{1,4}$", ""
    )


def exceeds_threshold(text: Column, threshold: float) -> Column:
    """Return whether a numeric cell's absolute value exceeds the threshold.

    The comparison is exact. The threshold must have at most six decimal places.
    """
    return F.coalesce(
        _abs_decimal(text) > F.lit(threshold).cast("decimal(18,6)"), F.lit(True)
    )


def format_percent(text: Column, factor: int = 100) -> Column:
    """Multiply a numeric cell by ``factor``, a power of ten, and format it like '-4.5%', rounding half to even."""
    tenths = _rounded_digits(text, len(str(factor)))
    return F.concat(
        _sign_prefix(text),
        F.regexp_replace(tenths, r"^0*([0-9]+)([0-9])$", "$1.$2"),
        F.lit("%"),
    )


def format_integer(text: Column) -> Column:
    """Format a numeric cell like '1,235', rounding half to even."""
    digits = F.regexp_replace(_rounded_digits(text, 0), r"^0+(?=[0-9])", "")
    return F.concat(
        _sign_prefix(text),
        F.reverse(F.regexp_replace(F.reverse(digits), r"([0-9]{3})(?=[0-9])", "$1,")),
    )


def format_alert_line(segment: Column, metric: Column, text: Column) -> Column:
    """Show a breaching numeric cell like 'Fleet | AI Mean Error Pct - Cleansed: -4.5%'."""
    return F.concat(segment, F.lit(" | "), metric, F.lit(": "), format_percent(text))


def _rounded_digits(text: Column, scale: int) -> Column:
    """Round a numeric cell half to even at ``scale`` decimal places and return its digits.

    The result has leading zeros and no decimal point. String operations keep it exact for a cell of any length.
    """
    padded = F.concat(
        F.lit("0"),
        F.ltrim(text, F.lit("-")),
        F.when(text.contains("."), "").otherwise("."),
    )
    shifted = F.regexp_replace(
        F.concat(padded, F.lit("0" * scale)), rf"\.([0-9]{{{scale}}})", "$1."
    )

    def round_half_even(value: Column) -> Column:
        digits = F.substring_index(value, ".", 1)
        rounds_up = value.rlike(r"\.(?:[6-9]|50*+[1-9])|[13579]\.5")
        prefix = F.rtrim(digits, F.lit("9"))
        incremented = F.concat(
            F.left(prefix, F.length(prefix) - 1),
            F.right(prefix, F.lit(1)).cast("int") + 1,
        )
        return F.when(rounds_up, F.rpad(incremented, F.length(digits), "0")).otherwise(
            digits
        )

    # Bind the value to a lambda variable so it is evaluated once rather than once per reference.
    return F.transform(F.array(F.when(is_numeric(text), shifted)), round_half_even)[0]


def _abs_decimal(text: Column) -> Column:
    """Return a numeric cell's absolute value as a decimal; null if it has 28 or more integer digits.

    Any nonzero digits after the sixth decimal place are collapsed to a single 1, which is enough for comparisons.
    """
    return F.abs(
        F.regexp_replace(text, r"(?<=\.[0-9]{6})0*+[1-9][0-9]*+", "1").try_cast(
            "decimal(34,7)"
        )
    )


def _sign_prefix(text: Column) -> Column:
    return F.when(text.startswith("-"), "-").otherwise("")
