"""Reporting periods and date helpers. Periods are derived from the run date, never from the system clock.

A run date may be a ``date`` or a column. For a ``date``, Spark constant-folds the bounds and pushes the filters down
to the scan.
"""

from __future__ import annotations

from collections.abc import Collection
from datetime import date
from typing import NamedTuple

from pyspark.sql import Column
from pyspark.sql import functions as F

# Default as-of date for named queries.
DEFAULT_RUN_DATE = date(2026, 7, 20)

# Default train/test split date. Sales on or after it belong to the test set.
DEFAULT_CUTOFF = date(2026, 4, 20)

LOOKBACK_MONTHS = 13

PAST_MONTH = "Past Month"
PERIOD_NAMES = ("Past Week", PAST_MONTH, "Trailing 3 Months")


class DateRange(NamedTuple):
    """A date range with inclusive bounds."""

    start: Column
    end: Column

    def holds(self, column: str = "inv_dt") -> Column:
        return F.col(column).between(self.start, self.end)


def week_start(date_col: Column | str) -> Column:
    """Return the Monday on or before the date."""
    return F.trunc(date_col, "week")


def month_start(date_col: Column | str) -> Column:
    return F.trunc(date_col, "month")


def floor_timestamp(timestamp: Column, minutes: int) -> Column:
    """Floor a ``timestamp_ntz`` to a multiple of ``minutes`` past midnight, regardless of the session time zone."""
    minute_of_day = F.hour(timestamp) * 60 + F.minute(timestamp)
    midnight = timestamp.cast("date").cast("timestamp_ntz")
    return midnight + F.make_dt_interval(mins=minute_of_day - minute_of_day % minutes)


def age(timestamp: Column) -> Column:
    """Return a sort key that orders ``timestamp_ntz`` values from latest to earliest."""
    return F.expr("timestamp_ntz '1970-01-01 00:00:00'") - timestamp


def past_week(run_date: date | Column) -> DateRange:
    """Return the last complete week, Monday to Sunday."""
    monday = week_start(F.lit(run_date))
    return DateRange(F.date_sub(monday, 7), F.date_sub(monday, 1))


def past_month(run_date: date | Column) -> DateRange:
    """Return the last complete calendar month."""
    first_of_month = month_start(F.lit(run_date))
    return DateRange(F.add_months(first_of_month, -1), F.date_sub(first_of_month, 1))


def trailing_3_months(run_date: date | Column) -> DateRange:
    """Return the range from three months before the run week's Monday through the run date.

    It always contains the other two periods.
    """
    return DateRange(F.add_months(week_start(F.lit(run_date)), -3), F.lit(run_date))


def reach(run_dates: Collection[date]) -> DateRange:
    """Return the range of sale dates covered by reports for these run dates and any dates between them."""
    return DateRange(trailing_3_months(min(run_dates)).start, F.lit(max(run_dates)))


def lookback_window(run_date: date | Column) -> DateRange:
    """Return the thirteen months ending on the run date."""
    return DateRange(F.add_months(F.lit(run_date), -LOOKBACK_MONTHS), F.lit(run_date))


def explode_periods(run_date: date | Column) -> Column:
    """Explode the three overlapping periods into rows of ``period``, ``period_rank``, ``start_dt`` and ``end_dt``."""
    date_ranges = (
        past_week(run_date),
        past_month(run_date),
        trailing_3_months(run_date),
    )
    periods = [
        F.struct(
            F.lit(name).alias("period"),
            F.lit(rank).alias("period_rank"),
            date_range.start.alias("start_dt"),
            date_range.end.alias("end_dt"),
        )
        for rank, (name, date_range) in enumerate(
            zip(PERIOD_NAMES, date_ranges), start=1
        )
    ]
    return F.inline(F.array(*periods))


def period_bounds_sql(run_date: str) -> dict[str, tuple[str, str]]:
    """Return SQL for each period's inclusive bounds. ``run_date`` is a SQL expression, such as a function parameter."""
    monday = f"trunc({run_date}, 'week')"
    first_of_month = f"trunc({run_date}, 'month')"
    bounds = (
        (f"date_sub({monday}, 7)", f"date_sub({monday}, 1)"),
        (f"add_months({first_of_month}, -1)", f"date_sub({first_of_month}, 1)"),
        (f"add_months({monday}, -3)", run_date),
    )
    return dict(zip(PERIOD_NAMES, bounds))


def period_rank(column: str = "period") -> Column:
    """Return the period's 1-based position in the reports, or 0 for an unknown period name."""
    return F.array_position(F.lit(list(PERIOD_NAMES)), F.col(column)).cast("int")
