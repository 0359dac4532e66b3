"""Report definitions and rules shared by the file-based and catalog-based implementations."""

from __future__ import annotations

from datetime import date
from typing import NamedTuple

from lotgauge.functions.buckets import SEGMENT_DIMENSIONS, Dimension
from lotgauge.functions.gates import ESTIMATORS, SEGMENTS
from lotgauge.functions.labels import SUMMARY_SHEET

REPORT_KEYS = ("segment", "dimension", "period", "bucket")

# Sales before this date are excluded from both the detail reports and the lot-level flags.
DETAILS_START_DATE = date(2025, 1, 1)


class Report(NamedTuple):
    """A report definition: the segments it covers and the dimension it groups by."""

    name: str
    segments: tuple[str, ...]
    dimension: Dimension

    @classmethod
    def detail(cls, segment: str, dimension: Dimension) -> Report:
        return cls(f"detail_{segment.lower()}_{dimension.key}", (segment,), dimension)

    def owns_sql(self) -> str:
        """Return a SQL predicate that selects this report's rows from the combined reports."""
        return f"segment IN ({', '.join(map(repr, self.segments))}) AND dimension = '{self.dimension.name}'"


SUMMARY = Report(
    "summary_report", SEGMENTS, Dimension("summary", SUMMARY_SHEET, "string(NULL)")
)
DETAILS = tuple(
    Report.detail(segment, dim)
    for segment, dimensions in SEGMENT_DIMENSIONS.items()
    for dim in dimensions
)
REPORTS = (SUMMARY, *DETAILS)


def summary_counts_sql() -> dict[str, str]:
    """Return SQL expressions for the summary's count and coverage columns, null when an estimator has no units."""
    return {
        column: f"CASE WHEN {estimator}_units > 0 THEN {column} END"
        for estimator in ESTIMATORS
        for column in (f"{estimator}_coverage", f"{estimator}_units")
    }
