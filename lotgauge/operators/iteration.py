"""Helpers for iterative fits that carry a few parameters per segment between passes over the data."""

from __future__ import annotations

from collections.abc import Iterable, Mapping

from pyspark.sql import Column
from pyspark.sql import functions as F


class ConvergenceError(RuntimeError):
    """Raised when a fit does not reach its tolerance within the maximum number of iterations."""


def segment_parameters(parameters: Mapping[str, Iterable[float]]) -> Column:
    """Look up the parameter array for the row's ``segment``, returning null for unknown segments.

    Spark passes a constant map to generated code as data, so every iteration reuses the code compiled for the first.
    """
    entries = (
        f"'{segment}', array({', '.join(f'double({str(float(value))!r})' for value in values)})"
        for segment, values in parameters.items()
    )
    return F.expr(f"try_element_at(map({', '.join(entries)}), segment)")
