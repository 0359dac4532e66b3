"""Columns of vectors as matrices, for use inside tasks."""

from __future__ import annotations

from collections.abc import Sequence

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column
from pyspark.sql import functions as F


def is_finite(vector: Column | str) -> Column:
    """Whether a vector is there and none of its entries is null, infinite or not a number."""
    finite = F.forall(vector, lambda entry: F.abs(entry.cast("double")) < float("inf"))
    return F.coalesce(finite, F.lit(False))


def fixed_point(vector: Column | str, scale: int, offset: int = 0) -> Column:
    """Each entry as the integer ``floor(scale * entry) + offset``, on which sums and distances are exact."""
    return F.transform(
        vector, lambda entry: F.floor(entry.cast("double") * scale) + offset
    )


def scaled_deviation(vector: Column | str, count: int, sums: Sequence[int]) -> Column:
    """The exact sum of ``(count * entry - sum) ** 2`` over an integer vector, given the column ``sums`` of a table.

    That is its squared distance from the mean of ``count`` vectors, times ``count`` squared. It is null for a vector of
    another length or with a null, and beyond 38 digits. Entries are measured from the mean's floor, so the sums over a
    vector fit a long and only the last step needs more digits.
    """
    floors = [total // count for total in sums]
    rests = [total % count for total in sums]
    constant = sum(rest**2 for rest in rests)

    def deviation(vectors: pa.Array) -> pa.Array:
        rows, usable = vectors_to_matrix(vectors, len(floors), np.int64)
        exact = np.full(len(vectors), None)
        if rows.size:
            spread = max(int(rows.max()), *floors) - min(int(rows.min()), *floors)
            kind = (
                np.int64
                if len(floors) * spread * max(spread, count) < 2**63
                else object
            )
            gaps = rows.astype(kind) - np.array(floors, kind)
            squares = (gaps**2).sum(axis=1).astype(object)
            crossed = (gaps @ np.array(rests, kind)).astype(object)
            totals = count * (count * squares - 2 * crossed) + constant
            exact[usable] = np.where(totals < 10**38, totals, None)
        return pa.array(exact.tolist(), pa.decimal128(38, 0))

    return F.arrow_udf(deviation, "decimal(38,0)")(vector)


def vectors_to_matrix(
    vectors: pa.ListArray, dimensions: int, kind: type = np.float64
) -> tuple[np.ndarray, np.ndarray]:
    """The vectors that have exactly so many finite entries, as rows; and for each vector whether it is among them."""
    usable = pc.list_value_length(vectors).fill_null(-1).to_numpy() == dimensions
    entries = vectors.filter(usable).flatten()
    shape = (usable.sum(), dimensions)
    finite = (
        pc.is_finite(entries)
        .fill_null(False)
        .to_numpy(zero_copy_only=False)
        .reshape(shape)
        .all(axis=1)
    )
    usable[usable] = finite
    return (
        entries.fill_null(0).to_numpy().reshape(shape)[finite].astype(kind, copy=False),
        usable,
    )


def matrix_to_vectors(matrix: np.ndarray, usable: np.ndarray) -> pa.ListArray:
    """The inverse of ``matrix_of``: the rows in the usable places, and null in the others."""
    offsets = np.concatenate([[0], np.cumsum(usable)]) * matrix.shape[1]
    return pa.ListArray.from_arrays(
        pa.array(offsets, pa.int32()), matrix.ravel(), mask=pa.array(~usable)
    )
