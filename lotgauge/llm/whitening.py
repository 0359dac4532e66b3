"""Embedding whitening with shifted CholeskyQR (Fukaya, Kannan, Nakatsukasa, Yamamoto and Yanagisawa, 2020).

Forming the covariance matrix squares the condition number of the centred data A, which loses precision in the small
eigenvalues that whitening divides by. CholeskyQR instead computes A = QR over several passes in which tasks only sum
Gram matrices. Each pass solves the rows against the previous triangular factors, and the Cholesky factor of the
resulting Gram matrix becomes the next factor. A small diagonal shift prevents numerical breakdown. Each pass improves
orthogonality, and the product of the factors is R, which has the same singular values and right singular vectors as A.

Q is never materialized and no input rows are shuffled. Tasks emit only d x d matrices, where d is the vector dimension.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator, Sequence
from dataclasses import dataclass
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from lotgauge.llm.vectors import vectors_to_matrix, matrix_to_vectors
from lotgauge.operators.reshape import create_local_df

_EPSILON = np.finfo(np.float64).eps

# Each shifted pass cuts the condition number by about five orders of magnitude; the final unshifted pass handles six more.
_MAX_SHIFTED_PASSES = 2

_MODEL_SCHEMA = "count long, mean array<double>, components array<array<double>>, variances array<double>, gram_passes int"


@dataclass(frozen=True)
class WhiteningModel:
    """The principal components of ``count`` vectors, in descending order of population variance.

    ``components`` has one unit vector per row, with its largest-magnitude entry positive. Directions whose variance is
    within rounding error cannot be whitened and are dropped.
    """

    count: int
    mean: np.ndarray
    components: np.ndarray
    variances: np.ndarray
    gram_passes: int

    @property
    def explained(self) -> np.ndarray:
        """The explained variance ratio of each component."""
        return self.variances / self.variances.sum()

    def transform(
        self, vector: Column | str, n_components: int | None = None
    ) -> Column:
        """Project a vector onto the top ``n_components`` components (all by default), scaled to unit variance.

        Returns null for invalid vectors, as defined in ``fit_whitening``.
        """
        mean = self.mean
        projection = (self.components.T / np.sqrt(self.variances))[:, :n_components]

        def whiten(vectors: pa.Array) -> pa.Array:
            rows, valid_mask = vectors_to_matrix(vectors, len(mean))
            return matrix_to_vectors((rows - mean) @ projection, valid_mask)

        return F.arrow_udf(whiten, "array<double>")(vector)

    def restore(
        self, coordinates: Column | str, n_components: int | None = None
    ) -> Column:
        """Invert ``transform``. With only the top components, the result is the nearest vector in their span.

        Returns null if the coordinates are null, non-finite or do not match the number of components.
        """
        mean = self.mean
        inverse_projection = (self.components * np.sqrt(self.variances)[:, None])[
            :n_components
        ]

        def unwhiten(whitened: pa.Array) -> pa.Array:
            rows, valid_mask = vectors_to_matrix(whitened, len(inverse_projection))
            return matrix_to_vectors(rows @ inverse_projection + mean, valid_mask)

        return F.arrow_udf(unwhiten, "array<double>")(coordinates)

    def save(self, spark: SparkSession, path: str) -> None:
        """Save the model losslessly to a new Parquet directory, so that another job can apply or merge it."""
        arrays = (
            array.tolist() for array in (self.mean, self.components, self.variances)
        )
        create_local_df(
            spark, [(self.count, *arrays, self.gram_passes)], _MODEL_SCHEMA
        ).write.parquet(path)

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> WhiteningModel:
        """Load a model written by ``save``."""
        (row,) = spark.read.schema(_MODEL_SCHEMA).parquet(path).collect()
        components = np.array(row.components).reshape(len(row.variances), len(row.mean))
        return cls(
            row["count"],
            np.array(row.mean),
            components,
            np.array(row.variances),
            row.gram_passes,
        )

    def merged(self, other: WhiteningModel) -> WhiteningModel:
        """Return the model for both datasets combined without rereading either, e.g. for daily incremental updates.

        Stacking the two R factors with one row for the difference in means gives the same Gram matrix as all the
        centred rows, so merging also avoids squaring the condition number. Merging with an empty model is a no-op.
        Raises ``ValueError`` if the dimensions differ.
        """
        if not (self.count and other.count):
            return self if self.count else other
        if len(self.mean) != len(other.mean):
            raise ValueError(
                f"Fits of {len(self.mean)} and {len(other.mean)} dimensions cannot be merged."
            )
        count = self.count + other.count
        mean_diff = other.mean - self.mean
        model_factors = (
            np.sqrt(model.count * model.variances)[:, None] * model.components
            for model in (self, other)
        )
        factor = np.vstack(
            [*model_factors, np.sqrt(self.count * other.count / count) * mean_diff]
        )
        mean = self.mean + mean_diff * (other.count / count)
        return _model_from_factor(
            factor, count, mean, max(self.gram_passes, other.gram_passes)
        )


def fit_whitening(rows: DataFrame, column: str = "embedding") -> WhiteningModel:
    """Fit a whitening model on a numeric array column. Other columns are ignored, and vectors are not deduplicated.

    A vector is invalid and skipped if it is null or empty, contains a null or non-finite entry, or does not have the
    most common length (ties go to the longer). Fewer than two distinct vectors, as in an empty table, yield no
    components. Components with equal variance form an arbitrary orthogonal basis of their subspace.
    """
    vectors = rows.select(F.col(column).alias("vector"))
    count, mean = _count_and_mean(vectors)
    factors = _triangular_factors(vectors, count, mean) if count else []
    if not factors:
        return WhiteningModel(count, mean, np.zeros((0, len(mean))), np.zeros(0), 0)
    return _model_from_factor(
        reduce(lambda product, factor: factor @ product, factors),
        count,
        mean,
        len(factors),
    )


def _model_from_factor(
    factor: np.ndarray, count: int, mean: np.ndarray, gram_passes: int
) -> WhiteningModel:
    """Build a model from the SVD of ``factor``, which must have the same Gram matrix as the centred vectors."""
    _, singular_values, components = np.linalg.svd(factor, full_matrices=False)
    # Rounding error from centring scales with the mean; error from factorization scales with the largest singular value.
    tolerance = (
        len(mean)
        * _EPSILON
        * max(singular_values[0], np.sqrt(count) * np.abs(mean).max())
    )
    singular_values, components = (
        singular_values[singular_values > tolerance],
        components[singular_values > tolerance],
    )
    signs = np.sign(
        np.take_along_axis(
            components, np.abs(components).argmax(axis=1, keepdims=True), axis=1
        )
    )
    return WhiteningModel(
        count, mean, components * signs, singular_values**2 / count, gram_passes
    )


def identity_error(rows: DataFrame, column: str) -> float:
    """Return the maximum absolute difference between the covariance and the identity, or 0 if there are no vectors."""
    vectors = rows.select(F.col(column).alias("vector"))
    count, mean = _count_and_mean(vectors)
    return (
        float(np.abs(_gram_matrix(vectors, mean, []) / count - np.eye(len(mean))).max())
        if count
        else 0.0
    )


def _triangular_factors(
    vectors: DataFrame, count: int, mean: np.ndarray
) -> list[np.ndarray]:
    """Return one upper triangular factor per pass, in order of application, or no factors if all vectors are equal."""
    factors, dimensions = [], len(mean)
    while (gram := _gram_matrix(vectors, mean, factors)).any():
        eigenvalues, eigenvectors = np.linalg.eigh(gram)
        if len(factors) == _MAX_SHIFTED_PASSES or (
            factors and eigenvalues[0] > eigenvalues[-1] / 2
        ):
            # Equivalent to the unshifted Cholesky factor, but also works when the Gram matrix is singular.
            return [
                *factors,
                np.linalg.qr(
                    np.sqrt(np.maximum(eigenvalues, 0))[:, None] * eigenvectors.T,
                    mode="r",
                ),
            ]
        # The shift from the paper, using sqrt(count) because rounding errors of random sign accumulate at that rate.
        shift = (
            11
            * dimensions
            * (np.sqrt(count) + dimensions + 1)
            * _EPSILON
            / 2
            * eigenvalues[-1]
        )
        factors.append(
            np.linalg.cholesky(
                gram + max(shift, -2 * eigenvalues[0]) * np.eye(dimensions), upper=True
            )
        )
    return []


def _solve_triangular(rows: np.ndarray, factor: np.ndarray) -> np.ndarray:
    """Solve X R = rows for X. The reversed transpose is upper triangular, so this back-substitutes without pivoting."""
    return np.linalg.solve(factor.T[::-1, ::-1], rows.T[::-1])[::-1].T


def _gram_matrix(
    vectors: DataFrame, mean: np.ndarray, factors: Sequence[np.ndarray]
) -> np.ndarray:
    """Compute the Gram matrix of the centred vectors after solving them against each factor in order."""

    def compute_batch_gram(rows: np.ndarray) -> np.ndarray:
        solved = np.ascontiguousarray(reduce(_solve_triangular, factors, rows - mean))
        return (solved.T @ solved)[np.triu_indices(len(mean))]

    upper = np.zeros((len(mean), len(mean)))
    upper[np.triu_indices(len(mean))] = _sum_over_batches(
        vectors, len(mean), compute_batch_gram
    )
    return upper + np.triu(upper, 1).T


def _count_and_mean(vectors: DataFrame) -> tuple[int, np.ndarray]:
    length_counts = (
        vectors.groupBy(F.array_size("vector").alias("length"))
        .count()
        .filter("length > 0")
    )
    dimensions = length_counts.agg(
        F.max(F.struct("count", "length"))["length"]
    ).first()[0]
    if not dimensions:
        return 0, np.zeros(0)

    def count_and_sum_batch(rows: np.ndarray) -> np.ndarray:
        # NumPy uses pairwise summation along a contiguous axis, which limits rounding error in large batches.
        return np.append(len(rows), np.ascontiguousarray(rows.T).sum(axis=1))

    count, *sums = _sum_over_batches(vectors, dimensions, count_and_sum_batch)
    return int(count), np.array(sums) / max(count, 1)


def _sum_over_batches(
    vectors: DataFrame, dimensions: int, batch_func: Callable[[np.ndarray], np.ndarray]
) -> np.ndarray:
    """Sum ``batch_func`` over all batches. Partial sums are aggregated by cell, so no one process collects them all."""

    def sum_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = batch_func(np.zeros((0, dimensions)))
        for batch in batches:
            total += batch_func(vectors_to_matrix(batch["vector"], dimensions)[0])
        yield pa.record_batch({"cell": np.arange(len(total)), "value": total})

    totals = (
        vectors.mapInArrow(sum_partition, "cell long, value double")
        .groupBy("cell")
        .agg(F.sum("value").alias("value"))
    )
    return totals.toArrow().sort_by("cell")["value"].to_numpy()
