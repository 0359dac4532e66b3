"""Linear models over sale features: fitted with Spark ML, stored as plain weights and applied as column expressions.

Inference is plain arithmetic evaluated during the scan.
"""

from __future__ import annotations

import json
from collections.abc import Mapping, Sequence
from typing import NamedTuple

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import HashingTF, VectorAssembler
from pyspark.ml.regression import LinearRegression
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from lotgauge.plans.learning.features import CATEGORICAL_FEATURES, NUMERIC_FEATURES
from lotgauge.sources.store import TextStore

# Feature hashing maps every categorical value, however rare, to one of this many weights.
NUM_HASH_BUCKETS = 1024

# L2 penalty, which shrinks frequent categorical values less. It makes the solution unique when features are collinear.
RIDGE_PENALTY = 10

# Round weights to this many decimals to remove floating-point noise from the summation order across tasks.
WEIGHT_DECIMALS = 5

_CATEGORY_HASH_EXPRS = [
    f"xxhash64('{category}', {category})" for category in CATEGORICAL_FEATURES
]


class LinearPredictor(NamedTuple):
    """The sum of an intercept, weighted numeric features (``slopes``) and hashed categorical weights (``effects``)."""

    intercept: float = 0.0
    slopes: Sequence[tuple[str, float]] = ()
    effects: Sequence[float] = ()

    def column(self) -> Column:
        terms = [
            f"{self.intercept!r}D",
            *(f"{name} * {weight!r}D" for name, weight in self.slopes),
        ]
        if self.effects:
            effects_sql = f"cast(split('{' '.join(map(repr, self.effects))}', ' ') AS array<double>)"
            # Spark SQL's hash() matches the hash that HashingTF applies to integers.
            terms += [
                f"{effects_sql}[pmod(hash({hash_expr}), {len(self.effects)})]"
                for hash_expr in _CATEGORY_HASH_EXPRS
            ]
        return F.expr(" + ".join(terms))


Model = Mapping[str, LinearPredictor]


class TrainingSet(NamedTuple):
    """Training examples that can be reused across fits. ``rows`` should be cheap to rescan."""

    rows: DataFrame
    size: int
    numbers: Sequence[str]

    @classmethod
    def of(cls, examples: DataFrame) -> TrainingSet:
        return cls(examples, examples.count(), NUMERIC_FEATURES)

    def with_numbers(self, columns: dict[str, Column]) -> TrainingSet:
        """Return a copy with additional numeric features."""
        return self._replace(
            rows=self.rows.withColumns(columns), numbers=[*self.numbers, *columns]
        )

    def least_squares(self, target: Column) -> LinearPredictor:
        """Fit a ridge regression with the normal equation solver, which needs a single pass over the data."""
        return self._fit(LinearRegression(solver="normal"), target)

    def log_odds(self, label: Column) -> LinearPredictor:
        """Fit a logistic regression. The boolean label must contain both classes."""
        return self._fit(LogisticRegression(maxIter=30), label.cast("double"))

    def _fit(
        self, regression: LinearRegression | LogisticRegression, label: Column
    ) -> LinearPredictor:
        category_hashes = F.array(*map(F.expr, _CATEGORY_HASH_EXPRS)).alias("levels")
        examples = self.rows.select(
            label.alias("label"), *self.numbers, category_hashes
        )
        hashed = HashingTF(
            inputCol="levels", outputCol="slots", numFeatures=NUM_HASH_BUCKETS
        ).transform(examples)
        assembled = VectorAssembler(
            inputCols=[*self.numbers, "slots"], outputCol="features"
        ).transform(hashed)
        # Without standardisation, rare and common categorical values get the same penalty, so rare ones shrink more.
        fitted = (
            regression.setRegParam(RIDGE_PENALTY / self.size)
            .setStandardization(False)
            .fit(assembled)
        )

        weights = fitted.coefficients.toArray().round(WEIGHT_DECIMALS).tolist()
        slopes = list(zip(self.numbers, weights))
        return LinearPredictor(
            round(fitted.intercept, WEIGHT_DECIMALS), slopes, weights[len(slopes) :]
        )


class ModelStore:
    """JSON store for fitted models in ``<output_dir>/models``. Saving atomically replaces a model of the same name."""

    def __init__(self, spark: SparkSession, output_dir: str):
        self._texts = TextStore(spark, output_dir, "models", "model.json")

    def save(self, name: str, model: Model) -> None:
        self._texts.put(
            json.dumps(
                {output: predictor._asdict() for output, predictor in model.items()}
            ),
            name,
        )

    def load(self, name: str) -> Model:
        return {
            output: LinearPredictor(**fields)
            for output, fields in json.loads(self._texts.read(name)).items()
        }
