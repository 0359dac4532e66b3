"""Per-lot models: a corrected price, a prediction interval (band) and the probability of a large error.

Each model has a fit function and a predict function that takes rows from ``features.with_features``. With an empty
training set, the models leave the estimate unchanged and predict a probability of 0.5.
"""

from __future__ import annotations

import math
from collections.abc import Callable
from datetime import date

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from lotgauge.functions.errors import as_double
from lotgauge.functions.periods import DEFAULT_CUTOFF
from lotgauge.operators.quantiles import exact_percentiles
from lotgauge.plans.learning.features import SALE_COLUMNS, build_examples
from lotgauge.plans.learning.linear import (
    LinearPredictor,
    Model,
    ModelStore,
    TrainingSet,
)
from lotgauge.plans.warehouse.scans import scan_facts
from lotgauge.sources.scratch import TRIAL_RUN, materialize, resolve_output_dir

BAND_QUANTILES = {"band_low": 0.1, "band_high": 0.9}

# Lower bound on the predicted error, in log price, used to scale an interval.
_MIN_SPREAD = 0.02

# Number of trailing months of training data held out to calibrate the interval bounds.
CALIBRATION_MONTHS = 3


def fit_price(train: TrainingSet) -> Model:
    """Fit the log ratio of sale price to estimate."""
    return {
        "correction": (
            train.least_squares(_target_correction())
            if train.size
            else LinearPredictor()
        )
    }


def predict_price(features: DataFrame, model: Model) -> DataFrame:
    """Add the corrected price as ``predicted``."""
    return features.withColumn(
        "predicted", as_double("estimate") * F.exp(model["correction"].column())
    )


def fit_band(train: TrainingSet) -> Model:
    """Fit the corrected price, its expected absolute residual (spread) and the quantiles of the scaled residuals.

    The interval is applied to future sales, so residuals come from a model fitted on the earlier training data and
    evaluated on the calibration months. If the history is too short, in-sample residuals are used. Prices drift from
    month to month, so each bound is the most extreme of the monthly quantiles.
    """
    if not train.size:
        return dict.fromkeys(
            ["correction", "spread", *BAND_QUANTILES], LinearPredictor()
        )
    model = _fit_price_and_spread(train)
    months_ago = F.floor(
        F.months_between(F.lit(train.rows.agg(F.max("inv_dt")).first()[0]), "inv_dt")
    )
    earlier_train = TrainingSet.of(train.rows.filter(months_ago >= CALIBRATION_MONTHS))
    calibration_model = (
        _fit_price_and_spread(earlier_train) if earlier_train.size else model
    )
    scaled_residuals = train.rows.filter(months_ago < CALIBRATION_MONTHS).select(
        months_ago.alias("month"),
        (_residual(calibration_model) / _predicted_spread(calibration_model)).alias(
            "error"
        ),
    )
    bounds = exact_percentiles(
        scaled_residuals, ["month"], "error", BAND_QUANTILES
    ).agg(F.min("band_low"), F.max("band_high"))
    return {**model, **dict(zip(BAND_QUANTILES, map(LinearPredictor, bounds.first())))}


def _fit_price_and_spread(train: TrainingSet) -> Model:
    model = fit_price(train)
    return {
        **model,
        "spread": train.least_squares(F.least(F.abs(_residual(model)), F.lit(1.0))),
    }


def _residual(model: Model) -> Column:
    return _target_correction() - model["correction"].column()


def predict_band(features: DataFrame, model: Model) -> DataFrame:
    """Add the prediction interval bounds ``band_low`` and ``band_high``."""
    bounds = {
        bound: F.col("predicted") * F.exp(model[bound].column() * F.col("spread"))
        for bound in BAND_QUANTILES
    }
    return (
        predict_price(features, model)
        .withColumn("spread", _predicted_spread(model))
        .withColumns(bounds)
    )


def missed() -> Column:
    """Return whether the estimate is off by more than 25% of the price, using an exact comparison."""
    return F.expr("estimate NOT BETWEEN price * 0.75 AND price * 1.25")


def fit_risk(train: TrainingSet) -> Model:
    """Fit the log odds of a large error, falling back to a constant unless the training set contains both classes.

    The magnitude of the price correction is the strongest predictor, so the price model is fitted first.
    """
    miss_count = train.rows.filter(missed()).count()
    if miss_count in (0, train.size):
        return {
            "correction": LinearPredictor(),
            "log_odds": LinearPredictor(
                math.log((miss_count + 1) / (train.size - miss_count + 1))
            ),
        }
    model = fit_price(train)
    return {
        **model,
        "log_odds": train.with_numbers(_expected_error_feature(model)).log_odds(
            missed()
        ),
    }


def predict_risk(features: DataFrame, model: Model) -> DataFrame:
    """Add the probability of a large error as ``risk``."""
    return features.withColumns(_expected_error_feature(model)).withColumn(
        "risk", 1 / (1 + F.exp(-model["log_odds"].column()))
    )


def _expected_error_feature(model: Model) -> dict[str, Column]:
    return {"expected_miss": F.least(F.abs(model["correction"].column()), F.lit(1.0))}


def _target_correction() -> Column:
    return _clip(F.expr("ln(price) - ln(estimate)"), 3)


def _predicted_spread(model: Model) -> Column:
    return F.greatest(model["spread"].column(), F.lit(_MIN_SPREAD))


def _clip(value: Column, limit: float) -> Column:
    return F.least(F.greatest(value, F.lit(-limit)), F.lit(limit))


def fit_with_holdout(
    examples: DataFrame,
    fit: Callable[[TrainingSet], Model],
    name: str,
    cutoff: date,
    output_dir: str,
) -> tuple[DataFrame, Model]:
    """Fit and save a model on the ``build_examples`` rows before the cutoff. Return the test set and reloaded model."""
    model_store = ModelStore(
        examples.sparkSession, resolve_output_dir(examples.sparkSession, output_dir)
    )
    examples = materialize(examples)
    is_train = F.col("inv_dt") < cutoff
    model_store.save(name, fit(TrainingSet.of(examples.filter(is_train))))
    return examples.filter(~is_train), model_store.load(name)


def learned_sale_price(
    spark: SparkSession,
    data_dir: str,
    cutoff: date = DEFAULT_CUTOFF,
    output_dir: str = TRIAL_RUN,
) -> DataFrame:
    """Fit a corrected price from the AI estimate, the quote and the lot attributes, and predict it for the test set."""
    test_df, model = fit_with_holdout(
        build_examples(*scan_facts(spark, data_dir)),
        fit_price,
        "sale_price",
        cutoff,
        output_dir,
    )
    return predict_price(test_df, model).select(*SALE_COLUMNS, "predicted")


def learned_price_band(
    spark: SparkSession,
    data_dir: str,
    cutoff: date = DEFAULT_CUTOFF,
    output_dir: str = TRIAL_RUN,
) -> DataFrame:
    """Fit an 80% prediction interval to replace the AI low and high estimates, and predict it for the test set."""
    test_df, model = fit_with_holdout(
        build_examples(*scan_facts(spark, data_dir)),
        fit_band,
        "price_band",
        cutoff,
        output_dir,
    )
    return predict_band(test_df, model).select(*SALE_COLUMNS, *BAND_QUANTILES)


def learned_large_miss_risk(
    spark: SparkSession,
    data_dir: str,
    cutoff: date = DEFAULT_CUTOFF,
    output_dir: str = TRIAL_RUN,
) -> DataFrame:
    """Predict which estimates will be off by more than 25%, so that they can be sent to an appraiser."""
    test_df, model = fit_with_holdout(
        build_examples(*scan_facts(spark, data_dir)),
        fit_risk,
        "large_miss_risk",
        cutoff,
        output_dir,
    )
    return predict_risk(test_df, model).select(
        *SALE_COLUMNS, missed().alias("missed"), "risk"
    )
