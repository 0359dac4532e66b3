"""Error distributions, calibration and coverage of the model's prediction interval (band)."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lotgauge.functions.errors import as_double, relative_error
from lotgauge.operators.joins import skew_aware_join
from lotgauge.operators.quantiles import exact_percentiles, rank_distinct_values
from lotgauge.operators.sales import get_priced_sales
from lotgauge.operators.scores import latest_scorings, parse_scorings
from lotgauge.plans.warehouse.scans import (
    scan_estimator_values,
    scan_facts,
    scan_scored_sales,
)

PERCENTILES = {"p05": 0.05, "p25": 0.25, "p50": 0.5, "p75": 0.75, "p95": 0.95}

# Conditions that classify a price relative to its band. They are evaluated in order and the first match is used.
_BAND_POSITION_CONDITIONS = {
    "no_band": "low IS NULL OR high IS NULL",
    "inverted": "low > high",
    "below": "price < low",
    "above": "price > high",
    "inside": "true",
}


def compute_band_coverage(lot_fact: DataFrame, score_fact: DataFrame) -> DataFrame:
    """Compute price coverage of the latest scoring's band, per segment and model version. Bounds are inclusive."""
    band_position = F.expr(
        f"CASE {' '.join(f'WHEN {condition} THEN {name!r}' for name, condition in _BAND_POSITION_CONDITIONS.items())} END"
    )
    relative_width = F.when(
        F.expr("low <= high"),
        (as_double("high") - as_double("low")) / as_double("price"),
    )
    sales = skew_aware_join(
        get_priced_sales(lot_fact),
        latest_scorings(parse_scorings(score_fact)),
        "lot_nbr",
    )
    return (
        sales.withColumns({"place": band_position, "width": relative_width})
        .groupBy("segment", "lids_version")
        .agg(
            *(
                F.expr(f"count_if(place = '{name}') AS {name}")
                for name in _BAND_POSITION_CONDITIONS
            ),
            F.expr("try_divide(count_if(place = 'inside'), count(width)) AS hit_rate"),
            F.avg("width").alias("mean_width"),
        )
    )


def compute_calibration_deciles(scored_sales: DataFrame) -> DataFrame:
    """Compare the mean estimate with the mean price in each segment's exact estimate deciles.

    Expects the output of ``get_scored_sales``. Equal estimates share a decile.
    """
    ranked_estimates = rank_distinct_values(
        scored_sales,
        ["segment"],
        "estimate",
        F.sum(as_double("price")).alias("price_sum"),
    )
    deciles = ranked_estimates.groupBy(
        "segment", F.expr("int(1 + 10 * smaller DIV total) AS decile")
    ).agg(
        F.sum("copies").alias("row_count"),
        F.min("estimate").alias("min_estimate"),
        F.max("estimate").alias("max_estimate"),
        F.expr("sum(double(estimate) * copies) / sum(copies) AS mean_estimate"),
        F.expr("sum(price_sum) / sum(copies) AS mean_price"),
    )
    return deciles.withColumn("mean_err_pct", F.expr("mean_estimate / mean_price - 1"))


def compute_error_percentiles(estimator_values: DataFrame) -> DataFrame:
    """Compute exact percentiles of the signed relative error per segment and estimator.

    Expects the output of ``get_estimator_values``.
    """
    errors = estimator_values.withColumn("error", relative_error("value"))
    return exact_percentiles(errors, ["segment", "estimator"], "error", PERCENTILES)


def band_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report how often the price falls inside the model's low-to-high band, per segment and model version."""
    return compute_band_coverage(*scan_facts(spark, data_dir))


def calibration_deciles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each segment's calibration curve, showing whether bias affects low-value, high-value or all lots."""
    return compute_calibration_deciles(scan_scored_sales(spark, data_dir))


def error_percentiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report exact percentiles of each estimator's signed relative error per segment."""
    return compute_error_percentiles(scan_estimator_values(spark, data_dir))
