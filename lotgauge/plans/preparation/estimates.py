"""AI estimates per scoring, and the two per-lot aggregations that the reports use: mean and latest."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from lotgauge.operators.scores import (
    AI_VALUES,
    SCORING_COLUMNS,
    latest_scorings,
    lot_scores,
)
from lotgauge.plans.warehouse.scans import scan_scorings


def score_estimates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return every scoring with typed point, low and high estimates. Malformed responses yield nulls, not errors."""
    return scan_scorings(spark, data_dir).selectExpr(*SCORING_COLUMNS)


def score_mean_per_lot(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each lot's mean estimates across its scorings, as evaluated by the summary report."""
    lot_estimates = scan_scorings(spark, data_dir, lot_scores)
    return lot_estimates.selectExpr(
        "lot_nbr AS lot", "scorings", "estimates", *AI_VALUES
    )


def score_latest_per_lot(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each lot's latest scoring with a non-null estimate, as evaluated by the detail reports."""
    return scan_scorings(spark, data_dir, latest_scorings).selectExpr(*SCORING_COLUMNS)
