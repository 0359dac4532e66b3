"""Outlier-robust measures of the AI estimate's bias.

Both fits materialize one narrow row per sale and scan the result repeatedly. Each iteration is a map-side aggregation
over all segments at once, so only a few aggregates leave the executors.
"""

from __future__ import annotations

import math

import numpy as np
from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql import functions as F

from lotgauge.functions.errors import row_count
from lotgauge.functions.gates import SEGMENTS
from lotgauge.operators.iteration import ConvergenceError, segment_parameters
from lotgauge.operators.reshape import create_local_df
from lotgauge.plans.warehouse.scans import scan_scored_sales
from lotgauge.sources.scratch import materialize

CLIP_SIGMAS = 3
MAX_CLIP_ITERATIONS = 20

# The loss is quadratic for log-price residuals up to this threshold and linear beyond it.
HUBER_DELTA = 0.2
MAX_HUBER_ITERATIONS = 200

# Damping factors tried in each iteration, from 1 (reweighted least squares) towards 0 (Newton).
_DAMPING_FACTORS = (1, 0.1, 0.01, 0.0001)


def compute_sigma_clipped_stats(
    sales: DataFrame, max_iterations: int = MAX_CLIP_ITERATIONS
) -> DataFrame:
    """Compute the sigma-clipped mean and standard deviation of x = ln(estimate / price) per segment.

    Each iteration permanently drops values more than three standard deviations from the mean of the remaining values.
    The remaining values always form an interval of x, so only its bounds are carried between iterations.
    """
    valid_sales = sales.filter("estimate > 0")
    points = materialize(
        valid_sales.selectExpr("segment", "ln(double(estimate) / double(price)) AS x")
    )
    intervals = dict.fromkeys(SEGMENTS, (-math.inf, math.inf))
    results = []
    for iteration in range(max_iterations + 1):
        if not intervals:
            break
        moments = _compute_clipped_moments(points, intervals)
        intervals = {}
        for stats in moments:
            # The tolerance retains values at exactly three standard deviations despite floating-point rounding.
            threshold = CLIP_SIGMAS * stats.sd * (1 + 1e-12)
            bounds = max(stats.least, stats.mean - threshold), min(
                stats.greatest, stats.mean + threshold
            )
            if (
                iteration == max_iterations
                or stats.least == stats.greatest
                or bounds == (stats.least, stats.greatest)
            ):
                results.append(
                    (
                        stats.segment,
                        stats.row_count,
                        stats.kept_rows,
                        iteration,
                        stats.mean,
                        stats.sd,
                    )
                )
            else:
                intervals[stats.segment] = bounds
    schema = "segment string, row_count bigint, kept_rows bigint, rounds int, mean_x double, sd_x double"
    return create_local_df(sales.sparkSession, results, schema)


def _compute_clipped_moments(
    points: DataFrame, intervals: dict[str, tuple[float, float]]
) -> list[Row]:
    with_bounds = points.withColumn("ends", segment_parameters(intervals)).dropna(
        subset="ends"
    )
    clipped = with_bounds.selectExpr(
        "segment", "CASE WHEN x BETWEEN ends[0] AND ends[1] THEN x END AS x"
    )
    agg_fns = {
        "kept_rows": F.count,
        "mean": F.avg,
        "sd": F.stddev_pop,
        "least": F.min,
        "greatest": F.max,
    }
    return (
        clipped.groupBy("segment")
        .agg(row_count(), *(fn("x").alias(name) for name, fn in agg_fns.items()))
        .collect()
    )


def fit_huber_regression(sales: DataFrame) -> DataFrame:
    """Fit a Huber regression of ln(price) on ln(estimate) for each segment with at least two distinct estimates.

    Each iteration evaluates a few candidate fits and selects the best. Candidates range from the reweighted
    least-squares step, which never increases the loss, to a near-Newton step, which converges rapidly near the optimum.
    """
    points = materialize(
        sales.filter("estimate > 0").selectExpr(
            "segment", "ln(estimate) AS x", "ln(price) AS y"
        )
    )
    results = []
    x_stats = points.groupBy("segment").agg(
        F.avg("x").alias("mean"),
        F.stddev_pop("x").alias("sd"),
        F.expr("min(x) < max(x) AS varies"),
    )
    scales = {
        row.segment: (row.mean, row.sd) for row in x_stats.filter("varies").collect()
    }
    # Coefficients are the intercept and slope on standardized x. The initial fit is price = estimate.
    candidates = {segment: [np.array(scale)] for segment, scale in scales.items()}
    losses = dict.fromkeys(scales, math.inf)
    for _ in range(MAX_HUBER_ITERATIONS):
        if not candidates:
            break
        metrics, evaluated, candidates = (
            _evaluate_candidates(points, scales, candidates),
            candidates,
            {},
        )
        for segment, coefs in evaluated.items():
            best = min(
                (row for row in metrics if row.segment == segment),
                key=lambda row: (row.loss, row.line),
            )
            if best.loss < losses[segment] and (steps := _propose_steps(best)):
                candidates[segment], losses[segment] = [
                    coefs[best.line] + step for step in steps
                ], best.loss
            else:
                (mean, sd), (z_intercept, z_slope) = scales[segment], coefs[best.line]
                results.append(
                    (
                        segment,
                        best.row_count,
                        z_intercept - z_slope / sd * mean,
                        z_slope / sd,
                        best.loss,
                    )
                )
    if candidates:
        raise ConvergenceError(
            f"No calibration line for {sorted(candidates)} after {MAX_HUBER_ITERATIONS} passes"
        )
    schema = (
        "segment string, row_count bigint, intercept double, slope double, loss double"
    )
    return create_local_df(sales.sparkSession, results, schema)


def _evaluate_candidates(
    points: DataFrame,
    scales: dict[str, tuple[float, float]],
    candidates: dict[str, list[np.ndarray]],
) -> list[Row]:
    """Compute the mean loss, negative gradient, weighted Gram matrix and Hessian per segment and candidate fit."""
    params = {
        segment: [*scales[segment], *np.ravel(coefs)]
        for segment, coefs in candidates.items()
    }
    delta = f"{HUBER_DELTA}D"
    residuals = (
        points.withColumn("p", segment_parameters(params))
        .selectExpr(
            "*",
            "(x - p[0]) / p[1] AS z",
            "explode(sequence(0, array_size(p) DIV 2 - 2)) AS line",
        )
        .selectExpr(
            "segment", "line", "z", "y - p[2 * line + 2] - p[2 * line + 3] * z AS r"
        )
        .selectExpr(
            "*",
            f"{delta} / greatest(abs(r), {delta}) AS w",
            f"double(abs(r) <= {delta}) AS near",
        )
    )
    agg_exprs = (
        f"avg(if(near = 1, r * r / 2, {delta} * (abs(r) - {delta} / 2))) AS loss",
        "array(avg(w * r), avg(w * r * z)) AS pull",
        "array(array(avg(w), avg(w * z)), array(avg(w * z), avg(w * z * z))) AS reweighted",
        "array(array(avg(near), avg(near * z)), array(avg(near * z), avg(near * z * z))) AS curvature",
    )
    return (
        residuals.groupBy("segment", "line")
        .agg(row_count(), *map(F.expr, agg_exprs))
        .collect()
    )


def _propose_steps(fit: Row) -> list[np.ndarray]:
    """Return candidate update steps, or an empty list if the loss has converged to about twelve digits."""
    matrices = (
        damping * np.array(fit.reweighted) + (1 - damping) * np.array(fit.curvature)
        for damping in _DAMPING_FACTORS
    )
    steps = [np.linalg.solve(matrix, fit.pull) for matrix in matrices]
    return (
        steps
        if max(step @ fit.pull for step in steps) > 1e-12 * fit.loss + 1e-18
        else []
    )


def clipped_error_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the AI estimate's bias and spread after sigma clipping, as an alternative to fixed gates."""
    return compute_sigma_clipped_stats(scan_scored_sales(spark, data_dir))


def robust_calibration_line(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit an outlier-robust log-log regression of sale price on AI estimate per segment."""
    return fit_huber_regression(scan_scored_sales(spark, data_dir))
