"""Decompose the AI estimate's bias into a product of seller, make and loss-type factors, each adjusted for the others.

Ridge regression fits ln(estimate / price) as an intercept plus one effect per feature. The sales are aggregated
once into a DataFrame holding the sparse matrix of the normal equations, which all later steps read.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from lotgauge.functions.errors import row_count
from lotgauge.operators.iteration import ConvergenceError
from lotgauge.operators.joins import skew_aware_join
from lotgauge.plans.warehouse.scans import scan_scored_sales
from lotgauge.sources.scratch import materialize

FEATURES = ("seller_parent_company", "lot_make_cd", "loss_type_cd")
INTERCEPT_TERM = "common"
RIDGE_PENALTY = 10

# Convergence tolerance for the residual of the normal equations, relative to the initial residual.
TOLERANCE = 1e-12
MAX_ITERATIONS = 500


def fit_ridge_factors(sales: DataFrame) -> DataFrame:
    """Fit a ``factor`` for the intercept and for each feature level in the output of ``get_scored_sales``."""
    equations = materialize(_build_normal_equations(sales))
    penalty = (
        F.when(F.col("term") == INTERCEPT_TERM, 0)
        .otherwise(RIDGE_PENALTY)
        .alias("penalty")
    )
    terms = equations.filter("term = other").select(
        "term", F.col("shared").alias("row_count"), "bias", penalty
    )
    return _solve_conjugate_gradient(equations.drop("bias"), terms).selectExpr(
        "substring_index(term, '=', 1) AS feature",
        "get(split(term, '=', 2), 1) AS level",
        "row_count",
        "exp(effect) AS factor",
    )


def _term_key(feature: str) -> Column:
    """Build a non-null term key: 'feature=level', or just 'feature' when the level is null."""
    return F.concat_ws("=", F.lit(feature), feature)


def _build_normal_equations(sales: DataFrame) -> DataFrame:
    """Compute the co-occurrence count (``shared``) and summed log ratio (``bias``) per ``term``, ``other`` pair."""
    combination_totals = (
        sales.filter("estimate > 0")
        .groupBy(
            F.array(F.lit(INTERCEPT_TERM), *map(_term_key, FEATURES)).alias("terms")
        )
        .agg(row_count(), F.expr("sum(ln(double(estimate) / double(price))) AS bias"))
    )
    # Each feature combination has four terms, so it explodes into sixteen matrix entries.
    entries = combination_totals.withColumn("term", F.explode("terms")).withColumn(
        "other", F.explode("terms")
    )
    return entries.groupBy("term", "other").agg(
        F.sum("row_count").alias("shared"), F.sum("bias").alias("bias")
    )


def _solve_conjugate_gradient(matrix: DataFrame, terms: DataFrame) -> DataFrame:
    """Solve the system by preconditioned conjugate gradient, storing each vector as a column with one row per term.

    In the Chronopoulos-Gear variant, both inner products of an iteration come from the same DataFrame, so an
    ``Observation`` can collect them during the iteration's single write.
    """
    scaled_residual = F.expr("residual / (row_count + penalty)")
    inner_products = F.expr("sum(residual * scaled) AS size"), F.expr(
        "sum(product * scaled) AS curvature"
    )
    state = terms.withColumnRenamed("bias", "residual").selectExpr(
        "*", "0D effect", "0D direction", "0D image"
    )
    if state.isEmpty():
        return state
    squared_norms, alpha = [math.inf], 1.0
    for _ in range(MAX_ITERATIONS):
        observation = Observation()
        state = materialize(
            _with_matrix_vector_product(
                matrix, state.withColumn("scaled", scaled_residual)
            ).observe(observation, *inner_products)
        )
        squared_norm = observation.get["size"]
        curvature = observation.get["curvature"]
        squared_norms.append(squared_norm)
        if not squared_norm or squared_norm <= TOLERANCE**2 * squared_norms[1]:
            return state
        beta = squared_norm / squared_norms[-2]
        alpha = squared_norm / (curvature - beta * squared_norm / alpha)
        direction = F.col("scaled") + beta * F.col("direction")
        direction_matvec = F.col("product") + beta * F.col("image")
        updates = {
            "effect": F.col("effect") + alpha * direction,
            "residual": F.col("residual") - alpha * direction_matvec,
        }
        state = state.withColumns(
            {"direction": direction, "image": direction_matvec, **updates}
        )
    raise ConvergenceError(
        f"The bias factors still move after {MAX_ITERATIONS} iterations"
    )


def _with_matrix_vector_product(matrix: DataFrame, state: DataFrame) -> DataFrame:
    """Set ``product`` to the penalised matrix times ``scaled``, preserving other columns via the diagonal entries."""
    entries = skew_aware_join(matrix, state.withColumnRenamed("term", "other"), "other")
    passthrough_columns = (
        F.expr(f"max(if(term = other, {name}, NULL)) AS {name}")
        for name in state.drop("term", "product").columns
    )
    return entries.groupBy("term").agg(
        *passthrough_columns,
        F.expr("sum((shared + if(term = other, penalty, 0)) * scaled) AS product"),
    )


def bias_factors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Attribute the AI estimate's bias to each seller, make and loss type, which no single report can isolate."""
    return fit_ridge_factors(scan_scored_sales(spark, data_dir, any_unit=True))
