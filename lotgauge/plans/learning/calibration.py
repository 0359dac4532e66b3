"""Per-segment calibration of the AI estimate: a weighted blend with the quote, and isotonic regression."""

from __future__ import annotations

from datetime import date

from pyspark.ml.regression import IsotonicRegression
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lotgauge.functions.errors import as_double, error, row_count
from lotgauge.functions.gates import SEGMENTS
from lotgauge.functions.numbers import AMOUNT_TYPE
from lotgauge.functions.periods import DEFAULT_CUTOFF
from lotgauge.plans.warehouse.scans import scan_scored_sales
from lotgauge.sources.scratch import materialize


def blend(sales: DataFrame, cutoff: date) -> DataFrame:
    """Fit the weight w in estimate^w * quote^(1-w) to each segment's training prices and report the test MAE.

    In log space this is least squares with no intercept, so w has a closed form. It is clipped to [0, 1].
    """
    valid_sales = sales.filter("quote IS NOT NULL AND estimate > 0")
    amount_columns = [
        as_double(name).alias(name) for name in ("price", "quote", "estimate")
    ]
    examples = materialize(
        valid_sales.select(
            "segment", (F.col("inv_dt") < cutoff).alias("trains"), *amount_columns
        )
    )

    ols_weight_sql = "try_divide(sum(ln(estimate / quote) * ln(price / quote)), sum(pow(ln(estimate / quote), 2)))"
    weight = F.expr(
        f"least(greatest(coalesce({ols_weight_sql}, 0.5D), 0D), 1D) AS ai_weight"
    )
    # One row per segment, so small enough to broadcast.
    weights = (
        examples.filter("trains")
        .groupBy("segment")
        .agg(F.count("*").alias("train_rows"), weight)
    )
    test_metrics = (
        examples.filter("NOT trains")
        .join(F.broadcast(weights), "segment")
        .withColumn(
            "blend", F.expr("pow(estimate, ai_weight) * pow(quote, 1 - ai_weight)")
        )
        .groupBy("segment")
        .agg(
            F.count("*").alias("test_rows"),
            F.avg(F.abs(error("quote"))).alias("quote_mae"),
            F.avg(F.abs(error("estimate"))).alias("ai_mae"),
            F.avg(F.abs(error("blend"))).alias("blend_mae"),
        )
    )
    results = weights.join(test_metrics, "segment", "left").fillna({"test_rows": 0})
    return results.select(
        "segment",
        "train_rows",
        "test_rows",
        "ai_weight",
        "quote_mae",
        "ai_mae",
        "blend_mae",
    )


def fit_isotonic_curve(sales: DataFrame) -> DataFrame:
    """Group estimates into bins of width 100 and fit an isotonic regression to each segment's mean prices.

    Fitting the bin means weighted by row count gives the same curve as fitting the binned sales individually.
    The number of bins scales with the range of the estimates, not with the number of sales.
    """
    estimate_bin = F.floor("estimate", F.lit(-2)).cast(AMOUNT_TYPE)
    bins = materialize(
        sales.filter("estimate > 0")
        .groupBy("segment", estimate_bin.alias("step"))
        .agg(row_count(), F.avg(as_double("price")).alias("mean_price"))
    ).withColumn("x", as_double("step"))
    regression = IsotonicRegression(
        featuresCol="x",
        labelCol="mean_price",
        weightCol="row_count",
        predictionCol="calibrated",
    )
    curves = bins.filter(F.lit(False)).withColumn(
        "calibrated", F.lit(None).cast("double")
    )
    for segment in SEGMENTS:
        segment_bins = bins.filter(F.col("segment") == segment)
        if not segment_bins.isEmpty():
            curves = curves.unionByName(
                regression.fit(segment_bins).transform(segment_bins)
            )
    return curves.drop("x")


def learned_estimator_blend(
    spark: SparkSession, data_dir: str, cutoff: date = DEFAULT_CUTOFF
) -> DataFrame:
    """Fit a per-segment blend of the AI estimate and the quote, and evaluate it on the test set."""
    return blend(scan_scored_sales(spark, data_dir), cutoff)


def learned_monotone_calibration(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit a non-decreasing mapping from AI estimate to expected sale price for each segment."""
    return fit_isotonic_curve(scan_scored_sales(spark, data_dir))
