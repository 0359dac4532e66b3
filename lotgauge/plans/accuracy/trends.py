"""Accuracy trends over time."""

from __future__ import annotations

from datetime import date

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from lotgauge.functions.errors import (
    ALERT_THRESHOLD,
    as_double,
    error,
    mae,
    mape,
    mean_err_pct,
    row_count,
)
from lotgauge.functions.numbers import round_ratio
from lotgauge.functions.periods import DEFAULT_RUN_DATE, past_month, week_start
from lotgauge.plans.warehouse.scans import scan_estimator_values, scan_scored_sales

ROLLING_DAYS = 28


def compute_weekly_trend(estimator_values: DataFrame) -> DataFrame:
    """Compute weekly error metrics and the week-over-week MAE change per segment and estimator.

    Expects the output of ``get_estimator_values``.
    """
    weekly_metrics = estimator_values.groupBy(
        "segment", "estimator", week_start("inv_dt").alias("week_start")
    ).agg(row_count(), mean_err_pct("value"), mae("value"), mape("value"))
    previous_week = (
        Window.partitionBy("segment", "estimator")
        .orderBy(F.unix_date("week_start"))
        .rangeBetween(-7, -7)
    )
    return weekly_metrics.withColumn(
        "mae_change", F.col("mae") - F.first("mae").over(previous_week)
    )


def compute_rolling_accuracy(
    scored_sales: DataFrame, window_days: int = ROLLING_DAYS
) -> DataFrame:
    """Compute exact distinct lot counts and error metrics over a trailing window, per segment and sale date.

    Expects the output of ``get_scored_sales``. Each window counts a lot only at its latest sale, so a sale date
    contributes to the distinct count until the lot's next sale or for ``window_days``, whichever ends first.
    Sales are pre-aggregated by date and that duration, so only the aggregates are exploded across windows.
    """
    sum_columns = ("row_count", "estimate", "price", "miss")
    daily_lot_totals = scored_sales.groupBy("segment", "lot_nbr", "inv_dt").agg(
        row_count(),
        F.sum(as_double("estimate")).alias("estimate"),
        F.sum(as_double("price")).alias("price"),
        F.sum(F.abs(error("estimate"))).alias("miss"),
    )
    next_sale_date = F.lead("inv_dt").over(
        Window.partitionBy("segment", "lot_nbr").orderBy("inv_dt")
    )
    daily_totals = (
        daily_lot_totals.withColumn(
            "counts_for",
            F.least(F.datediff(next_sale_date, "inv_dt"), F.lit(window_days)),
        )
        .groupBy("segment", "inv_dt", "counts_for")
        .agg(
            F.count("*").alias("lots"),
            *(F.sum(name).alias(name) for name in sum_columns),
        )
    )
    rolling_metrics = (
        daily_totals.selectExpr(
            "*", f"explode(sequence(0, {window_days - 1})) AS days_ago"
        )
        .groupBy("segment", F.date_add("inv_dt", "days_ago").alias("inv_dt"))
        .agg(
            F.expr("sum(if(days_ago < counts_for, lots, 0)) AS lots"),
            F.expr("sum(row_count) AS row_count"),
            mean_err_pct("estimate"),
            F.expr("sum(miss) / sum(row_count) AS mae"),
            F.expr("min(days_ago) = 0 AS is_sale_day"),
        )
    )
    return rolling_metrics.filter("is_sale_day").drop("is_sale_day")


def find_breach_streaks(estimator_values: DataFrame, run_date: date) -> DataFrame:
    """Find consecutive complete months whose rounded mean error breached the threshold in the same direction."""
    monthly_breaches = (
        estimator_values.filter(F.col("inv_dt") <= past_month(run_date).end)
        .groupBy("segment", "estimator", "sale_month")
        .agg(round_ratio(mean_err_pct("value")).alias("error"))
        .filter(F.abs("error") > ALERT_THRESHOLD)
        .withColumn("direction", F.when(F.col("error") > 0, "over").otherwise("under"))
    )
    series_keys = ["segment", "estimator", "direction"]
    # Gaps and islands: subtracting the row number from the month gives each streak its own group key.
    streak_key = F.add_months(
        "sale_month",
        -F.row_number().over(Window.partitionBy(*series_keys).orderBy("sale_month")),
    )
    streaks = (
        monthly_breaches.withColumn("anchor", streak_key)
        .groupBy(*series_keys, "anchor")
        .agg(
            F.min("sale_month").alias("first_month"),
            F.max("sale_month").alias("last_month"),
            F.count("*").cast("int").alias("months"),
            F.max_by("error", F.abs("error")).alias("peak_error"),
        )
    )
    return streaks.select(
        "segment",
        "estimator",
        "first_month",
        "last_month",
        "direction",
        "months",
        "peak_error",
    )


def compute_mix_shift(scored_sales: DataFrame) -> DataFrame:
    """Decompose the monthly MAE change into a ``mix_effect`` across loss types and a ``rate_effect`` within them.

    Both effects use the midpoint of the two months, so they sum exactly to the total change. A loss type missing
    from one month has its MAE imputed from the other, so it contributes only to the mix effect.
    """
    loss_type_metrics = scored_sales.groupBy(
        "segment", "sale_month", "loss_type_cd"
    ).agg(row_count(), mae("estimate"))
    # Each aggregate row is used in two comparisons: once as the later month and once as the earlier month.
    month_pairs = (
        loss_type_metrics.selectExpr("*", "explode(array(0, 1)) AS months_ago")
        .groupBy(
            "segment",
            F.add_months("sale_month", "months_ago").alias("sale_month"),
            "loss_type_cd",
        )
        .agg(
            F.expr("sum(if(months_ago = 1, row_count, 0)) AS earlier_rows"),
            F.expr("sum(if(months_ago = 0, row_count, 0)) AS later_rows"),
            F.max_by("mae", "months_ago").alias("earlier_mae"),
            F.min_by("mae", "months_ago").alias("later_mae"),
        )
    )

    def weighted_mean(value_sql: str, month_prefix: str) -> Column:
        return F.expr(
            f"try_divide(sum({month_prefix}_rows * ({value_sql})), sum({month_prefix}_rows))"
        )

    mae_midpoint = "(earlier_mae + later_mae) / 2"
    mae_change = "later_mae - earlier_mae"
    monthly_effects = month_pairs.groupBy("segment", "sale_month").agg(
        weighted_mean("later_mae", "later").alias("mae"),
        weighted_mean("earlier_mae", "earlier").alias("previous_mae"),
        (
            weighted_mean(mae_midpoint, "later")
            - weighted_mean(mae_midpoint, "earlier")
        ).alias("mix_effect"),
        (
            (weighted_mean(mae_change, "later") + weighted_mean(mae_change, "earlier"))
            / 2
        ).alias("rate_effect"),
    )
    return monthly_effects.dropna(subset=["mae", "previous_mae"])


def weekly_accuracy_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return weekly error metrics per segment for both estimators over the full history."""
    return compute_weekly_trend(scan_estimator_values(spark, data_dir))


def rolling_accuracy(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the trailing 28-day volume and AI error per segment and sale date."""
    return compute_rolling_accuracy(scan_scored_sales(spark, data_dir))


def monthly_breach_streaks(
    spark: SparkSession, data_dir: str, run_date: date = DEFAULT_RUN_DATE
) -> DataFrame:
    """Return streaks of months in which an estimator breached the 3% threshold in the same direction."""
    return find_breach_streaks(scan_estimator_values(spark, data_dir), run_date)


def error_mix_shift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Attribute each month's change in AI error to the loss type mix and to accuracy within loss types."""
    return compute_mix_shift(scan_scored_sales(spark, data_dir))
