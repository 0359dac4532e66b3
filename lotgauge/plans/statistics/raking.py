"""Monthly error adjusted for changes in the sales mix."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from lotgauge.functions.errors import as_double, row_count
from lotgauge.plans.warehouse.scans import scan_scored_sales

MIX_FEATURES = ("loss_type_cd", "sales_title_grp_long_desc")
NUM_ITERATIONS = 10


def compute_raked_errors(
    sales: DataFrame, num_iterations: int = NUM_ITERATIONS
) -> DataFrame:
    """Compute the raw and mix-adjusted mean error per segment and month from ``get_scored_sales`` output.

    Weights are fitted by raking (iterative proportional fitting): each iteration rescales them to match the segment's
    overall totals by loss type, then by title. Sales with the same loss type and title share a weight, so they are
    pre-aggregated to one row per cell. All iterations run in one stage because no rescaling crosses a month boundary.
    """
    month_keys = ["segment", "sale_month"]
    cells = sales.groupBy(*month_keys, *MIX_FEATURES).agg(
        row_count(),
        F.sum(as_double("estimate")).alias("estimate"),
        F.sum(as_double("price")).alias("price"),
    )
    targets = {
        f"{feature}_target": F.sum("row_count").over(
            Window.partitionBy("segment", feature)
        )
        for feature in MIX_FEATURES
    }
    weight_updates = [
        F.col("weight")
        * F.col(f"{feature}_target")
        / F.sum(F.col("weight") * F.col("row_count")).over(
            Window.partitionBy(*month_keys, feature)
        )
        for feature in MIX_FEATURES
    ]
    weighted = cells.withColumns({**targets, "weight": F.lit(1.0)}).repartition(
        *month_keys
    )
    for weight_update in weight_updates * num_iterations:
        weighted = weighted.withColumn("weight", weight_update)
    return weighted.groupBy(*month_keys).agg(
        F.expr("sum(row_count) AS row_count"),
        F.expr("sum(estimate) / sum(price) - 1 AS raw_err_pct"),
        F.expr("sum(weight * estimate) / sum(weight * price) - 1 AS adjusted_err_pct"),
        F.expr(
            "least(pow(sum(weight * row_count), 2) / sum(weight * weight * row_count), double(sum(row_count)))"
        ).alias("effective_rows"),
    )


def mix_adjusted_error(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute monthly AI mean error at each segment's overall loss type and title mix, making months comparable."""
    return compute_raked_errors(scan_scored_sales(spark, data_dir))
