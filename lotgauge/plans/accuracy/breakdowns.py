"""Error breakdowns by seller, by combination of lot attributes and by individual lot."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from lotgauge.functions import gates
from lotgauge.functions.errors import as_double, error, mean_err_pct, row_count
from lotgauge.functions.numbers import (
    exact_difference,
    magnitude_bucket,
    sum_differences,
    amount_as_mean_state_sql,
)
from lotgauge.functions.periods import DEFAULT_RUN_DATE, lookback_window, past_month
from lotgauge.operators import ordered
from lotgauge.operators.joins import skew_aware_join
from lotgauge.operators.metrics import accuracy_metrics
from lotgauge.operators.reshape import unpivot_features, explode_mappings
from lotgauge.operators.sales import add_sale_columns, get_priced_sales, join_lot_scores
from lotgauge.operators.scores import EXACT_VALUES, get_latest_estimates, parse_scorings
from lotgauge.plans.warehouse.scans import scan_estimator_values, scan_facts
from lotgauge.sources.scratch import materialize

CUBE_COLUMNS = ("segment", "loss_type_cd", "lot_type_cd", "sales_title_grp_long_desc")
CONTRIBUTING_FEATURES = ("seller_parent_company", "lot_make_cd", "loss_type_cd")
TOP_ERRORS_LIMIT = 20


def compute_seller_accuracy(
    lot_fact: DataFrame, score_fact: DataFrame, run_date: date
) -> DataFrame:
    """Compute accuracy per seller and estimator over the lookback window.

    Covers all business units and applies the loose eligibility rules.
    """
    sales = add_sale_columns(lot_fact).filter(lookback_window(run_date).holds())
    flagged_sales = join_lot_scores(
        sales, get_latest_estimates(parse_scorings(score_fact)), "left"
    ).withColumns(
        {
            "weight": F.lit(1),
            "quote_flag": gates.passes(gates.LOOSE_QUOTE_RULES),
            "ai_flag": gates.passes(gates.BASIC_RULES) & F.isnotnull("estimate"),
            **dict.fromkeys(EXACT_VALUES, F.expr(amount_as_mean_state_sql("estimate"))),
        }
    )
    metrics = ("coverage", "mean_err_pct", "mae", "mape")
    estimator_rows = explode_mappings(
        {
            "estimator": estimator,
            **{metric: F.col(f"{estimator}_{metric}") for metric in metrics},
        }
        for estimator in gates.ESTIMATORS
    )
    seller_col = "seller_parent_company"
    seller_metrics = materialize(
        accuracy_metrics(flagged_sales, [seller_col], rounded=False).select(
            seller_col, "units_sold", estimator_rows
        )
    )
    # Rank distinct volumes instead of sellers to keep the window small: n sales yield at most sqrt(2n) of them.
    volume_window = Window.partitionBy("estimator").orderBy(F.desc("units_sold"))
    volume_counts = seller_metrics.groupBy("estimator", "units_sold").count()
    volume_ranks = volume_counts.withColumn(
        "volume_rank", 1 + F.sum("count").over(volume_window) - F.col("count")
    )
    ranked_sellers = skew_aware_join(
        seller_metrics, volume_ranks, "units_sold", "estimator"
    )
    return ranked_sellers.select(
        seller_col, "estimator", "units_sold", "volume_rank", *metrics
    )


def cube(lot_fact: DataFrame, score_fact: DataFrame) -> DataFrame:
    """Compute AI error and exact distinct lot counts for every grouping set of ``CUBE_COLUMNS``.

    ``rolled_up`` is the grouping ID, which marks the omitted columns. A single-row lot falls in exactly one cell of
    each grouping set, so its count is additive. These lots are pre-aggregated before the 16x cube expansion, leaving
    only repeated lots for the distinct count.
    """
    estimates = get_latest_estimates(parse_scorings(score_fact))
    sales = join_lot_scores(
        get_priced_sales(lot_fact, any_unit=True), estimates, "inner"
    )
    cell_totals = sales.groupBy(
        *CUBE_COLUMNS, F.when(F.col("repeated"), F.col("lot_nbr")).alias("repeated_lot")
    ).agg(
        row_count(),
        F.sum(as_double("estimate")).alias("estimate"),
        F.sum(as_double("price")).alias("price"),
        F.sum(F.abs(error("estimate"))).alias("miss"),
    )
    subtotals = cell_totals.cube(*CUBE_COLUMNS).agg(
        F.grouping_id().cast("int").alias("rolled_up"),
        F.expr(
            "sum(if(repeated_lot IS NULL, row_count, 0)) + count(DISTINCT repeated_lot) AS lots"
        ),
        F.expr("sum(row_count) AS row_count"),
        mean_err_pct("estimate"),
        F.expr("sum(miss) / sum(row_count) AS mae"),
    )
    return subtotals.select(
        "rolled_up", *CUBE_COLUMNS, "lots", "row_count", "mean_err_pct", "mae"
    )


def compute_error_contributions(estimator_values: DataFrame) -> DataFrame:
    """Compute each feature level's contribution to the mean error, ranked by exact magnitude.

    Expects the output of ``get_estimator_values``.
    """
    group_keys = ["segment", "estimator", "feature"]
    level_totals = (
        estimator_values.select("*", unpivot_features(CONTRIBUTING_FEATURES))
        .groupBy(*group_keys, "level")
        .agg(
            row_count(),
            F.sum(as_double("price")).alias("price"),
            sum_differences("value", "price").alias("exact"),
        )
        .withColumn(
            "gap", F.expr("exact.sign * (double(exact.whole) + double(exact.fraction))")
        )
    )
    ranked_levels = ordered.scan_in_blocks(
        level_totals,
        group_keys,
        [-F.col("exact.whole"), -F.col("exact.fraction")],
        magnitude_bucket(-F.abs("gap")),
        driver_rank=ordered.rank(),
        total_price=ordered.group_sum(F.col("price")),
    )
    return ranked_levels.selectExpr(
        *group_keys,
        "level",
        "row_count",
        "gap / total_price AS contribution",
        "driver_rank",
    )


def get_largest_errors(
    lot_fact: DataFrame, score_fact: DataFrame, limit: int = TOP_ERRORS_LIMIT
) -> DataFrame:
    """Return the lots with the largest absolute error against any of their sale prices, per segment and month."""
    group_keys = ["segment", "sale_month"]
    # The largest error is at the minimum or maximum price, so aggregate to one row per lot and month before the join.
    lots = (
        get_priced_sales(lot_fact)
        .groupBy(*group_keys, "lot_nbr")
        .agg(F.min("price").alias("lowest"), F.max("price").alias("highest"))
        .join(get_latest_estimates(parse_scorings(score_fact)), "lot_nbr")
    )
    candidate_errors = (
        F.struct(
            F.abs(exact_difference(F.col("estimate"), F.col(price_col))).alias("size"),
            F.col(price_col).alias("price"),
        )
        for price_col in ("lowest", "highest")
    )
    # Spark applies the limit in each map task, so only each task's top rows reach the window.
    error_window = Window.partitionBy(*group_keys).orderBy(
        F.desc_nulls_first("miss.size"), "lot_nbr"
    )
    ranked_lots = lots.withColumn("miss", F.greatest(*candidate_errors)).withColumn(
        "miss_rank", F.row_number().over(error_window)
    )
    return ranked_lots.filter(F.col("miss_rank") <= limit).selectExpr(
        *group_keys,
        "miss_rank",
        "lot_nbr",
        "miss.price",
        "estimate",
        "double(miss.size) AS abs_error",
    )


def seller_accuracy(
    spark: SparkSession, data_dir: str, run_date: date = DEFAULT_RUN_DATE
) -> DataFrame:
    """Report each seller's volume, coverage and error for both estimators over thirteen months."""
    return compute_seller_accuracy(*scan_facts(spark, data_dir), run_date)


def accuracy_cube(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report AI error for every combination of segment, loss type, lot type and title, with all subtotals."""
    return cube(*scan_facts(spark, data_dir))


def breach_drivers(
    spark: SparkSession, data_dir: str, run_date: date = DEFAULT_RUN_DATE
) -> DataFrame:
    """Attribute last month's mean error to sellers, makes and loss types to help explain an alert."""
    return compute_error_contributions(
        scan_estimator_values(spark, data_dir, within=past_month(run_date))
    )


def worst_misses(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the 20 lots with the largest AI error in each segment and month, for review by an appraiser."""
    return get_largest_errors(*scan_facts(spark, data_dir))
