"""Accuracy comparisons between model versions, between the quote and the model, and between scoring selections."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from lotgauge.functions.errors import error, mae, mape, mean_err_pct, row_count
from lotgauge.functions.numbers import exact_difference
from lotgauge.operators.joins import skew_aware_join
from lotgauge.operators.reshape import explode_mappings
from lotgauge.operators.sales import get_priced_sales
from lotgauge.operators.scores import (
    get_latest_estimates,
    parse_scorings,
    build_score_timeline,
)
from lotgauge.plans.warehouse.scans import scan_facts, scan_scored_sales


def _exact_abs_errors(*columns: str) -> dict[str, Column]:
    """Return each column's exact absolute error as ``<column>_miss``, so that rounding cannot affect ties."""
    return {
        f"{column}_miss": F.abs(exact_difference(F.col(column), F.col("price")))
        for column in columns
    }


def by_version(lot_fact: DataFrame, score_fact: DataFrame) -> DataFrame:
    """Compute each model version's error using its latest estimate per lot, over all priced sales of those lots."""
    estimates = get_latest_estimates(parse_scorings(score_fact), "lids_version")
    sales = skew_aware_join(
        get_priced_sales(lot_fact, any_unit=True), estimates, "lot_nbr"
    )
    return sales.groupBy("lids_version").agg(
        F.count_distinct("lot_nbr").alias("lots"),
        row_count(),
        mean_err_pct("estimate"),
        mae("estimate"),
        mape("estimate"),
    )


def compare_model_versions(lot_fact: DataFrame, score_fact: DataFrame) -> DataFrame:
    """Compute errors and win counts for each pair of non-null model versions, on sales of lots that both scored.

    Scorings are never self-joined. Each lot is first reduced to one estimate per model version, and its sales to
    one row per price, so a lot contributes at most one term per distinct sale price to each result row.
    """
    estimates = get_latest_estimates(
        parse_scorings(score_fact.dropna(subset="lids_version")), "lids_version"
    )
    multi_version_lots = (
        estimates.groupBy("lot_nbr")
        .agg(
            F.sort_array(F.collect_list(F.struct("lids_version", "estimate"))).alias(
                "versions"
            )
        )
        .filter("size(versions) > 1")
    )
    price_counts = (
        get_priced_sales(lot_fact, any_unit=True)
        .groupBy("lot_nbr", "price")
        .agg(F.count("*").alias("sales"))
    )
    version_pairs = (
        skew_aware_join(price_counts, multi_version_lots, "lot_nbr")
        .selectExpr("*", "posexplode(versions) AS (position, earlier)")
        .selectExpr(
            "*",
            "inline(slice(versions, position + 2, size(versions))) AS (version_b, b)",
        )
        .selectExpr(
            "price",
            "sales",
            "earlier.lids_version AS version_a",
            "earlier.estimate AS a",
            "version_b",
            "b",
        )
        .withColumns(_exact_abs_errors("a", "b"))
    )
    pair_metrics = version_pairs.groupBy("version_a", "version_b").agg(
        F.sum("sales").alias("row_count"),
        *(
            (F.sum(F.col("sales") * F.abs(error(side))) / F.sum("sales")).alias(
                f"mae_{side}"
            )
            for side in "ab"
        ),
        F.expr("sum(if(a_miss < b_miss, sales, 0)) AS wins_a"),
        F.expr("sum(if(b_miss < a_miss, sales, 0)) AS wins_b"),
    )
    return pair_metrics.withColumn("ties", F.expr("row_count - wins_a - wins_b"))


def compare_estimators(scored_sales: DataFrame) -> DataFrame:
    """Compute each estimator's win count and the model's mean reduction in absolute error, per segment and month.

    Expects the output of ``get_scored_sales``. Sales without a quote are excluded.
    """
    ai_wins = F.expr("count_if(estimate_miss < quote_miss)")
    quote_wins = F.expr("count_if(quote_miss < estimate_miss)")
    error_reduction = F.abs(error("quote")) - F.abs(error("estimate"))
    return (
        scored_sales.dropna(subset="quote")
        .withColumns(_exact_abs_errors("estimate", "quote"))
        .groupBy("segment", "sale_month")
        .agg(
            row_count(),
            ai_wins.alias("ai_wins"),
            quote_wins.alias("quote_wins"),
            (F.count("*") - ai_wins - quote_wins).alias("ties"),
            F.avg(error_reduction).alias("mean_gain"),
            (F.stddev_samp(error_reduction) / F.sqrt(F.count("*"))).alias("gain_se"),
        )
    )


def compare_scoring_selections(lot_fact: DataFrame, score_fact: DataFrame) -> DataFrame:
    """Compare errors of the pre-sale (last before the sale date), latest and mean estimates on the same sales."""
    sales = get_priced_sales(lot_fact)
    effective_date = F.date_add(F.col("crt_dt").cast("date"), 1)
    timeline = build_score_timeline(
        parse_scorings(score_fact).dropna(subset="estimate"),
        effective_date,
        sales,
        F.col("inv_dt"),
    )
    as_of_estimates = timeline.filter(
        "sales > 0 AND known_estimate IS NOT NULL"
    ).withColumnRenamed("tick", "inv_dt")
    estimate_cols = {
        "pre_sale": "known_estimate",
        "latest": "final_estimate",
        "mean": "mean_estimate",
    }
    estimate_rows = explode_mappings(
        {"choice": choice, "value": F.col(name).cast("double")}
        for choice, name in estimate_cols.items()
    )
    return (
        skew_aware_join(sales, as_of_estimates, "lot_nbr", "inv_dt")
        .select("segment", "price", estimate_rows)
        .groupBy("segment", "choice")
        .agg(row_count(), mean_err_pct("value"), mae("value"), mape("value"))
    )


def model_version_accuracy(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each model version's error, using its own latest estimate for every lot it scored."""
    return by_version(*scan_facts(spark, data_dir))


def model_version_pairs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare model versions pairwise on the lots that both scored, to control for differences in lot mix."""
    return compare_model_versions(*scan_facts(spark, data_dir))


def estimator_head_to_head(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare the quote and the AI estimate on the same sales, with the standard error of the accuracy gain."""
    return compare_estimators(scan_scored_sales(spark, data_dir))


def pre_sale_accuracy(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare pre-sale estimates with those used in the reports to detect look-ahead bias from post-sale scorings."""
    return compare_scoring_selections(*scan_facts(spark, data_dir))
