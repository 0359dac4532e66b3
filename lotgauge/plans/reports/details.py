"""The twelve detail reports: a segment's accuracy per period and bucket of one dimension.

These reports use each lot's latest scoring and set flags at lot level rather than row level. If q of a lot's rows
in a segment pass the quote gate and a pass the AI gate, all its rows in that segment get the flags q > 0 and a > 0
and the weight max(q, 1) * max(a, 1). The weight equals the fan-out of joining the eligible rows back onto the
sales, but avoids the row explosion: a lot with a thousand rows stays at a thousand rather than a billion.
"""

from __future__ import annotations

from collections.abc import Sequence
from datetime import date

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from lotgauge.functions import buckets
from lotgauge.functions.buckets import SEGMENT_DIMENSIONS, Breakdown, Dimension
from lotgauge.functions.gates import (
    AI,
    ESTIMATORS,
    FLEET,
    INSURANCE,
    QUOTE,
    SEGMENTS,
    select_by_segment,
    is_eligible,
    in_segment,
)
from lotgauge.functions.periods import (
    DEFAULT_RUN_DATE,
    DateRange,
    period_rank,
    trailing_3_months,
)
from lotgauge.operators.joins import skew_aware_join
from lotgauge.operators.metrics import METRICS, accuracy_metrics
from lotgauge.operators.sales import explode_by_period, add_sale_columns
from lotgauge.operators.scores import AI_VALUES, exact_latest_sql
from lotgauge.plans.reports.definitions import (
    DETAILS,
    DETAILS_START_DATE,
    REPORT_KEYS,
    Report,
)
from lotgauge.plans.reports.summary import get_reported_lot_scores
from lotgauge.plans.warehouse.statements import query_catalog_reports
from lotgauge.sources.tables import is_catalog, read_facts


def get_weighted_sales(
    lot_fact: DataFrame,
    scores_by_lot: DataFrame,
    segments: Sequence[str] = SEGMENTS,
    within: DateRange | None = None,
) -> DataFrame:
    """Return the segments' sales with lot-level flags, ``weight`` and the latest ``ai``, ``ai_low`` and ``ai_high``.

    ``scores_by_lot`` comes from ``lot_scores``. Sales outside ``within`` are filtered out but still affect the flags.
    """
    sales = add_sale_columns(
        lot_fact.filter(in_segment(segments) & (F.col("inv_dt") >= DETAILS_START_DATE))
    )
    in_date_range = within.holds() if within else F.lit(True)
    # Aggregating to one column per segment, rather than one row, keeps the lots co-partitioned with their scores.
    eligible_counts = sales.groupBy("lot_nbr").agg(
        F.count_if(in_date_range).alias("shown"),
        *(
            F.count_if(in_segment([segment]) & is_eligible(estimator)).alias(
                f"{segment}_{estimator}"
            )
            for segment in segments
            for estimator in ESTIMATORS
        ),
    )
    amount_exprs = {
        name: f"latest.{amount}" for name, amount in AI_VALUES.items()
    } | exact_latest_sql()
    latest_scores = scores_by_lot.selectExpr(
        "lot_nbr", *(f"{expr} AS {name}" for name, expr in amount_exprs.items())
    )
    lots = eligible_counts.filter("shown > 0").join(latest_scores, "lot_nbr", "left")

    def get_eligible_count(estimator: str) -> Column:
        return select_by_segment(
            {segment: F.col(f"{segment}_{estimator}") for segment in segments}
        )

    quote_count = get_eligible_count(QUOTE)
    ai_count = F.when(F.isnotnull("ai"), get_eligible_count(AI)).otherwise(0)
    return skew_aware_join(sales.filter(in_date_range), lots, "lot_nbr").withColumns(
        {
            "repeated": F.col("shown") > 1,
            "quote_flag": quote_count > 0,
            "ai_flag": ai_count > 0,
            "weight": F.greatest(quote_count, F.lit(1.0))
            * F.greatest(ai_count, F.lit(1.0)),
        }
    )


def build_detail_report(
    lot_fact: DataFrame,
    score_fact: DataFrame,
    segment: str,
    dimension: Dimension,
    run_date: date,
) -> DataFrame:
    """Build one unsorted detail report, with a row per period and bucket that has sales."""
    scores_by_lot = get_reported_lot_scores(
        lot_fact.filter(in_segment([segment])), score_fact, run_date
    )
    sales = get_weighted_sales(
        lot_fact, scores_by_lot, [segment], trailing_3_months(run_date)
    )
    period_sales = explode_by_period(
        sales.withColumn("bucket", dimension.bucket()), run_date
    )
    return accuracy_metrics(period_sales, ["period", "bucket"])


def build_detail_from_source(
    spark: SparkSession, source: str, segment: str, dimension: Dimension, run_date: date
) -> DataFrame:
    """Build one report in sheet order from a data directory, or from ``catalog:<database>`` using its table layout."""
    if is_catalog(source):
        report = query_catalog_reports(
            spark, source, [Report.detail(segment, dimension)], run_date
        )
    else:
        report = build_detail_report(
            *read_facts(spark, source), segment, dimension, run_date
        )
    return report.select("period", "bucket", *METRICS).orderBy(period_rank(), "bucket")


def explode_by_dimension(sales: DataFrame) -> DataFrame:
    """Explode each sale into one row per ``dimension`` of its segment, with the matching ``bucket``."""
    breakdown = Breakdown.of(SEGMENT_DIMENSIONS)
    bucketed = sales.withColumns(
        {name: F.expr(bucket) for name, bucket in breakdown.buckets.items()}
    )
    exploded = bucketed.selectExpr("*", breakdown.tables)
    return exploded.selectExpr(
        *sales.columns, "dimension", f"{breakdown.bucket} AS bucket"
    )


def build_all_details(
    lot_fact: DataFrame, scores_by_lot: DataFrame, run_date: date
) -> DataFrame:
    """Build all twelve reports, unsorted, in one pass over the facts. ``scores_by_lot`` comes from ``lot_scores``."""
    sales = get_weighted_sales(
        lot_fact, scores_by_lot, within=trailing_3_months(run_date)
    )
    return _with_sort_ranks(
        accuracy_metrics(
            explode_by_period(explode_by_dimension(sales), run_date), REPORT_KEYS
        )
    )


def build_all_details_from_source(
    spark: SparkSession, source: str, run_date: date
) -> DataFrame:
    """Build all detail reports from a data directory or the bucketed, partitioned tables in ``catalog:<database>``."""
    if is_catalog(source):
        return _with_sort_ranks(query_catalog_reports(spark, source, DETAILS, run_date))
    lot_fact, score_fact = read_facts(spark, source)
    return build_all_details(
        lot_fact, get_reported_lot_scores(lot_fact, score_fact, run_date), run_date
    )


def _with_sort_ranks(reports: DataFrame) -> DataFrame:
    """Add the dimension, period and bucket ranks that determine row order on the sheet."""
    dimension_names = select_by_segment(
        {
            segment: F.lit([dim.name for dim in dims])
            for segment, dims in SEGMENT_DIMENSIONS.items()
        }
    )
    # Window partitions stay small: each holds one aggregated row per bucket, regardless of sales volume.
    bucket_window = Window.partitionBy("segment", "dimension", "period").orderBy(
        "bucket"
    )
    return reports.select(
        "segment",
        "dimension",
        F.array_position(dimension_names, F.col("dimension"))
        .cast("int")
        .alias("dimension_rank"),
        "period",
        period_rank().alias("period_rank"),
        "bucket",
        F.row_number().over(bucket_window).alias("bucket_rank"),
        *METRICS,
    )


def all_detail_reports(
    spark: SparkSession, data_dir: str, run_date: date = DEFAULT_RUN_DATE
) -> DataFrame:
    """Return all twelve detail reports as one long-format table, in sheet order."""
    return build_all_details_from_source(spark, data_dir, run_date).orderBy(
        "segment", "dimension_rank", "period_rank", "bucket_rank"
    )


def detail_fleet_acv(
    spark: SparkSession, data_dir: str, run_date: date = DEFAULT_RUN_DATE
) -> DataFrame:
    """Report Fleet accuracy per period and actual cash value band."""
    return build_detail_from_source(spark, data_dir, FLEET, buckets.ACV, run_date)


def detail_fleet_price(
    spark: SparkSession, data_dir: str, run_date: date = DEFAULT_RUN_DATE
) -> DataFrame:
    """Report Fleet accuracy per period and sale price band."""
    return build_detail_from_source(spark, data_dir, FLEET, buckets.PRICE, run_date)


def detail_fleet_title(
    spark: SparkSession, data_dir: str, run_date: date = DEFAULT_RUN_DATE
) -> DataFrame:
    """Report Fleet accuracy per period and title type."""
    return build_detail_from_source(spark, data_dir, FLEET, buckets.TITLE, run_date)


def detail_fleet_grade(
    spark: SparkSession, data_dir: str, run_date: date = DEFAULT_RUN_DATE
) -> DataFrame:
    """Report Fleet accuracy per period and condition grade."""
    return build_detail_from_source(spark, data_dir, FLEET, buckets.GRADE, run_date)


def detail_fleet_loss(
    spark: SparkSession, data_dir: str, run_date: date = DEFAULT_RUN_DATE
) -> DataFrame:
    """Report Fleet accuracy per period and loss type."""
    return build_detail_from_source(spark, data_dir, FLEET, buckets.LOSS, run_date)


def detail_fleet_lot_type(
    spark: SparkSession, data_dir: str, run_date: date = DEFAULT_RUN_DATE
) -> DataFrame:
    """Report Fleet accuracy per period and lot type."""
    return build_detail_from_source(spark, data_dir, FLEET, buckets.LOT_TYPE, run_date)


def detail_insurance_acv(
    spark: SparkSession, data_dir: str, run_date: date = DEFAULT_RUN_DATE
) -> DataFrame:
    """Report Insurance accuracy per period and actual cash value band."""
    return build_detail_from_source(spark, data_dir, INSURANCE, buckets.ACV, run_date)


def detail_insurance_price(
    spark: SparkSession, data_dir: str, run_date: date = DEFAULT_RUN_DATE
) -> DataFrame:
    """Report Insurance accuracy per period and sale price band."""
    return build_detail_from_source(spark, data_dir, INSURANCE, buckets.PRICE, run_date)


def detail_insurance_title(
    spark: SparkSession, data_dir: str, run_date: date = DEFAULT_RUN_DATE
) -> DataFrame:
    """Report Insurance accuracy per period and title type."""
    return build_detail_from_source(spark, data_dir, INSURANCE, buckets.TITLE, run_date)


def detail_insurance_make(
    spark: SparkSession, data_dir: str, run_date: date = DEFAULT_RUN_DATE
) -> DataFrame:
    """Report Insurance accuracy per period and make group."""
    return build_detail_from_source(spark, data_dir, INSURANCE, buckets.MAKE, run_date)


def detail_insurance_loss(
    spark: SparkSession, data_dir: str, run_date: date = DEFAULT_RUN_DATE
) -> DataFrame:
    """Report Insurance accuracy per period and loss type."""
    return build_detail_from_source(spark, data_dir, INSURANCE, buckets.LOSS, run_date)


def detail_insurance_lot_type(
    spark: SparkSession, data_dir: str, run_date: date = DEFAULT_RUN_DATE
) -> DataFrame:
    """Report Insurance accuracy per period and lot type."""
    return build_detail_from_source(
        spark, data_dir, INSURANCE, buckets.LOT_TYPE, run_date
    )
