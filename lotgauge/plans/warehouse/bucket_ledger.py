"""Unit counts for the twelve detail reports over any date range, computed from daily bitmaps.

These reports flag lots rather than rows: if any of a lot's sales in the segment passes an estimator's gate, on any
date, the lot counts for that estimator in every bucket it was sold in. Only sold lots are therefore stored per bucket.
The flags are the union of the units ledger's daily bitmaps, and a flagged count is the cardinality of the intersection
of sold and flagged lots. A sale that flags its lot thus updates the counts of other months without rewriting them.
"""

from __future__ import annotations

from collections.abc import Collection
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lotgauge.functions.buckets import SEGMENT_DIMENSIONS, Breakdown
from lotgauge.functions.periods import DEFAULT_RUN_DATE, month_start
from lotgauge.operators.joins import skew_aware_join
from lotgauge.operators.reshape import explode_mappings
from lotgauge.plans.reports.definitions import DETAILS_START_DATE
from lotgauge.plans.warehouse.ledger import (
    UnitsLedger,
    repartition_by_block,
    overwrite_months,
    get_requested_ranges,
    filter_sales_by_months,
    union_bitmaps_by_range,
)
from lotgauge.plans.warehouse.scans import scan_facts
from lotgauge.sources.dated import DatePartitionedTable
from lotgauge.sources.scratch import TRIAL_RUN, resolve_output_dir

_DAILY_SCHEMA = "sale_month date, inv_dt date, segment string, dimension string, bucket string, block bigint, units_sold binary"
_BUCKET_KEYS = ("segment", "dimension", "bucket")
_FLAGGED_COUNT_COLUMNS = ("quote_units", "ai_units")
_COUNT_COLUMNS = ("units_sold", *_FLAGGED_COUNT_COLUMNS)


class BucketLedger:
    """Bitmaps of lots sold per day, detail report bucket and slot block. Extends ``totals`` in the same directory."""

    def __init__(self, spark: SparkSession, output_dir: str):
        output_dir = resolve_output_dir(spark, output_dir)
        self.totals = UnitsLedger(spark, output_dir)
        self.days = DatePartitionedTable(
            spark, f"{output_dir}/units_ledger", "bucket_days", _DAILY_SCHEMA
        )

    def record(
        self,
        lot_fact: DataFrame,
        score_fact: DataFrame,
        months: Collection[date] | None = None,
    ) -> None:
        """Overwrite the given months (all by default) in this ledger and in ``totals``. Rerun if interrupted."""
        self.totals.record(lot_fact, score_fact, months)
        breakdown = Breakdown.of(SEGMENT_DIMENSIONS)
        sales = filter_sales_by_months(lot_fact, months).filter(
            F.col("inv_dt") >= DETAILS_START_DATE
        )
        bucket_exprs = (
            f"{bucket} AS {name}" for name, bucket in breakdown.buckets.items()
        )
        # Deduplicate so that a block's task receives each lot only once per day and bucket combination.
        sold_lots = sales.selectExpr(
            "lot_nbr", "inv_dt", "segment", *bucket_exprs
        ).distinct()
        with_slots = skew_aware_join(
            sold_lots, self.totals.slots(), "lot_nbr"
        ).withColumn("block", F.bitmap_bucket_number("slot"))
        # Repartition first so that each sale explodes into six rows after the shuffle and each bitmap is built once.
        exploded = (
            repartition_by_block(with_slots)
            .selectExpr("*", breakdown.tables)
            .withColumn("bucket", F.expr(breakdown.bucket))
        )
        by_day = exploded.groupBy(
            month_start("inv_dt").alias("sale_month"), "inv_dt", *_BUCKET_KEYS, "block"
        )
        sold_bitmap = F.bitmap_construct_agg(F.bitmap_bit_position("slot")).alias(
            "units_sold"
        )
        overwrite_months(self.days, by_day.agg(sold_bitmap), months)

    def units(self, ranges: DataFrame) -> DataFrame:
        """Return unit counts for each row of ``ranges`` and each bucket with sales from ``start_dt`` to ``end_dt``.

        Buckets are keyed by ``segment``, ``dimension`` and a nullable ``bucket``. ``units_sold``, ``quote_units`` and
        ``ai_units`` match the detail report for the same period. The bucket bitmap scan is pruned to the months that
        the ranges cover.
        """
        sold_bitmaps = union_bitmaps_by_range(
            self.days.read(), ranges, ["units_sold"], also_by=["dimension", "bucket"]
        )
        daily_flags = repartition_by_block(
            self.totals.days.read().filter(F.col("inv_dt") >= DETAILS_START_DATE)
        )
        flags = daily_flags.groupBy("segment", "block").agg(
            *(F.bitmap_or_agg(name).alias(name) for name in _FLAGGED_COUNT_COLUMNS)
        )
        # Spark only intersects bitmaps across rows, so emit two rows per count: sold lots and qualifying lots.
        bitmap_pairs = explode_mappings(
            [
                dict.fromkeys(_COUNT_COLUMNS, F.col("units_sold")),
                {name: F.col(name) for name in _COUNT_COLUMNS},
            ]
        )
        group_keys = ["start_dt", "end_dt", *_BUCKET_KEYS]
        # Force a sort-merge join: bitmaps are so small on disk that Spark would otherwise broadcast far too many.
        paired = sold_bitmaps.join(flags.hint("merge"), ["segment", "block"]).select(
            *group_keys, "block", bitmap_pairs
        )
        intersection_counts = (
            F.bitmap_count(F.bitmap_and_agg(name)).alias(name)
            for name in _COUNT_COLUMNS
        )
        block_counts = paired.groupBy("block", *group_keys).agg(*intersection_counts)
        totals = block_counts.groupBy(*group_keys).agg(
            *(F.sum(name).alias(name) for name in _COUNT_COLUMNS)
        )
        requested = ranges.drop(*_BUCKET_KEYS, *_COUNT_COLUMNS)
        return requested.join(totals, ["start_dt", "end_dt"]).select(
            *requested.columns, *_BUCKET_KEYS, *_COUNT_COLUMNS
        )


def ledger_bucket_units(
    spark: SparkSession, output_dir: str, first_day: date, last_day: date
) -> DataFrame:
    """Return exact unit counts per bucket for a date range from the ledger written by ``bucket_ledger_job``."""
    date_range = spark.range(1).select(
        F.lit(first_day).alias("start_dt"), F.lit(last_day).alias("end_dt")
    )
    return BucketLedger(spark, output_dir).units(date_range)


def bucket_ledger_job(
    spark: SparkSession,
    data_dir: str,
    run_date: date = DEFAULT_RUN_DATE,
    output_dir: str = TRIAL_RUN,
    months: Collection[date] | None = None,
) -> DataFrame:
    """Write daily lot bitmaps per report bucket, then count units for the run date's three periods and its horizon."""
    ledger = BucketLedger(spark, output_dir)
    ledger.record(*scan_facts(spark, data_dir), months)
    ranges = get_requested_ranges(
        spark.range(1).select(F.lit(run_date).alias("run_date"))
    )
    return ledger.units(ranges).drop("start_dt", "end_dt")
