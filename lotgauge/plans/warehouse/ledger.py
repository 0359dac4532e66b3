"""A daily ledger of sold and cleansed lots, used to compute exact distinct unit counts for any date range.

Distinct counts are not additive across days, but sets of lots can be unioned. The ledger stores these sets as Spark
bitmaps, each covering a block of 32,768 values. Lot numbers can be arbitrarily sparse, which would leave one lot per
bitmap. Each lot therefore gets a surrogate key, ``slot``, assigned in order of first sale to keep daily bitmaps dense.
"""

from __future__ import annotations

from collections.abc import Collection, Sequence
from datetime import date

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from lotgauge.functions.gates import AI, QUOTE, is_eligible
from lotgauge.functions.periods import lookback_window, month_start, explode_periods
from lotgauge.operators.joins import skew_aware_join, prefilter_scores_by_sales
from lotgauge.operators.sales import get_segment_sales, with_scored_flag
from lotgauge.plans.reports.calendar import get_requested_dates
from lotgauge.plans.warehouse.scans import scan_facts
from lotgauge.sources.dated import DatePartitionedTable
from lotgauge.sources.files import Folder
from lotgauge.sources.scratch import TRIAL_RUN, materialize, resolve_output_dir
from lotgauge.sources.tables import read_table

# Maps each bitmap column, named after the count it produces, to the predicate that selects its rows.
_BITMAP_FILTERS = {"units_sold": "true", "quote_units": "quote_ok", "ai_units": "ai_ok"}

_DAILY_BITMAPS_SCHEMA = f"sale_month date, inv_dt date, segment string, block bigint, {', '.join(f'{name} binary' for name in _BITMAP_FILTERS)}"
_SLOTS_SCHEMA = "lot_nbr bigint, slot bigint"


class UnitsLedger:
    """Bitmaps of sold lots and of lots passing each eligibility gate, per segment, sale date and slot block."""

    def __init__(self, spark: SparkSession, output_dir: str):
        self._spark = spark
        self._folder = Folder(
            spark, f"{resolve_output_dir(spark, output_dir)}/units_ledger"
        )
        self.days = DatePartitionedTable(
            spark, self._folder.uri, "days", _DAILY_BITMAPS_SCHEMA
        )

    def slots(self) -> DataFrame:
        """Return the mapping from each recorded ``lot_nbr`` to its ``slot``. Assigned slots never change."""
        paths = [self._folder.path("slots")] if self._folder.exists("slots") else []
        return self._spark.read.schema(_SLOTS_SCHEMA).parquet(*paths)

    def record(
        self,
        lot_fact: DataFrame,
        score_fact: DataFrame,
        months: Collection[date] | None = None,
    ) -> None:
        """Rebuild the daily bitmaps for ``months`` (each given as any date in the month), or all months if None.

        A weekly run only needs the months with new sales, or with sales whose lots were scored late.
        """
        sales = filter_sales_by_months(lot_fact, months)
        if months is not None:
            score_fact = prefilter_scores_by_sales(score_fact, sales)
        flags = [
            is_eligible(QUOTE).alias("quote_ok"),
            (is_eligible(AI) & F.col("scored")).alias("ai_ok"),
        ]
        sales = materialize(
            with_scored_flag(sales, score_fact).select(
                "lot_nbr", "inv_dt", "segment", *flags
            )
        )
        self._give_slots(sales)

        sales_with_slots = skew_aware_join(sales, self.slots(), "lot_nbr")
        group_keys = [
            "inv_dt",
            "segment",
            F.bitmap_bucket_number("slot").alias("block"),
        ]
        bitmap_aggs = (
            F.bitmap_construct_agg(
                F.when(F.expr(predicate), F.bitmap_bit_position("slot"))
            ).alias(name)
            for name, predicate in _BITMAP_FILTERS.items()
        )
        daily_bitmaps = sales_with_slots.groupBy(
            month_start("inv_dt").alias("sale_month"), *group_keys
        ).agg(*bitmap_aggs)
        overwrite_months(self.days, daily_bitmaps, months)

    def units(self, ranges: DataFrame) -> DataFrame:
        """Return unit counts for each row of ``ranges`` and each ``segment`` with sales from ``start_dt`` to ``end_dt``.

        ``units_sold`` counts the distinct lots sold, ``quote_units`` and ``ai_units`` those with at least one eligible
        row in the range, and ``both_units`` the intersection of the two. Only months that overlap a range are read.
        """
        keys = ["segment", "block", "start_dt", "end_dt"]
        block_counts = union_bitmaps_by_range(
            self.days.read(), ranges, _BITMAP_FILTERS
        ).select(
            *keys,
            *(F.bitmap_count(name).alias(name) for name in _BITMAP_FILTERS),
            F.explode(F.array("quote_units", "ai_units")).alias("passed"),
        )
        with_intersection = block_counts.groupBy(*keys, *_BITMAP_FILTERS).agg(
            F.bitmap_count(F.bitmap_and_agg("passed")).alias("both_units")
        )
        count_cols = [*_BITMAP_FILTERS, "both_units"]
        totals = with_intersection.groupBy("start_dt", "end_dt", "segment").agg(
            *(F.sum(name).alias(name) for name in count_cols)
        )
        requested_ranges = ranges.drop("segment", *count_cols)
        return requested_ranges.join(totals, ["start_dt", "end_dt"]).select(
            *requested_ranges.columns, "segment", *count_cols
        )

    def _give_slots(self, sales: DataFrame) -> None:
        """Assign slots to new lots. If interrupted, the next run assigns the remaining ones."""
        existing_slots = self.slots()
        next_slot = (
            existing_slots.agg(F.coalesce(F.max("slot"), F.lit(0))).first()[0] + 1
        )
        new_lots = (
            sales.groupBy("lot_nbr")
            .agg(F.min("inv_dt").alias("first_sale"))
            .join(existing_slots, "lot_nbr", "left_anti")
        )
        # Each task assigns consecutive IDs within its date range. Each gap between tasks costs one partially filled block.
        slot = (F.monotonically_increasing_id() + next_slot).alias("slot")
        new_lots.orderBy("first_sale", "lot_nbr").select("lot_nbr", slot).write.parquet(
            self._folder.path("slots"), "append"
        )


def filter_sales_by_months(
    lot_fact: DataFrame, months: Collection[date] | None
) -> DataFrame:
    """Return segment sales for ``months`` (each given as any date in the month), or all months if None."""
    sales = get_segment_sales(lot_fact)
    if months is None:
        return sales
    months = {day.replace(day=1) for day in months}
    return sales.filter(
        F.col("sale_month").isin(months)
        & (F.col("inv_dt") >= min(months, default=date.max))
    )


def overwrite_months(
    table: DatePartitionedTable,
    daily_bitmaps: DataFrame,
    months: Collection[date] | None,
) -> None:
    """Overwrite the given month partitions with ``daily_bitmaps``, or the whole table if ``months`` is None."""
    daily_bitmaps = materialize(daily_bitmaps)
    if months is None:
        months = {
            *table.dates(),
            *(
                month
                for (month,) in daily_bitmaps.select("sale_month").distinct().collect()
            ),
        }
    table.replace(
        daily_bitmaps.hint("rebalance", "sale_month"),
        {day.replace(day=1) for day in months},
    )


def repartition_by_block(df: DataFrame) -> DataFrame:
    """Repartition by ``segment`` and ``block`` so that downstream per-block operations need no further shuffle.

    The partition count is explicit because bitmaps compress so well that AQE would coalesce them into a few partitions.
    """
    return df.repartition(
        int(df.sparkSession.conf.get("spark.sql.shuffle.partitions")),
        "segment",
        "block",
    )


def union_bitmaps_by_range(
    daily_bitmaps: DataFrame,
    ranges: DataFrame,
    bitmap_cols: Collection[str],
    also_by: Sequence[str] = (),
) -> DataFrame:
    """Union the daily bitmaps per segment, block, date range and ``also_by`` columns, shuffling them only once."""
    range_days = _expand_ranges_to_days(ranges.select("start_dt", "end_dt").distinct())
    # A date has at most two stretch values (itself and its month), so the calendar bounds the broadcast size.
    calendar = F.broadcast(
        range_days.select("sale_month", "inv_dt", "stretch").distinct()
    )
    keys = ["segment", "block", *also_by]
    union_aggs = [F.bitmap_or_agg(name).alias(name) for name in bitmap_cols]
    partial_unions = (
        repartition_by_block(daily_bitmaps.join(calendar, ["sale_month", "inv_dt"]))
        .groupBy(*keys, "stretch")
        .agg(*union_aggs)
    )
    range_bitmaps = partial_unions.join(
        range_days.select("start_dt", "end_dt", "stretch").distinct(), "stretch"
    )
    return range_bitmaps.groupBy(*keys, "start_dt", "end_dt").agg(*union_aggs)


def _expand_ranges_to_days(ranges: DataFrame) -> DataFrame:
    """Explode each range into days, with a ``stretch`` key: the month if the range fully covers it, otherwise the day.

    This lets a month's bitmaps be pre-aggregated once and reused by every range that contains it.
    """
    days = ranges.withColumn("inv_dt", F.explode(F.sequence("start_dt", "end_dt")))
    days = days.filter("inv_dt BETWEEN start_dt AND end_dt").withColumn(
        "sale_month", month_start("inv_dt")
    )
    covers_full_month = "start_dt <= sale_month AND last_day(inv_dt) <= end_dt"
    return days.withColumn(
        "stretch",
        F.expr(
            f"date_format(inv_dt, if({covers_full_month}, 'yyyy-MM', 'yyyy-MM-dd'))"
        ),
    )


def get_requested_ranges(run_requests: DataFrame) -> DataFrame:
    """Return ``start_dt`` and ``end_dt`` for the three periods and the 'Horizon' of each requested ``run_date``."""
    dates = get_requested_dates(run_requests)
    run_date = F.col("run_date")
    periods = dates.select(run_date, explode_periods(run_date)).drop("period_rank")
    return periods.union(
        dates.select(run_date, F.lit("Horizon"), *lookback_window(run_date))
    )


def ledger_units(
    spark: SparkSession, output_dir: str, first_day: date, last_day: date
) -> DataFrame:
    """Return exact unit counts per segment for a date range, from the ledger written by ``units_ledger_job``."""
    date_range = spark.range(1).select(
        F.lit(first_day).alias("start_dt"), F.lit(last_day).alias("end_dt")
    )
    return UnitsLedger(spark, output_dir).units(date_range)


def units_ledger_job(
    spark: SparkSession,
    data_dir: str,
    output_dir: str = TRIAL_RUN,
    months: Collection[date] | None = None,
) -> DataFrame:
    """Record each day's sold and cleansed lots in the ledger, then return unit counts for every requested period."""
    ledger = UnitsLedger(spark, output_dir)
    ranges = get_requested_ranges(read_table(spark, data_dir, "run_requests"))
    ledger.record(*scan_facts(spark, data_dir), months)
    return ledger.units(ranges).drop("start_dt", "end_dt")
