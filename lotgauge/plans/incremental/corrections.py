"""Correction log processing: merge it into the stored lots, refresh daily totals and build version history."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lotgauge.functions.errors import row_count
from lotgauge.functions.periods import month_start
from lotgauge.operators import ordered
from lotgauge.operators.sales import get_segment_sales
from lotgauge.operators.updates import (
    apply_updates,
    get_latest_updates,
    is_valid_update,
    get_affected_dates,
)
from lotgauge.sources.scratch import TRIAL_RUN, materialize, resolve_output_dir
from lotgauge.sources.store import StoredTable
from lotgauge.sources.tables import read_table


def merge_updates(lots: StoredTable, lot_updates: DataFrame) -> None:
    """Merge the log into lots partitioned by month, rewriting only the affected partitions in a single commit.

    ``lot_updates`` must contain each lot's full update history, since the latest valid update overwrites the stored rows.
    """
    latest_updates = materialize(get_latest_updates(lot_updates))
    affected_months = (
        get_affected_dates(lots.read(), latest_updates)
        .select(month_start("inv_dt"))
        .distinct()
    )
    # Safe to collect: at most one value per calendar month.
    months = {str(month) for (month,) in affected_months.collect()}
    merged = apply_updates(lots.read(months.intersection(lots.names())), latest_updates)
    lots.commit(lots.stage_by_date(merged, month_start("inv_dt")), drop=months)


def daily_totals(lots: DataFrame) -> DataFrame:
    """Compute row counts per sale date and segment, plus exact sums over rows with both a price and a quote."""
    is_paired = "price IS NOT NULL AND quote IS NOT NULL"
    amounts = {
        "price_sum": "price",
        "quote_sum": "quote",
        "abs_error_sum": "abs(quote - price)",
    }
    sums = (
        f"sum(CAST(if({is_paired}, {expr}, 0) AS decimal(28,2))) AS {name}"
        for name, expr in amounts.items()
    )
    grouped_sales = get_segment_sales(lots).groupBy("inv_dt", "segment")
    return grouped_sales.agg(
        row_count(), F.expr(f"count_if({is_paired}) AS paired_rows"), *map(F.expr, sums)
    )


def refresh_totals(
    totals: StoredTable, lot_fact: DataFrame, lot_updates: DataFrame
) -> None:
    """Recompute the stored totals for dates affected by the log, mark them ``refreshed``, and keep the rest.

    Previously refreshed dates are recomputed too, because a newer update may have moved a sale to another date again.
    """
    latest_updates = materialize(get_latest_updates(lot_updates))
    existing = totals.read()
    stale_dates = get_affected_dates(lot_fact, latest_updates).union(
        existing.filter("refreshed").select("inv_dt")
    )
    # Safe to broadcast: at most one row per calendar day.
    refresh_dates = F.broadcast(materialize(stale_dates.distinct()))
    recomputed = daily_totals(
        apply_updates(
            lot_fact.join(refresh_dates, "inv_dt", "left_semi"), latest_updates
        )
    )
    unchanged = existing.join(refresh_dates, "inv_dt", "left_anti")
    totals.replace(
        unchanged.unionByName(recomputed.withColumn("refreshed", F.lit(True)))
    )


def build_version_history(lot_updates: DataFrame) -> DataFrame:
    """Build an SCD Type 2 history with one row per interval in which a lot's sale date and price are unchanged.

    An upsert that changes neither creates no new version. A delete closes the current version without opening another.
    """
    state = F.struct("op", "inv_dt", F.col("high_bid_amt").alias("price"))
    changes = (
        lot_updates.filter(is_valid_update())
        .groupBy("lot_nbr", "changed_at")
        .agg(F.max_by(state, "update_id").alias("state"))
    )
    window_args = ["lot_nbr"], [F.col("changed_at")], F.to_date("changed_at")
    with_previous = ordered.scan_in_blocks(
        changes, *window_args, before=ordered.previous(F.col("state"))
    )
    is_upsert = F.col("state.op") == "upsert"
    boundaries = ordered.scan_in_blocks(
        with_previous.filter("NOT state <=> before"),
        *window_args,
        earlier_versions=ordered.sum_before(is_upsert.cast("int")),
        valid_to=ordered.following(F.col("changed_at")),
    )
    return boundaries.filter(is_upsert).selectExpr(
        "lot_nbr",
        "int(earlier_versions + 1) AS version_nbr",
        "changed_at AS valid_from",
        "valid_to",
        "state.inv_dt",
        "state.price",
    )


def lot_updates_merge(
    spark: SparkSession, data_dir: str, output_dir: str = TRIAL_RUN
) -> DataFrame:
    """Merge corrections, new sales and cancellations into a stored copy of the lots, and quarantine invalid updates.

    The copy is created on the first run. After that, it is updated only from the correction log.
    """
    lot_fact = read_table(spark, data_dir, "lot_fact")
    lot_updates = read_table(spark, data_dir, "lot_updates")
    output_dir = resolve_output_dir(spark, output_dir)
    lots = StoredTable(spark, output_dir, "merged_lots")
    if not lots.exists():
        initial_lots = lot_fact.withColumn("update_id", F.lit(None).cast("bigint"))
        lots.commit(lots.stage_by_date(initial_lots, month_start("inv_dt")))
    StoredTable(spark, output_dir, "quarantined_updates").replace(
        lot_updates.filter(~is_valid_update())
    )
    merge_updates(lots, lot_updates)
    return lots.read()


def daily_totals_refresh(
    spark: SparkSession, data_dir: str, output_dir: str = TRIAL_RUN
) -> DataFrame:
    """Maintain stored daily quote-error totals, recomputing only the dates affected by corrections.

    The totals are built on the first run. After that, new sales are picked up from the correction log.
    """
    lot_fact = read_table(spark, data_dir, "lot_fact")
    lot_updates = read_table(spark, data_dir, "lot_updates")
    totals = StoredTable(spark, resolve_output_dir(spark, output_dir), "daily_totals")
    if not totals.exists():
        totals.replace(daily_totals(lot_fact).withColumn("refreshed", F.lit(False)))
    refresh_totals(totals, lot_fact, lot_updates)
    return totals.read()


def lot_version_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the correction log as validity intervals, for point-in-time lookups of a lot's price and sale date."""
    return build_version_history(read_table(spark, data_dir, "lot_updates"))
