"""Apply the correction log, which may contain duplicates, late-arriving updates and unknown operations."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lotgauge.operators.joins import skew_aware_join
from lotgauge.sources.tables import LOT_COLUMNS


def is_valid_update() -> Column:
    """Return a predicate that is true for deletes and for upserts with a sale date. It is never null."""
    return F.expr(
        "coalesce(op = 'delete' OR (op = 'upsert' AND inv_dt IS NOT NULL), false)"
    )


def get_latest_updates(lot_updates: DataFrame) -> DataFrame:
    """Return each lot's latest valid update by change time, breaking ties by log position."""
    payload = F.struct(
        *(column for column in lot_updates.columns if column != "lot_nbr")
    )
    latest_update = F.max_by(payload, F.struct("changed_at", "update_id"))
    return (
        lot_updates.filter(is_valid_update())
        .groupBy("lot_nbr")
        .agg(latest_update.alias("last"))
        .select("lot_nbr", "last.*")
    )


def apply_updates(lots: DataFrame, latest_updates: DataFrame) -> DataFrame:
    """Apply each lot's latest update, recording the ``update_id`` that wrote each row, if any.

    Every update removes all existing rows for its lot. An upsert then inserts a single replacement row.
    """
    unchanged_rows = skew_aware_join(
        lots, latest_updates.select("lot_nbr"), "lot_nbr", how="left_anti"
    )
    return unchanged_rows.unionByName(
        _get_upserted_rows(latest_updates), allowMissingColumns=True
    )


def get_affected_dates(lots: DataFrame, latest_updates: DataFrame) -> DataFrame:
    """Return each ``inv_dt`` on which the updates remove or add a row. The result has at most one row per day."""
    removed_rows = skew_aware_join(
        lots, latest_updates.select("lot_nbr"), "lot_nbr", how="left_semi"
    )
    return (
        removed_rows.select("inv_dt")
        .union(_get_upserted_rows(latest_updates).select("inv_dt"))
        .distinct()
    )


def _get_upserted_rows(latest_updates: DataFrame) -> DataFrame:
    return latest_updates.filter("op = 'upsert'").select(*LOT_COLUMNS, "update_id")
