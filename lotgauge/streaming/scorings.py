"""Running aggregates over the stream of scorings."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from lotgauge.functions.numbers import exact_mean
from lotgauge.functions.periods import floor_timestamp
from lotgauge.operators.scores import newest, parse_scorings
from lotgauge.sources.scratch import TRIAL_RUN, resolve_output_dir
from lotgauge.sources.tables import stream_table
from lotgauge.streaming.sinks import RunningTotals, run_available_now

SESSION_GAP_MINUTES = 30
LATE_AFTER_HOURS = 24


def aggregate_lot_state(score_stream: DataFrame) -> DataFrame:
    """Aggregate counts and the mean and latest estimate per lot. An older, late scoring never replaces the latest."""
    latest = newest("crt_dt", "estimate")
    return (
        parse_scorings(score_stream)
        .groupBy(F.col("lot_nbr").alias("lot"))
        .agg(
            F.count("*").alias("scorings"),
            F.count("estimate").alias("estimates"),
            exact_mean("estimate").alias("mean_estimate"),
            latest["crt_dt"].alias("latest_at"),
            latest["estimate"].alias("latest_estimate"),
        )
    )


def aggregate_hourly_health(score_stream: DataFrame) -> DataFrame:
    """Aggregate volume, missing estimates, late loads and the mean estimate by scoring hour and model version."""
    return (
        parse_scorings(score_stream)
        .groupBy(
            floor_timestamp(F.col("crt_dt"), 60).alias("hour_start"), "lids_version"
        )
        .agg(
            F.count("*").alias("scorings"),
            F.count_if(F.isnull("estimate")).alias("failed"),
            F.expr(
                f"count_if(load_ts > crt_dt + INTERVAL {LATE_AFTER_HOURS} HOURS) AS late"
            ),
            exact_mean("estimate").alias("mean_estimate"),
        )
    )


def aggregate_activity_slots(score_stream: DataFrame) -> DataFrame:
    """Aggregate each lot's scorings into 30-minute tumbling windows (slots).

    No gap within a slot can exceed the session gap, so sessions can be derived exactly from slots. Unlike a session,
    a slot has a fixed key: a late record updates a single state row, and a hot lot is spread across many tasks.
    """
    return (
        parse_scorings(score_stream)
        .groupBy(
            F.col("lot_nbr").alias("lot"),
            floor_timestamp(F.col("crt_dt"), SESSION_GAP_MINUTES).alias("slot"),
        )
        .agg(
            F.min("crt_dt").alias("first_at"),
            F.max("crt_dt").alias("last_at"),
            F.count("*").alias("scorings"),
            F.count_if(F.isnull("estimate")).alias("failed"),
        )
    )


def sessionize(slots: DataFrame) -> DataFrame:
    """Merge ``aggregate_activity_slots`` output into sessions of 2+ scorings. A lot has at most 48 slots per day."""
    lot_window = Window.partitionBy("lot").orderBy("slot")
    session_expiry = F.lag("last_at").over(lot_window) + F.expr(
        f"INTERVAL {SESSION_GAP_MINUTES} MINUTES"
    )
    with_session_ids = slots.withColumn(
        "after_gap", F.col("first_at") > session_expiry
    ).withColumn("session", F.count_if("after_gap").over(lot_window))
    sessions = with_session_ids.groupBy("lot", "session").agg(
        F.min("first_at").alias("first_at"),
        F.max("last_at").alias("last_at"),
        F.sum("scorings").alias("scorings"),
        F.sum("failed").alias("failed"),
    )
    return sessions.filter("scorings > 1").drop("session")


def stream_lot_score_state(
    spark: SparkSession, data_dir: str, output_dir: str = TRIAL_RUN
) -> DataFrame:
    """Maintain each lot's mean and latest AI estimate from streaming scorings."""
    state = RunningTotals(
        spark, resolve_output_dir(spark, output_dir), "lot_score_state", ["lot"]
    )
    run_available_now(
        state.writer(aggregate_lot_state(stream_table(spark, data_dir, "score_fact")))
    )
    return state.read()


def stream_scoring_health(
    spark: SparkSession, data_dir: str, output_dir: str = TRIAL_RUN
) -> DataFrame:
    """Monitor the scoring service by hour and model version."""
    health = RunningTotals(
        spark,
        resolve_output_dir(spark, output_dir),
        "scoring_health",
        ["hour_start", "lids_version"],
    )
    run_available_now(
        health.writer(
            aggregate_hourly_health(stream_table(spark, data_dir, "score_fact"))
        )
    )
    return health.read()


def stream_rescoring_sessions(
    spark: SparkSession, data_dir: str, output_dir: str = TRIAL_RUN
) -> DataFrame:
    """Find sessions in which a lot is scored repeatedly, with no gap longer than 30 minutes."""
    slots = RunningTotals(
        spark, resolve_output_dir(spark, output_dir), "rescoring_slots", ["lot", "slot"]
    )
    run_available_now(
        slots.writer(
            aggregate_activity_slots(stream_table(spark, data_dir, "score_fact"))
        )
    )
    return sessionize(slots.read())
