"""Evaluate estimates against streaming sales."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter

from lotgauge.functions.errors import (
    ALERT_THRESHOLD,
    relative_bias_sql,
    error,
    row_count,
)
from lotgauge.functions.gates import AI, BASIC_RULES, QUOTE, is_eligible, passes
from lotgauge.functions.numbers import round_ratio, total_in_thousandths
from lotgauge.operators.joins import skew_aware_join
from lotgauge.operators.reshape import explode_mappings
from lotgauge.operators.sales import get_priced_sales, get_segment_sales
from lotgauge.operators.scores import lot_scores, parse_scorings
from lotgauge.sources.batches import BatchLog, BatchTable
from lotgauge.sources.scratch import TRIAL_RUN, materialize, resolve_output_dir
from lotgauge.sources.store import StoredTable
from lotgauge.sources.tables import read_table, stream_table
from lotgauge.streaming.sinks import run_available_now, build_foreach_batch_writer

MAX_LEAD_DAYS = 30

_MONTHLY_KEYS = ("segment", "estimator", "sale_month")


def join_sales_to_scorings(sales: DataFrame, scorings: DataFrame) -> DataFrame:
    """Join each sale to its lot's scorings from the 30 days before the sale date. Both inputs need ``day_nbr``.

    This is a binned range join. Adding a 30-day bin to the join key avoids comparing a frequently scored lot's sales
    with its entire history. A sale's lookback window overlaps at most two bins.
    """
    day = F.col("day_nbr")
    lookback_bins = F.sequence(
        F.floor((day - MAX_LEAD_DAYS) / MAX_LEAD_DAYS),
        F.floor((day - 1) / MAX_LEAD_DAYS),
    )
    pairs = sales.select(
        "lot_nbr", "inv_dt", "price", F.explode(lookback_bins).alias("stretch")
    ).join(
        scorings.select(
            "lot_nbr",
            "crt_dt",
            "estimate",
            F.floor(day / MAX_LEAD_DAYS).alias("stretch"),
        ),
        ["lot_nbr", "stretch"],
    )
    lead_days = F.expr("datediff(inv_dt, date(crt_dt)) AS lead_days")
    with_lead_days = pairs.select(
        "lot_nbr", "inv_dt", "crt_dt", lead_days, "price", "estimate"
    )
    return with_lead_days.filter(
        F.col("lead_days").between(1, MAX_LEAD_DAYS)
    ).withColumn("error", error("estimate"))


class SaleScoreMatcher:
    """Appends each sale-scoring match to ``pairs`` in the micro-batch in which its second side arrives."""

    def __init__(self, spark: SparkSession, output_dir: str):
        self.pairs = BatchTable(spark, output_dir, "sale_score_pairs")
        self._events = BatchLog(
            spark, output_dir, "sale_score_events", ordered_by="day_nbr"
        )

    def writer(
        self, lot_stream: DataFrame, score_stream: DataFrame
    ) -> DataStreamWriter:
        """Build the stream writer without starting it."""
        sales = get_priced_sales(lot_stream, any_unit=True).select(
            "lot_nbr", "inv_dt", "price"
        )
        scorings = (
            parse_scorings(score_stream)
            .select("lot_nbr", "crt_dt", "estimate")
            .dropna(subset="estimate")
        )
        events = sales.unionByName(scorings, allowMissingColumns=True)
        dated_events = events.withColumn(
            "day_nbr", F.expr("unix_date(coalesce(inv_dt, date(crt_dt)))")
        )
        return build_foreach_batch_writer(dated_events, self._match, self.pairs)

    def _match(self, batch_df: DataFrame, batch_id: int) -> None:
        self._events.write(batch_df, batch_id)
        new_events = self._events.read_batch(batch_id)
        prior_events = self._events.earlier_near(
            new_events, batch_id, reach=MAX_LEAD_DAYS
        )
        is_sale = F.isnotnull("inv_dt")
        new_sale_pairs = join_sales_to_scorings(
            new_events.filter(is_sale),
            new_events.unionByName(prior_events).filter(~is_sale),
        )
        prior_sale_pairs = join_sales_to_scorings(
            prior_events.filter(is_sale), new_events.filter(~is_sale)
        )
        self.pairs.write(new_sale_pairs.unionByName(prior_sale_pairs), batch_id)


def aggregate_lot_months(sales: DataFrame) -> DataFrame:
    """Aggregate eligible sales by lot, segment, estimator and month, independently of their AI estimates."""
    eligibility = explode_mappings(
        {"estimator": estimator, "passes": is_eligible(estimator)}
        for estimator in (QUOTE, AI)
    )
    return (
        sales.select("*", eligibility)
        .filter("passes")
        .groupBy("lot_nbr", *_MONTHLY_KEYS)
        .agg(
            row_count(),
            *(
                total_in_thousandths(name).alias(f"{name}_total")
                for name in ("quote", "price")
            ),
            *(F.count(name).alias(f"{name}_weight") for name in ("quote", "price")),
        )
    )


def compute_monthly_sums(lot_months: DataFrame, mean_estimates: DataFrame) -> DataFrame:
    """Join ``aggregate_lot_months`` output to mean estimates and sum by ``batch_id``, segment, estimator and month."""
    is_quote = F.col("estimator") == QUOTE
    cleansed = skew_aware_join(
        lot_months, mean_estimates, "lot_nbr", how="left"
    ).filter(is_quote | F.isnotnull("ai"))
    return cleansed.groupBy("batch_id", *_MONTHLY_KEYS).agg(
        *(
            F.sum(name).alias(name)
            for name in ("row_count", "price_total", "price_weight")
        ),
        F.when(is_quote, F.sum("quote_total"))
        .otherwise(total_in_thousandths("ai", "row_count"))
        .alias("value_total"),
        F.when(is_quote, F.sum("quote_weight"))
        .otherwise(F.sum("row_count"))
        .alias("value_weight"),
    )


def compute_monthly_alerts(monthly_sums: DataFrame) -> DataFrame:
    """Compute the rounded mean error from ``compute_monthly_sums`` output and flag threshold breaches."""
    bias = round_ratio(F.expr(relative_bias_sql("value", "price")))
    monthly_errors = _merge_monthly_sums(monthly_sums).select(
        *_MONTHLY_KEYS, "row_count", bias.alias("mean_err_pct")
    )
    return monthly_errors.withColumn(
        "breached", (F.abs("mean_err_pct") > ALERT_THRESHOLD).eqNullSafe(True)
    )


def _merge_monthly_sums(monthly_sums: DataFrame) -> DataFrame:
    sum_exprs = (
        F.sum(name).alias(name)
        for name in monthly_sums.columns
        if name not in ("batch_id", *_MONTHLY_KEYS)
    )
    return monthly_sums.groupBy(*_MONTHLY_KEYS).agg(
        F.max("batch_id").alias("batch_id"), *sum_exprs
    )


class ErrorMonitor:
    """Maintains the ``alerts`` table (four rows per month) from streaming sales.

    The persisted sales aggregates are independent of the AI estimates. On each start, the monthly sums are recomputed
    from the scorings available at that time, and each micro-batch then adds only its own sales. The join to the
    estimates runs inside the batch, where a hot lot can be split; a stateful streaming plan cannot use adaptive query
    execution.
    """

    def __init__(self, spark: SparkSession, output_dir: str):
        self.alerts = StoredTable(spark, output_dir, "monthly_error_alerts")
        self._sales = BatchTable(spark, output_dir, "monthly_lot_sales")

    def writer(self, lot_stream: DataFrame, score_fact: DataFrame) -> DataStreamWriter:
        """Build the stream writer without starting it. Eagerly refresh existing alerts from the current scorings."""
        mean_estimates = materialize(
            lot_scores(parse_scorings(score_fact)).select("lot_nbr", "ai").dropna()
        )
        monthly_sums = None
        if self._sales.last_batch() is not None:
            monthly_sums = self._publish(
                compute_monthly_sums(self._sales.read(), mean_estimates)
            )

        def process_batch(sales: DataFrame, batch_id: int) -> None:
            nonlocal monthly_sums
            self._sales.write(
                aggregate_lot_months(sales).withColumn(
                    "batch_id", F.lit(batch_id).cast("bigint")
                ),
                batch_id,
            )
            new_sums = compute_monthly_sums(
                self._sales.read_batch(batch_id), mean_estimates
            )
            if monthly_sums is not None:
                # A batch replayed after a restart replaces its previous attempt.
                new_sums = new_sums.unionByName(
                    _merge_monthly_sums(
                        monthly_sums.filter(F.col("batch_id") < batch_id)
                    )
                )
            monthly_sums = self._publish(new_sums)

        return build_foreach_batch_writer(
            get_segment_sales(lot_stream).filter(passes(BASIC_RULES)),
            process_batch,
            self._sales,
        )

    def _publish(self, monthly_sums: DataFrame) -> DataFrame:
        materialized_sums = materialize(monthly_sums)
        self.alerts.replace(compute_monthly_alerts(materialized_sums))
        return materialized_sums


def stream_sale_score_join(
    spark: SparkSession, data_dir: str, output_dir: str = TRIAL_RUN
) -> DataFrame:
    """Join streaming sales to streaming scorings from the preceding 30 days, regardless of arrival order."""
    matcher = SaleScoreMatcher(spark, resolve_output_dir(spark, output_dir))
    run_available_now(
        matcher.writer(
            stream_table(spark, data_dir, "lot_fact"),
            stream_table(spark, data_dir, "score_fact"),
        )
    )
    return matcher.pairs.read()


def stream_monthly_error_alerts(
    spark: SparkSession, data_dir: str, output_dir: str = TRIAL_RUN
) -> DataFrame:
    """Maintain each month's cleansed mean error and its 3% threshold alert from streaming sales."""
    monitor = ErrorMonitor(spark, resolve_output_dir(spark, output_dir))
    run_available_now(
        monitor.writer(
            stream_table(spark, data_dir, "lot_fact"),
            read_table(spark, data_dir, "score_fact"),
        )
    )
    return monitor.alerts.read()
