"""Parse raw model responses and aggregate them into per-lot estimates.

Scorings can be heavily skewed towards a single lot. Every aggregate here uses a fixed-size buffer, so each
map task shuffles one row per lot, and the raw response text is dropped in the scan stage.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from lotgauge.functions import answers
from lotgauge.functions.numbers import (
    decimal_parts_sql,
    mean_from_parts,
    amount_as_mean_state_sql,
    mean_state_sql,
)

# Sort key for a lot's scorings that have an estimate. The maximum is the latest; nulls sort first.
RECENCY_ORDER = ("crt_dt", "estimate", "low", "high", "lids_version")

# Maps report column names to scoring amount columns.
AI_VALUES = {"ai": "estimate", "ai_low": "low", "ai_high": "high"}

# Full-precision versions of the three amounts, in ``mean_state_sql`` form, used to compute the report metrics.
EXACT_VALUES = tuple(f"{name}_exact" for name in AI_VALUES)

# Column suffixes of the partial aggregates used to compute each amount's mean.
_TOTALS = ("whole", "fraction", "count")

# Scoring columns for result tables, with the lot column named as in ``score_fact``.
SCORING_COLUMNS = (
    "lot_nbr AS lot",
    "crt_dt",
    "lids_version",
    "estimate",
    "low",
    "high",
)


def parse_scorings(score_fact: DataFrame) -> DataFrame:
    """Rename ``lot`` to ``lot_nbr`` and parse each response's ``estimate``, ``low`` and ``high``. Supports streaming.

    Parsing is skipped if the amount columns already exist. A stored copy of ``score_estimates`` can therefore replace
    ``score_fact`` wherever the raw text and load time are not needed, which avoids reparsing for each query.
    """
    if set(answers.AMOUNT_FIELDS) <= set(score_fact.columns):
        return score_fact.withColumnRenamed("lot", "lot_nbr")
    parsed_df = score_fact
    for step in answers.response_parsing_steps("output_details_json"):
        parsed_df = parsed_df.withColumns(
            {name: F.expr(sql) for name, sql in step.items()}
        )
    passthrough_cols = (name for name in score_fact.columns if name != "lot")
    scorings = parsed_df.select(
        F.col("lot").alias("lot_nbr"), *passthrough_cols, *answers.AMOUNT_FIELDS
    )
    # Block predicate pushdown on the estimate, which would duplicate all the parsing in the scan. Spark does not
    # push a filter through the generator that produces the filtered column.
    return scorings.withColumn("estimate", F.explode(F.array("estimate")))


def latest_scoring_sql(*columns: str) -> str:
    return f"max(CASE WHEN estimate IS NOT NULL THEN struct({', '.join(columns)}) END)"


def newest(*columns: str) -> Column:
    """Return an aggregate for the maximum struct of ``columns`` among scorings that have an estimate."""
    return F.expr(latest_scoring_sql(*columns))


def amount_totals_sql() -> dict[str, str]:
    """Return SQL for the sums and counts needed to average the three amounts, keyed by output column."""
    totals = {}
    for name, amount_col in AI_VALUES.items():
        totals |= {
            f"{name}_{suffix}": f"sum({part_sql})"
            for suffix, part_sql in decimal_parts_sql(amount_col).items()
        }
        totals[f"{name}_count"] = f"count({amount_col})"
    return totals


def exact_means_sql() -> dict[str, str]:
    """Return SQL that derives ``EXACT_VALUES`` from the ``amount_totals_sql`` columns."""
    return {
        f"{name}_exact": mean_state_sql(*(f"{name}_{suffix}" for suffix in _TOTALS))
        for name in AI_VALUES
    }


def exact_latest_sql() -> dict[str, str]:
    """Return SQL that derives ``EXACT_VALUES`` from the scoring in the ``latest`` column."""
    return {
        f"{name}_exact": amount_as_mean_state_sql(f"latest.{amount_col}")
        for name, amount_col in AI_VALUES.items()
    }


def _to_aliased_columns(expressions: dict[str, str]) -> list[Column]:
    return [F.expr(sql).alias(name) for name, sql in expressions.items()]


def _amount_total_columns() -> list[Column]:
    return _to_aliased_columns(amount_totals_sql())


def _mean_columns() -> list[Column]:
    """Return the three means, as doubles and as ``EXACT_VALUES``, from the ``amount_totals_sql`` columns."""
    double_means = (
        mean_from_parts(*(F.col(f"{name}_{suffix}") for suffix in _TOTALS)).alias(name)
        for name in AI_VALUES
    )
    return [*double_means, *_to_aliased_columns(exact_means_sql())]


def aggregate_lot_totals(scorings: DataFrame) -> DataFrame:
    """Compute the per-lot partial aggregates for ``lot_scores``, which can be merged with those of later batches."""
    latest = newest(*RECENCY_ORDER).alias("latest")
    return scorings.groupBy("lot_nbr").agg(
        F.count("*").alias("scorings"), *_amount_total_columns(), latest
    )


def add_up_totals(totals: DataFrame) -> DataFrame:
    """Merge the ``aggregate_lot_totals`` output of several batches into one row per lot."""
    sums = (
        F.sum(name).cast(dtype).alias(name)
        for name, dtype in totals.dtypes
        if name not in ("lot_nbr", "latest")
    )
    return totals.groupBy("lot_nbr").agg(*sums, F.max("latest").alias("latest"))


def scores_from_totals(totals: DataFrame) -> DataFrame:
    """Compute ``lot_scores`` from the output of ``aggregate_lot_totals``."""
    return totals.select(
        "lot_nbr",
        "scorings",
        F.col("ai_count").alias("estimates"),
        *_mean_columns(),
        "latest",
    )


def lot_scores(scorings: DataFrame) -> DataFrame:
    """Return one row per lot with its mean amounts and latest scoring. Spark prunes any unused columns.

    ``ai``, ``ai_low`` and ``ai_high``, used by the summary, are means over all scorings, each ignoring its own nulls.
    They are also returned as ``EXACT_VALUES``. ``latest``, used by the detail reports, is the latest scoring that
    has an estimate, if any.
    """
    return scores_from_totals(aggregate_lot_totals(scorings))


def latest_scorings(scorings: DataFrame) -> DataFrame:
    """Return each lot's latest scoring, ignoring scorings without an estimate."""
    valid_scorings = scorings.filter(F.isnotnull("estimate"))
    return lot_scores(valid_scorings).select("lot_nbr", "latest.*")


def get_latest_estimates(scorings: DataFrame, *extra_keys: str) -> DataFrame:
    """Return only the latest ``estimate`` per lot and ``extra_keys``, which shuffles half as much as full scorings."""
    valid_scorings = scorings.filter(F.isnotnull("estimate"))
    return valid_scorings.groupBy("lot_nbr", *extra_keys).agg(
        newest("crt_dt", "estimate")["estimate"].alias("estimate")
    )


def get_scored_lots(scorings: DataFrame) -> DataFrame:
    """Return the distinct lots that have an estimate, with ``scored`` set to true."""
    return (
        scorings.filter(F.isnotnull("estimate"))
        .select("lot_nbr")
        .distinct()
        .withColumn("scored", F.lit(True))
    )


def build_score_timeline(
    scorings: DataFrame, effective_from: Column, sales: DataFrame, as_of: Column
) -> DataFrame:
    """Build each lot's point-in-time scores at coarse time steps (ticks), using a union instead of an as-of join.

    A scoring takes effect at the tick ``effective_from``, or never if that is null. A sale looks up scores at the
    tick ``as_of``. Both are first aggregated to one row per lot and tick, so a lot's window is bounded by the number
    of ticks regardless of how often it was scored or sold.

    Returns, per ``lot_nbr`` and ``tick``, the number of ``sales``, the ``next_tick``, the ``known_estimate`` (the
    latest as of that tick) and the running means, named as in ``lot_scores``. Each row also has the lot's
    ``final_estimate`` and ``mean_estimate`` over all its scorings, and its total ``lot_sales``.
    """
    events = scorings.select(
        "lot_nbr", effective_from.alias("tick"), "crt_dt", *AI_VALUES.values()
    ).unionByName(
        sales.select("lot_nbr", as_of.alias("tick"), F.lit(True).alias("is_sale")),
        allowMissingColumns=True,
    )
    tick_totals = events.groupBy("lot_nbr", "tick").agg(
        F.count("is_sale").alias("sales"),
        newest("crt_dt", "estimate").alias("latest"),
        *_amount_total_columns(),
    )
    lot_window = Window.partitionBy("lot_nbr").orderBy(F.asc_nulls_last("tick"))
    running_window = lot_window.rowsBetween(
        Window.unboundedPreceding, Window.currentRow
    )
    full_window = lot_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    running_totals = tick_totals.select(
        "lot_nbr",
        "tick",
        "sales",
        F.lead("tick").over(lot_window).alias("next_tick"),
        F.max("latest").over(running_window)["estimate"].alias("known_estimate"),
        F.max("latest").over(full_window)["estimate"].alias("final_estimate"),
        mean_from_parts(
            *(F.sum(f"ai_{suffix}").over(full_window) for suffix in _TOTALS)
        ).alias("mean_estimate"),
        F.sum("sales").over(full_window).alias("lot_sales"),
        *(
            F.sum(total_col).over(running_window).alias(total_col)
            for total_col in amount_totals_sql()
        ),
    )
    return running_totals.select("*", *_mean_columns()).drop(*amount_totals_sql())
