"""Incremental weekly runs of all thirteen reports, built from stored state and the changes since the previous run."""

from __future__ import annotations

from collections.abc import Sequence
from datetime import date

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from lotgauge.functions.periods import month_start, reach
from lotgauge.operators.joins import bloom_prefilter
from lotgauge.operators.sales import get_segment_sales
from lotgauge.operators.scores import (
    add_up_totals,
    aggregate_lot_totals,
    parse_scorings,
    scores_from_totals,
)
from lotgauge.operators.updates import (
    apply_updates,
    get_latest_updates,
    get_affected_dates,
)
from lotgauge.plans.reports.combined import snapshot_rows
from lotgauge.sources.batches import BatchTable
from lotgauge.sources.scratch import TRIAL_RUN, materialize, resolve_output_dir
from lotgauge.sources.store import PublishedTable, StoredTable
from lotgauge.sources.tables import read_facts, read_table

DEFAULT_RUN_DATES = (date(2026, 7, 6), date(2026, 7, 13), date(2026, 7, 20))


class IncrementalReports:
    """Maintains the corrected lots partitioned by sale month, per-lot scoring totals, and one snapshot per run date.

    A run sees the data loaded or changed before its date, and produces the same rows as a run from scratch. Each
    table commits its checkpoint atomically with its rows, so a run can be interrupted at any point and retried. Both
    logs are append-only. ``lot_fact`` is ingested on the first run; after that, lots change only through corrections.
    """

    def __init__(self, spark: SparkSession, output_dir: str):
        self.snapshots = PublishedTable(spark, output_dir, "incremental/snapshots")
        self._lots = StoredTable(spark, output_dir, "incremental/lots")
        self._decided = BatchTable(
            spark, output_dir, "incremental/decided", _get_latest_decisions
        )
        self._scores = BatchTable(
            spark, output_dir, "incremental/score_totals", add_up_totals
        )
        self._undated = StoredTable(spark, output_dir, "incremental/undated_totals")

    def run(
        self,
        lot_fact: DataFrame,
        score_fact: DataFrame,
        lot_updates: DataFrame,
        *run_dates: date,
    ) -> None:
        """Ingest new data and store a snapshot for each run date in order, skipping dates that already have one."""
        stored_dates = self.snapshots.names()
        cutoffs = sorted(
            {
                run_date.toordinal()
                for run_date in run_dates
                if str(run_date) not in stored_dates
            }
        )
        if not cutoffs:
            return
        first_cutoff, *later_cutoffs = cutoffs
        score_watermark = self._scores.last_batch() or first_cutoff
        if first_cutoff < score_watermark:
            state_date = date.fromordinal(score_watermark)
            requested_date = date.fromordinal(first_cutoff)
            raise ValueError(
                f"The state is at {state_date} and cannot go back to {requested_date}."
            )

        is_undated = F.isnull("load_ts")
        include_undated = not self._undated.exists()
        remaining_scorings = score_fact
        if len(later_cutoffs) > 1:
            # Later dates share one scan. The first date's scorings may be the full history, so are not materialized.
            scan_filter = _loaded_between(first_cutoff, later_cutoffs[-1]) | (
                is_undated & F.lit(include_undated)
            )
            remaining_scorings = materialize(
                parse_scorings(score_fact.filter(scan_filter)).drop(
                    "output_details_json"
                )
            )
        self._total_undated(
            (remaining_scorings if include_undated else score_fact).filter(is_undated)
        )
        log_end = lot_updates.agg(F.max("update_id")).first()[0]

        for cutoff in cutoffs:
            self._total_loaded(
                score_fact if cutoff == first_cutoff else remaining_scorings, cutoff
            )
            if self._lots.notes().get("cutoff") != cutoff:
                self._correct(lot_fact, lot_updates, cutoff, log_end)
            lots, run_date = self._lots.read(), date.fromordinal(cutoff)
            self.snapshots.put(
                snapshot_rows(lots, self._scores_of(lots, run_date), [run_date]),
                str(run_date),
            )

    def _total_loaded(self, scorings: DataFrame, cutoff: int) -> None:
        """Store per-lot totals for the scorings loaded since the last batch and before the cutoff."""
        score_watermark = self._scores.last_batch()
        if score_watermark != cutoff:
            new_scorings = scorings.filter(_loaded_between(score_watermark, cutoff))
            self._scores.write(
                aggregate_lot_totals(parse_scorings(new_scorings)), cutoff
            )

    def _total_undated(self, undated: DataFrame) -> None:
        """Re-aggregate all scorings with a null ``load_ts`` when their count grows, as new ones cannot be identified."""
        row_count = undated.count()
        if row_count > self._undated.notes().get("rows", -1):
            self._undated.commit(
                self._undated.stage(
                    aggregate_lot_totals(parse_scorings(undated)), "all"
                ),
                notes={"rows": row_count},
            )

    def _correct(
        self,
        lot_fact: DataFrame,
        lot_updates: DataFrame,
        cutoff: int,
        log_end: int | None,
    ) -> None:
        """Apply newly logged or newly effective updates, rewriting only the affected month partitions."""
        checkpoint = self._lots.notes()
        already_seen = F.coalesce(
            F.col("update_id") <= checkpoint.get("log_end"), F.lit(False)
        )
        is_new = _before("changed_at", cutoff) & ~(
            already_seen & _before("changed_at", checkpoint.get("cutoff"))
        )
        latest_updates = get_latest_updates(lot_updates.filter(is_new)).withColumn(
            "decision", F.struct("changed_at", "update_id")
        )
        if self._decided.last_batch() is not None:
            # A late-arriving update must not overwrite a newer change. Reapplying an update is idempotent.
            applied = self._decided.read().withColumnRenamed("decision", "earlier")
            latest_updates = latest_updates.join(applied, "lot_nbr", "left").filter(
                "earlier IS NULL OR decision >= earlier"
            )
        latest_updates = materialize(latest_updates)
        lots = lot_fact
        months = []
        self._decided.write(latest_updates.select("lot_nbr", "decision"), cutoff)

        if self._lots.exists():
            affected_months = (
                get_affected_dates(self._lots.read(), latest_updates)
                .select(month_start("inv_dt"))
                .distinct()
            )
            months = [str(month) for (month,) in affected_months.collect()]
            lots = self._lots.read(set(months) & set(self._lots.names()))
        corrected_lots = apply_updates(lots, latest_updates).select(*lot_fact.columns)
        staged = self._lots.stage_by_date(corrected_lots, month_start("inv_dt"), months)
        self._lots.commit(staged, notes={"cutoff": cutoff, "log_end": log_end})

    def _scores_of(self, lots: DataFrame, run_date: date) -> DataFrame:
        """Return ``lot_scores`` for the lots in the run date's reports, prefiltering to avoid aggregating other lots."""
        reported_lots = (
            get_segment_sales(lots).filter(reach([run_date]).holds()).select("lot_nbr")
        )
        totals = self._scores.read(folded=False).unionByName(self._undated.read())
        return materialize(
            scores_from_totals(
                add_up_totals(bloom_prefilter(totals, "lot_nbr", reported_lots))
            )
        )


def _before(timestamp_col: str, cutoff: int | None) -> Column:
    """Check whether the timestamp is before the cutoff date. Always false if ``cutoff`` is None (no previous run)."""
    return (
        F.expr(f"{timestamp_col} < timestamp_ntz '{date.fromordinal(cutoff)} 00:00:00'")
        if cutoff
        else F.lit(False)
    )


def _loaded_between(previous_cutoff: int | None, cutoff: int) -> Column:
    return _before("load_ts", cutoff) & ~_before("load_ts", previous_cutoff)


def _get_latest_decisions(decisions: DataFrame) -> DataFrame:
    return decisions.groupBy("lot_nbr").agg(F.max("decision").alias("decision"))


def incremental_report_job(
    spark: SparkSession,
    data_dir: str,
    run_dates: Sequence[date] = DEFAULT_RUN_DATES,
    output_dir: str = TRIAL_RUN,
) -> DataFrame:
    """Store each run date's reports, parsing only new scorings and applying only new corrections."""
    reports = IncrementalReports(spark, resolve_output_dir(spark, output_dir))
    inputs = (*read_facts(spark, data_dir), read_table(spark, data_dir, "lot_updates"))
    reports.run(*inputs, *run_dates)
    return reports.snapshots.read(map(str, set(run_dates)))
