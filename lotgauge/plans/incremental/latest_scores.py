"""A stored table of each lot's latest scoring, updated incrementally from batches of newly loaded scorings."""

from __future__ import annotations

from collections.abc import Sequence
from datetime import date
from itertools import pairwise

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from lotgauge.operators.scores import (
    RECENCY_ORDER,
    SCORING_COLUMNS,
    latest_scorings,
    parse_scorings,
)
from lotgauge.sources.batches import BatchTable
from lotgauge.sources.scratch import TRIAL_RUN, resolve_output_dir
from lotgauge.sources.tables import read_table

LOAD_CUTOFFS = (date(2026, 6, 1), date(2026, 7, 1))


def build_batch_filters(cutoffs: Sequence[date]) -> list[Column]:
    """Build filters that split scorings by ``load_ts`` at midnight of each cutoff. The last one also matches nulls."""
    load_ts = F.col("load_ts")
    boundaries = [F.lit(cutoff).cast("timestamp_ntz") for cutoff in sorted(cutoffs)]
    range_filters = [
        (load_ts >= start) & (load_ts < end) for start, end in pairwise(boundaries)
    ]
    return [
        load_ts < boundaries[0],
        *range_filters,
        (load_ts >= boundaries[-1]) | load_ts.isNull(),
    ]


class LatestScoringsTable:
    """Each lot's latest scoring and the batch that first loaded it, stored in ``<output_dir>/latest_scorings``."""

    def __init__(self, spark: SparkSession, output_dir: str):
        self.table = BatchTable(spark, output_dir, "latest_scorings", self._winners)

    def upsert(self, score_batch: DataFrame, batch_nbr: int) -> None:
        """Upsert a batch of raw scorings without reading any other data.

        Batches before the last stored one are complete and are skipped. The last may have new rows, so it is reprocessed.
        """
        last_batch_nbr = self.table.last_batch()
        if last_batch_nbr is None or batch_nbr >= last_batch_nbr:
            latest = latest_scorings(parse_scorings(score_batch))
            self.table.write(
                latest.withColumn("batch_nbr", F.lit(batch_nbr)), batch_nbr
            )

    @staticmethod
    def _winners(scorings: DataFrame) -> DataFrame:
        """Return the latest scoring per lot regardless of load time, breaking ties by the earliest batch."""
        latest_struct = F.max(
            F.struct(*RECENCY_ORDER, (-F.col("batch_nbr")).alias("earliness"))
        )
        latest_per_lot = (
            scorings.groupBy("lot_nbr")
            .agg(latest_struct.alias("winner"))
            .select("lot_nbr", "winner.*")
        )
        return latest_per_lot.selectExpr(
            "lot_nbr", *RECENCY_ORDER, "-earliness AS batch_nbr"
        )


def latest_score_upsert(
    spark: SparkSession,
    data_dir: str,
    output_dir: str = TRIAL_RUN,
    cutoffs: Sequence[date] = LOAD_CUTOFFS,
) -> DataFrame:
    """Upsert each load batch into the stored table of latest scorings, and return the result."""
    score_fact = read_table(spark, data_dir, "score_fact")
    target = LatestScoringsTable(spark, resolve_output_dir(spark, output_dir))
    for batch_nbr, batch_filter in enumerate(build_batch_filters(cutoffs), start=1):
        target.upsert(score_fact.filter(batch_filter), batch_nbr)
    return target.table.read().selectExpr(*SCORING_COLUMNS, "batch_nbr")
