"""Ingest scorings exactly once, despite duplicate or late delivery."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter

from lotgauge.operators.scores import SCORING_COLUMNS, parse_scorings
from lotgauge.sources.batches import BatchLog
from lotgauge.sources.scratch import TRIAL_RUN, cached, resolve_output_dir
from lotgauge.sources.tables import stream_table
from lotgauge.streaming.sinks import run_available_now, build_foreach_batch_writer

# Deduplicate on a SHA-256 digest of the model version and response, so the raw text need not be stored.
_DEDUP_KEYS = ["lot_nbr", "crt_dt", "digest"]
_DIGEST_SQL = """unhex(sha2(concat(
    coalesce(concat(octet_length(lids_version), ':', lids_version), '-'),
    coalesce(concat(':', output_details_json), '-')
), 256))"""


class ScoreIngest:
    """Appends new scorings to ``estimates``. Those without an estimate go to ``quarantine`` with their raw response."""

    def __init__(self, spark: SparkSession, output_dir: str):
        self.estimates = BatchLog(spark, output_dir, "estimates", ordered_by="day_nbr")
        self.quarantine = BatchLog(
            spark, output_dir, "quarantined_scorings", ordered_by="day_nbr"
        )

    def writer(self, score_stream: DataFrame) -> DataStreamWriter:
        """Build the stream writer without starting it."""
        scorings = parse_scorings(score_stream.drop("load_ts")).withColumns(
            {
                "day_nbr": F.expr("unix_date(date(crt_dt))"),
                "digest": F.expr(_DIGEST_SQL),
                "output_details_json": F.when(
                    F.isnull("estimate"), F.col("output_details_json")
                ),
            }
        )
        return build_foreach_batch_writer(scorings, self._append, self.estimates)

    def _append(self, batch_df: DataFrame, batch_id: int) -> None:
        with cached(batch_df) as scorings:
            scorings_by_table = {
                self.estimates: scorings.filter("estimate IS NOT NULL").drop(
                    "output_details_json"
                ),
                self.quarantine: scorings.filter("estimate IS NULL").drop("estimate"),
            }
            for table, df in scorings_by_table.items():
                new_scorings = df.distinct().join(
                    table.earlier_near(df, batch_id), _DEDUP_KEYS, "left_anti"
                )
                table.write(new_scorings, batch_id)


def stream_score_ingest(
    spark: SparkSession, data_dir: str, output_dir: str = TRIAL_RUN
) -> DataFrame:
    """Ingest streaming scorings: deduplicate, parse estimates and quarantine responses without an estimate."""
    ingest = ScoreIngest(spark, resolve_output_dir(spark, output_dir))
    run_available_now(ingest.writer(stream_table(spark, data_dir, "score_fact")))
    return ingest.estimates.read().selectExpr(*SCORING_COLUMNS)
