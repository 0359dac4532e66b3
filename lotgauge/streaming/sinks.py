"""Write micro-batches to stored tables exactly once."""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter

from lotgauge.sources.batches import BatchTable


class RunningTotals:
    """Upserts the changed rows of a streaming aggregation into a stored table after each micro-batch."""

    def __init__(
        self, spark: SparkSession, output_dir: str, name: str, keys: Sequence[str]
    ):
        self._keys = keys
        self._table = BatchTable(spark, output_dir, name, self._newest)

    def writer(self, aggregates: DataFrame) -> DataStreamWriter:
        """Build, without starting, a writer that syncs the table with ``aggregates``, which has one row per key."""
        return build_foreach_batch_writer(
            aggregates, self._upsert, self._table
        ).outputMode("update")

    def read(self) -> DataFrame:
        return self._table.read().drop("batch_id")

    def _upsert(self, batch_df: DataFrame, batch_id: int) -> None:
        self._table.write(
            batch_df.withColumn("batch_id", F.lit(batch_id).cast("bigint")), batch_id
        )

    def _newest(self, df: DataFrame) -> DataFrame:
        values = F.struct(*(name for name in df.columns if name not in self._keys))
        latest = df.groupBy(*self._keys).agg(
            F.max_by(values, "batch_id").alias("newest")
        )
        return latest.select(*self._keys, "newest.*")


def build_foreach_batch_writer(
    stream: DataFrame,
    process_batch: Callable[[DataFrame, int], None],
    table: BatchTable,
) -> DataStreamWriter:
    """Build, without starting, a writer that calls ``process_batch`` per batch and checkpoints alongside ``table``."""
    return stream.writeStream.foreachBatch(process_batch).option(
        "checkpointLocation", table.checkpoint
    )


def run_available_now(writer: DataStreamWriter) -> None:
    """Process all available input, then stop. To run continuously, start the writer with a different trigger."""
    query = writer.trigger(availableNow=True).start()
    try:
        query.awaitTermination()
    finally:
        query.stop()
