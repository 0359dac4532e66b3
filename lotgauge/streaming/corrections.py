"""Apply a stream of lot updates that may be duplicated or out of order."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter

from lotgauge.operators.sales import add_sale_columns
from lotgauge.operators.updates import is_valid_update
from lotgauge.sources.batches import BatchLog, BatchTable
from lotgauge.sources.scratch import TRIAL_RUN, resolve_output_dir
from lotgauge.sources.tables import stream_table
from lotgauge.streaming.sinks import run_available_now, build_foreach_batch_writer

_SALE_COLUMNS = ("inv_dt", "price", "quote")


class LotUpdateMerger:
    """Merges each lot's latest valid update into ``lots``. Deletes leave tombstones that stale upserts cannot undo."""

    def __init__(self, spark: SparkSession, output_dir: str):
        self.lots = BatchTable(spark, output_dir, "corrected_lots", self._last_per_lot)
        self._applied = BatchLog(
            spark, output_dir, "applied_updates", ordered_by="update_id"
        )

    def writer(self, update_stream: DataFrame) -> DataStreamWriter:
        """Build the stream writer without starting it."""
        updates = add_sale_columns(update_stream.filter(is_valid_update())).selectExpr(
            "update_id",
            "lot_nbr",
            "changed_at",
            "op = 'delete' AS deleted",
            *(f"if(op = 'delete', NULL, {name}) AS {name}" for name in _SALE_COLUMNS),
        )
        return build_foreach_batch_writer(updates, self._apply, self.lots)

    def _apply(self, batch_df: DataFrame, batch_id: int) -> None:
        already_applied = self._applied.earlier_near(batch_df, batch_id)
        self._applied.write(
            batch_df.distinct().join(already_applied, "update_id", "left_anti"),
            batch_id,
        )
        new_updates = self._applied.read_batch(batch_id).withColumn("updates", F.lit(1))
        self.lots.write(self._last_per_lot(new_updates), batch_id)

    @staticmethod
    def _last_per_lot(df: DataFrame) -> DataFrame:
        latest = F.max_by(
            F.struct("update_id", "changed_at", "deleted", *_SALE_COLUMNS),
            F.struct("changed_at", "update_id"),
        )
        lots = df.groupBy("lot_nbr").agg(
            latest.alias("last"), F.sum("updates").alias("updates")
        )
        return lots.select("lot_nbr", "last.*", "updates")


def stream_lot_updates(
    spark: SparkSession, data_dir: str, output_dir: str = TRIAL_RUN
) -> DataFrame:
    """Maintain each updated lot's current sale or tombstone, along with its update count."""
    merger = LotUpdateMerger(spark, resolve_output_dir(spark, output_dir))
    run_available_now(merger.writer(stream_table(spark, data_dir, "lot_updates")))
    return merger.lots.read()
