"""Stored tables that are written incrementally in batches.

Each batch writes its own rows and a manifest with one entry per part. A table with a ``fold`` merge function is also
fully compacted once every ``MAX_PARTS`` batches.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lotgauge.sources.store import StagedParts, StoredTable

# Number of parts that triggers compaction for a table with a merge function.
MAX_PARTS = 16


class BatchTable:
    """A stored table with one part per batch ID.

    Writes are idempotent: an interrupted batch is retried with the same ID and replaces any part left by the previous
    attempt, so no rows are lost or duplicated.

    Without the ``fold`` merge function, batches are appended. With it, they are upserted: each part holds one row per
    affected key, and ``fold`` merges any number of parts into one row per key, preserving the schema.
    """

    def __init__(
        self,
        spark: SparkSession,
        output_dir: str,
        name: str,
        fold: Callable[[DataFrame], DataFrame] | None = None,
        max_parts: int = MAX_PARTS,
    ):
        self._table = StoredTable(spark, output_dir, name)
        self._fold = fold
        self._max_parts = max_parts
        self.checkpoint = f"{output_dir}/{name}/checkpoint"

    def last_batch(self) -> int | None:
        """Return the latest batch ID, if any. The ID is committed atomically with the batch's rows."""
        return max(self._batches(), default=None)

    def write(self, df: DataFrame, batch_id: int) -> None:
        """Write the next batch, or overwrite the latest batch on retry."""
        previous_parts = self._names_before(batch_id)
        # Compact only previous batches so that the current one can always be retried.
        if self._fold and len(previous_parts) >= self._max_parts:
            self._table.commit(
                self._table.stage(
                    self._fold(self._table.read(previous_parts)), previous_parts[-1]
                ),
                drop=previous_parts,
            )
        self._table.put(df, f"batch-{batch_id}")

    def read(self, folded: bool = True) -> DataFrame:
        """Read the table as of the latest committed batch.

        Callers that need only a few keys can pass ``folded=False`` to defer merging until after filtering.
        """
        df = self._table.read()
        return (
            self._fold(df) if folded and self._fold and self.last_batch() != 0 else df
        )

    def read_batch(self, batch_id: int) -> DataFrame:
        return self._table.read([f"batch-{batch_id}"])

    def _batches(self) -> list[int]:
        return sorted(int(name.removeprefix("batch-")) for name in self._table.names())

    def _names_before(self, batch_id: int) -> list[str]:
        committed_ids = self._batches()
        if committed_ids and committed_ids[-1] > batch_id:
            raise RuntimeError(
                f"Batch {batch_id} cannot follow batch {committed_ids[-1]}. Was {self.checkpoint} lost?"
            )
        return [
            f"batch-{committed_id}"
            for committed_id in committed_ids
            if committed_id < batch_id
        ]


class BatchLog(BatchTable):
    """An append-only table with per-batch min/max statistics on an integer column, such as a day or log offset.

    Rows arrive roughly ordered by that column, so lookups for a new batch can skip most previous batches.
    """

    def __init__(
        self, spark: SparkSession, output_dir: str, name: str, ordered_by: str
    ):
        super().__init__(spark, output_dir, name)
        self._column = F.col(ordered_by)

    def write(self, df: DataFrame, batch_id: int) -> None:
        super().write(df, batch_id)
        self._table.commit(
            StagedParts({}),
            notes={f"batch-{batch_id}": self._range(self.read_batch(batch_id))},
        )

    def earlier_near(self, df: DataFrame, batch_id: int, reach: int = 0) -> DataFrame:
        """Return rows from previous batches within the min/max range of ``df``, extended by ``reach`` on each side."""
        previous_parts = self._names_before(batch_id)
        batch_range = self._range(df) if previous_parts else None
        if not batch_range:
            return df.filter(F.lit(False))
        lower = batch_range[0] - reach
        upper = batch_range[1] + reach
        ranges = self._table.notes()
        overlapping_parts = [
            name
            for name in previous_parts
            if ranges[name] and ranges[name][0] <= upper and lower <= ranges[name][1]
        ]
        return self._table.read(overlapping_parts).filter(
            self._column.between(lower, upper)
        )

    def _range(self, df: DataFrame) -> tuple[int, int] | None:
        min_value, max_value = df.agg(F.min(self._column), F.max(self._column)).first()
        return None if min_value is None else (min_value, max_value)
