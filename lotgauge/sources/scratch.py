"""Scratch storage for intermediate results that must survive executor loss."""

from __future__ import annotations

import uuid
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession

# Sentinel output directory for a trial run: the job writes to a new scratch directory instead.
TRIAL_RUN = "<trial run>"

_SMALL_ROW_GROUP_OPTIONS = {
    "parquet.block.size": str(2**23),
    "parquet.page.size.row.check.min": "1",
}


def new_scratch_path(spark: SparkSession, prefix: str) -> str:
    """A new path under the shared folder that the cluster names in ``spark.checkpoint.dir``.

    A session on one machine may leave that unset, and then uses a folder in its warehouse.
    """
    sc = spark.sparkContext
    scratch_dir = spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    if not scratch_dir and sc.master.partition("[")[0] == "local":
        scratch_dir = (
            f"{spark.conf.get('spark.sql.warehouse.dir').rstrip('/')}/_scratch"
        )
    if not scratch_dir:
        raise ValueError(
            "Set spark.checkpoint.dir to a folder that all executors can reach."
        )
    return f"{scratch_dir.rstrip('/')}/{prefix}-{uuid.uuid4().hex}"


def resolve_output_dir(spark: SparkSession, output_dir: str | None) -> str:
    """Return ``output_dir``, or a new scratch path for ``TRIAL_RUN``. Raises ``ValueError`` if it is unset."""
    if not output_dir:
        raise ValueError(
            "An output location is required: pass a folder or URI that all executors can reach."
        )
    return new_scratch_path(spark, "output") if output_dir == TRIAL_RUN else output_dir


def materialize(rows: DataFrame, *, large_rows: bool = False) -> DataFrame:
    """Write a DataFrame to scratch storage and read it back, computing it once and truncating its lineage.

    Set ``large_rows`` for megabyte-sized rows, since Parquet otherwise buffers 100 rows in memory at a time.
    """
    path = new_scratch_path(rows.sparkSession, "table")
    rows.write.options(**_SMALL_ROW_GROUP_OPTIONS if large_rows else {}).parquet(path)
    return rows.sparkSession.read.schema(rows.schema).parquet(path)


@contextmanager
def cached(rows: DataFrame) -> Iterator[DataFrame]:
    """Cache a DataFrame for reuse across actions and unpersist it on exit. Lost partitions are recomputed."""
    rows.persist()
    try:
        yield rows
    finally:
        rows.unpersist()
