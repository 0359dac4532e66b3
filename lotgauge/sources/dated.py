"""A plain date-partitioned Parquet table, readable by any tool and updated by overwriting whole partitions."""

from __future__ import annotations

import uuid
from collections.abc import Collection
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from lotgauge.sources.files import Folder

PARQUET_SUFFIX = ".parquet"


class DatePartitionedTable:
    """A table at ``<parent_dir>/<name>/<column>=<date>/*.parquet``, partitioned by the first column of ``schema``.

    The directory layout alone defines the table's contents. Replaced files are retained outside the table, under
    ``<parent_dir>/_history``. Concurrent writers are not supported.
    """

    def __init__(self, spark: SparkSession, parent_dir: str, name: str, schema: str):
        self.uri = f"{parent_dir}/{name}"
        self._spark = spark
        self._schema = StructType.fromDDL(schema)
        self._column = self._schema.names[0]
        self._shown = Folder(spark, self.uri)
        self._history = Folder(spark, f"{parent_dir}/_history/{name}")

    def dates(self) -> list[date]:
        """List the dates of all written partitions, including empty ones."""
        prefix = f"{self._column}="
        partition_dirs = (
            name for name in self._shown.names("") if name.startswith(prefix)
        )
        return [
            date.fromisoformat(name.removeprefix(prefix)) for name in partition_dirs
        ]

    def read(self) -> DataFrame:
        """Read the table's ``.parquet`` files, ignoring others. The result is empty if nothing has been written."""
        reader = self._spark.read.schema(self._schema).option(
            "pathGlobFilter", f"*{PARQUET_SUFFIX}"
        )
        return reader.parquet(*self._paths()).select(*self._schema.names)

    def files(self) -> DataFrame:
        """List the current data files with their partition date, ``file_path`` and ``written_at``.

        No files are opened. Zero-byte files, such as uploads that just started, are not valid Parquet and are skipped.
        """
        listing_df = (
            self._spark.read.format("binaryFile")
            .option("pathGlobFilter", f"*{PARQUET_SUFFIX}")
            .load(self._paths())
        )
        # Spark discovers the partition column only if at least one partition contains a file.
        date_expr = f"date({self._column if self._column in listing_df.columns else 'NULL'}) AS {self._column}"
        files_df = listing_df.selectExpr(
            date_expr,
            "_metadata.file_path",
            "_metadata.file_modification_time AS written_at",
        )
        return files_df.dropna(subset=self._column)

    def replace(self, df: DataFrame, dates: Collection[date]) -> None:
        """Overwrite the partitions for ``dates`` with the matching rows of ``df``, leaving other partitions untouched.

        Dynamic partition overwrite stages the new files and moves each partition into place atomically. On its own,
        it would delete the old files and skip dates that no longer have rows, so existing partitions are first moved
        to the history directory and restored if the write fails. They are unavailable until the write completes, so
        ``df`` should already be materialized. Empty partitions get a zero-row file to record their write time.
        """
        write_id = uuid.uuid4().hex
        partition_dirs = [f"{self._column}={day}" for day in set(dates)]
        existing_dirs = [
            partition_dir
            for partition_dir in partition_dirs
            if self._shown.exists(partition_dir)
        ]
        output_df = df.filter(F.col(self._column).isin(list(dates))).to(self._schema)
        try:
            for partition_dir in existing_dirs:
                self._shown.move(
                    partition_dir, self._history, f"{write_id}/{partition_dir}"
                )
            writer = output_df.write.mode("overwrite").option(
                "partitionOverwriteMode", "dynamic"
            )
            writer.partitionBy(self._column).parquet(self.uri)
        except Exception:
            for partition_dir in existing_dirs:
                if not self._shown.exists(partition_dir):
                    self._history.move(
                        f"{write_id}/{partition_dir}", self._shown, partition_dir
                    )
            raise
        for partition_dir in partition_dirs:
            if not self._shown.exists(partition_dir):
                self._spark.read.schema(self._schema[1:]).parquet().write.parquet(
                    self._shown.path(partition_dir)
                )

    def _paths(self) -> list[str]:
        return [self.uri] if self._shown.exists("") else []
