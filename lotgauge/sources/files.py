"""Small text file I/O and directory listings on any file system accessible to the Spark session."""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F


class Folder:
    """A directory identified by a path or URI. Its operations never overwrite or delete data."""

    def __init__(self, spark: SparkSession, uri: str):
        self.uri = uri
        self._path_class = spark._jvm.org.apache.hadoop.fs.Path
        self._fs = self._path_class(self.uri).getFileSystem(
            spark._jsc.hadoopConfiguration()
        )

    def path(self, name: str) -> str:
        return f"{self.uri}/{name}"

    def full_uri(self) -> str:
        """Return the fully qualified URI, as it appears in Spark file paths."""
        return self._fs.makeQualified(self._path_class(self.uri)).toString()

    def exists(self, name: str) -> bool:
        return self._fs.exists(self._hadoop_path(name))

    def names(self, subdir: str) -> list[str]:
        """Return the sorted entry names in a subdirectory, or an empty list if it does not exist."""
        if not self.exists(subdir):
            return []
        return sorted(
            status.getPath().getName()
            for status in self._fs.listStatus(self._hadoop_path(subdir))
        )

    def read_text(self, name: str) -> str:
        stream = self._fs.open(self._hadoop_path(name))
        try:
            return bytes(stream.readAllBytes()).decode()
        finally:
            stream.close()

    def create_text(self, name: str, text: str) -> None:
        """Create a text file atomically. Raises ``FileExistsError`` if it already exists."""
        target_path = self._hadoop_path(name)
        temp_path = self._path_class(
            target_path.getParent(), f"_draft-{uuid.uuid4().hex}"
        )
        stream = self._fs.create(temp_path, False)
        try:
            stream.write(text.encode())
        finally:
            stream.close()
        if self.exists(name) or not self._fs.rename(temp_path, target_path):
            raise FileExistsError(f"{self.path(name)} was created by another writer")

    def move(self, name: str, target_folder: Folder, new_name: str) -> None:
        """Move a subdirectory within the same file system. Raises ``OSError`` if the destination exists."""
        target_path = target_folder._hadoop_path(new_name)
        self._fs.mkdirs(target_path.getParent())
        if target_folder.exists(new_name) or not self._fs.rename(
            self._hadoop_path(name), target_path
        ):
            raise OSError(
                f"{self.path(name)} could not be moved to {target_folder.path(new_name)}"
            )

    def _hadoop_path(self, name: str):
        return self._path_class(self.path(name))


def list_report_files(spark: SparkSession, store_dir: str) -> DataFrame:
    """List the non-empty files in a store with one directory per job, without opening them.

    The result has the ``report_files`` schema.
    """
    files_df = (
        spark.read.format("binaryFile")
        .option("recursiveFileLookup", "true")
        .load(store_dir)
    )
    relative_path = F.substr(
        "path", F.lit(len(Folder(spark, store_dir).full_uri().rstrip("/")) + 2)
    )
    path_parts = F.split(relative_path, "/", 2)
    listing_df = files_df.select(
        F.xxhash64(relative_path).alias("file_id"),
        path_parts[0].alias("job_name"),
        F.get(path_parts, 1).alias("file_name"),
        F.convert_timezone(
            None, F.lit("UTC"), F.col("modificationTime").cast("timestamp_ntz")
        ).alias("updated_at"),
        F.col("length").alias("size_bytes"),
    )
    return listing_df.dropna(subset="file_name")
