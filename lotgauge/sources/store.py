"""Result storage with atomic, manifest-based commits.

Overwriting a Parquet directory in place exposes partial data if the job fails. Instead, a store consists of named
parts, such as one per run date, month or batch. Each part is written to its own directory and becomes visible only
when a new manifest references it::

    <output_dir>/<name>/parts/<label>.<token>/
    <output_dir>/<name>/manifests/<version>.json

An interrupted job leaves an orphaned directory, and the next run needs no cleanup. Nothing is deleted:
``unused_folders`` lists what storage lifecycle rules may reclaim. Concurrent writers are not supported.
"""

from __future__ import annotations

import json
import uuid
from collections.abc import Iterable, Mapping
from typing import Any, NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.types import StructType

from lotgauge.sources.files import Folder

_PART_COLUMN = "part"


def _manifest_name(version: int) -> str:
    return f"manifests/{version:010d}.json"


class StagedParts(NamedTuple):
    """Written but uncommitted parts. ``parts`` maps each name to its directory, or to None for an empty part."""

    parts: Mapping[str, str | None]
    schema: StructType | None = None


class Store:
    """A collection of named parts under ``<output_dir>/<name>``. The constructor performs no writes."""

    def __init__(self, spark: SparkSession, output_dir: str, name: str):
        if not output_dir:
            raise ValueError(
                "An output location is required: pass a folder or URI that all executors can reach."
            )
        self._spark = spark
        self._root = Folder(spark, f"{output_dir}/{name}")
        self._version = 0

    def exists(self) -> bool:
        return self._manifest()["version"] > 0

    def names(self) -> list[str]:
        """List the committed part names, from least to most recently written."""
        return list(self._manifest()["parts"])

    def notes(self) -> dict[str, Any]:
        """Return the metadata that writers have attached to their commits."""
        return self._manifest()["notes"]

    def location(self, name: str) -> str:
        """Return the directory of a committed part."""
        return self._folders(self._manifest(), [name])[0]

    def commit(
        self,
        staged: StagedParts,
        drop: Iterable[str] = (),
        notes: Mapping[str, Any] | None = None,
    ) -> None:
        """Atomically commit the staged parts, replacing any with the same names and removing those in ``drop``."""
        current = self._manifest()
        removed_names = {*drop, *staged.parts}
        retained_parts = {
            name: folder
            for name, folder in current["parts"].items()
            if name not in removed_names
        }
        manifest = {
            "version": current["version"] + 1,
            "schema": staged.schema.jsonValue() if staged.schema else current["schema"],
            "parts": {**retained_parts, **staged.parts},
            "notes": {**current["notes"], **(notes or {})},
        }
        self._root.create_text(
            _manifest_name(manifest["version"]), json.dumps(manifest, indent=1)
        )

    def drop(self, names: Iterable[str]) -> None:
        """Remove the named parts from the manifest, ignoring any that do not exist."""
        if existing_names := set(names) & set(self.names()):
            self.commit(StagedParts({}), drop=existing_names)

    def unused_folders(self) -> list[str]:
        """List directories holding only replaced, dropped or uncommitted parts. Do not call while a job is writing."""
        referenced = {
            folder.split("/")[1]
            for folder in self._manifest()["parts"].values()
            if folder
        }
        return [
            self._root.path(f"parts/{name}")
            for name in self._root.names("parts")
            if name not in referenced
        ]

    def _manifest(self) -> dict[str, Any]:
        """Load the latest manifest, probing forward from the last known version to avoid relisting a long history."""
        if not self._version:
            names = (
                name for name in self._root.names("manifests") if name.endswith(".json")
            )
            self._version = max(
                (int(name.removesuffix(".json")) for name in names), default=0
            )
        while self._root.exists(_manifest_name(self._version + 1)):
            self._version += 1
        if not self._version:
            return {"version": 0, "schema": None, "parts": {}, "notes": {}}
        return json.loads(self._root.read_text(_manifest_name(self._version)))

    def _folders(self, manifest: dict[str, Any], names: Iterable[str]) -> list[str]:
        folders = []
        for name in names:
            if name not in manifest["parts"]:
                raise FileNotFoundError(f"{self._root.uri} holds nothing named {name}")
            if folder := manifest["parts"][name]:
                folders.append(self._place(name, folder))
        return folders

    def _place(self, name: str, folder: str) -> str:
        return self._root.path(folder)

    @staticmethod
    def _new_folder(label: str) -> str:
        return f"parts/{label}.{uuid.uuid4().hex}"


class StoredTable(Store):
    """A store whose parts share a single table schema."""

    def __init__(
        self,
        spark: SparkSession,
        output_dir: str,
        name: str,
        file_format: str = "parquet",
        **options: str,
    ):
        super().__init__(spark, output_dir, name)
        self._format = {"format": file_format, **options}

    def read(self, names: Iterable[str] | None = None) -> DataFrame:
        """Read a snapshot of the named parts, or all parts by default. Later commits do not affect the DataFrame."""
        manifest = self._manifest()
        if manifest["schema"] is None:
            raise FileNotFoundError(f"Nothing has been stored in {self._root.uri}")
        folders = self._folders(manifest, manifest["parts"] if names is None else names)
        reader = self._spark.read.schema(StructType.fromJson(manifest["schema"]))
        return reader.load(folders, **self._format)

    def stage(self, df: DataFrame, name: str) -> StagedParts:
        """Write ``df`` as a single uncommitted part."""
        folder = self._new_folder(name)
        df.write.save(self._root.path(folder), **self._format)
        return StagedParts({name: folder}, df.schema)

    def stage_by_date(
        self, df: DataFrame, date_expr: Column, covering: Iterable[str] = ()
    ) -> StagedParts:
        """Stage one part per value of ``date_expr``. Dates in ``covering`` that have no rows become empty parts."""
        folder = self._new_folder("dated")
        # Rebalance so that small partitions produce a single file and large ones are split across tasks.
        partitioned_df = df.withColumn(_PART_COLUMN, date_expr).hint(
            "rebalance", _PART_COLUMN
        )
        partitioned_df.write.partitionBy(_PART_COLUMN).save(
            self._root.path(folder), **self._format
        )
        prefix = f"{_PART_COLUMN}="
        written_parts = {
            name.removeprefix(prefix): f"{folder}/{name}"
            for name in self._root.names(folder)
            if name.startswith(prefix)
        }
        return StagedParts({**dict.fromkeys(covering), **written_parts}, df.schema)

    def put(self, df: DataFrame, name: str) -> None:
        """Write and commit a part, replacing any existing part with the same name."""
        self.commit(self.stage(df, name))

    def replace(self, df: DataFrame) -> None:
        """Overwrite the entire table. ``df`` may be derived from the table itself."""
        self.commit(self.stage(df, "all"), drop=self.names())


class PublishedTable(StoredTable):
    """A stored table readable without this library: each part is plain Parquet in ``<output_dir>/<name>/<part>``.

    Parts are staged under ``<output_dir>/_history/<name>`` and moved into place once complete. Replaced and dropped
    parts are moved back there and retained, so readers see each current row exactly once. If the job fails between
    the two moves, the part is missing until the job is rerun.
    """

    def __init__(self, spark: SparkSession, output_dir: str, name: str):
        super().__init__(spark, output_dir, f"_history/{name}")
        self._shown = Folder(spark, f"{output_dir}/{name}")

    def commit(
        self,
        staged: StagedParts,
        drop: Iterable[str] = (),
        notes: Mapping[str, Any] | None = None,
    ) -> None:
        drop, parts = list(drop), dict(staged.parts)
        for name in [name for name, folder in parts.items() if not folder]:
            # Write a zero-row file for each empty part so that readers can infer the schema.
            parts |= self.stage(
                self._spark.read.schema(staged.schema).parquet(), name
            ).parts
        for name in dict.fromkeys([*drop, *parts]):
            if self._shown.exists(name):
                self._shown.move(name, self._root, self._new_folder(name))
            if name in parts:
                self._root.move(parts[name], self._shown, name)
        super().commit(StagedParts(parts, staged.schema), drop, notes)

    def _place(self, name: str, folder: str) -> str:
        return self._shown.path(name)


class TextStore(Store):
    """A store whose parts each hold one small text file."""

    def __init__(self, spark: SparkSession, output_dir: str, name: str, file_name: str):
        super().__init__(spark, output_dir, name)
        self._file_name = file_name

    def read(self, name: str) -> str:
        return Folder(self._spark, self.location(name)).read_text(self._file_name)

    def put(self, text: str, name: str) -> None:
        """Write and commit a text file, replacing any existing part with the same name."""
        folder = self._new_folder(name)
        self._root.create_text(f"{folder}/{self._file_name}", text)
        self.commit(StagedParts({name: folder}))
