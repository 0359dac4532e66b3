"""Lloyd's k-means on integer vectors, sharded by dimension.

Vectors are split into row blocks, and each block into tiles of a few columns. Tiles covering the same columns form a
shard. Squared distance is a sum over columns, so a tile needs only its shard's slice of the centroids, and no task
ever holds a full vector or centroid, regardless of dimensionality. In each iteration:

1. each tile computes partial distances from its rows to its centroid slice;
2. ``reduceByKey`` sums the partial distances per block, and each row is assigned to the nearest cluster;
3. assignments are joined back to the tiles without reshuffling the tiles, and each shard recomputes its slice.

All arithmetic is on integers, so the result is independent of sharding, partitioning and row order.
Work is keyed by block and shard, never by cluster, so imbalanced clusters do not cause skew.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark import RDD, Broadcast, StorageLevel
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lotgauge.llm.text import to_list_array
from lotgauge.llm.vectors import vectors_to_matrix
from lotgauge.operators.reshape import create_local_df
from lotgauge.sources.scratch import materialize

# Maximum entries per block (or its centroid distance matrix), and per task (across all its tiles or distances).
_BLOCK_ENTRIES = 2**19
_TASK_ENTRIES = 2**23


class Clustering(NamedTuple):
    """Final ``centroids``, number of ``rounds`` that moved them, and each vector's id, ``cluster`` and ``distance``."""

    centroids: np.ndarray
    rounds: int
    assignments: DataFrame

    def clusters(self) -> DataFrame:
        """Return one row per ``cluster`` with its ``centroid``, number of ``vectors`` and total distance (``inertia``).

        ``prototype`` and ``outlier`` are the ids of the vectors nearest to and farthest from the centroid, with ties
        broken by the smaller id; both are null for an empty cluster. A saved table can warm-start another run via
        ``collect_centroids``. Each task shuffles one row per cluster, regardless of cluster size.
        """
        vector_id = F.col(self.assignments.columns[0]).alias("id")
        distance = F.col("distance")
        cluster_stats = self.assignments.groupBy("cluster").agg(
            F.count("*").alias("vectors"),
            F.sum(distance.cast("decimal(28,0)")).alias("inertia"),
            F.min(F.struct(distance, vector_id))["id"].alias("prototype"),
            F.min(F.struct(-distance, vector_id))["id"].alias("outlier"),
        )
        centroid_rows = enumerate(self.centroids.tolist())
        centroids = create_local_df(
            self.assignments.sparkSession,
            centroid_rows,
            "cluster int, centroid array<long>",
        )
        return centroids.join(cluster_stats, "cluster", "left").fillna(
            0, ["vectors", "inertia"]
        )


def collect_centroids(clusters: DataFrame) -> list[list[int]]:
    """Collect ``initial`` centroids from a ``Clustering.clusters`` table, to resume or (with zero rounds) to assign."""
    return [
        centroid
        for _, centroid in sorted(clusters.select("cluster", "centroid").collect())
    ]


def cluster_vectors(
    df: DataFrame,
    initial: Sequence[Sequence[int]],
    rounds: int = 10,
    column: str = "vector",
    id_column: str = "vec_id",
    shard_columns: int = 32,
) -> Clustering:
    """Run up to ``rounds`` k-means iterations from the ``initial`` centroids, then compute the final assignments.

    Each vector is assigned to the nearest centroid by squared distance, with ties broken by the lower index. Each
    centroid is updated to the floor of its cluster's mean, or left unchanged if the cluster is empty. Iteration stops
    early only when no centroid changes.

    ``column`` holds integer arrays, as produced by ``fixed_point``. Vectors that are null, contain a null or differ in
    length from the centroids are dropped. Duplicate vectors and ids, including null ids, are all counted and retained.
    Empty input or no centroids yields no rows. Other columns are ignored. Raises ``ValueError`` if values are large
    enough that a distance or sum could overflow a long.
    """
    centroids = np.array(initial, np.int64, ndmin=2)
    blocks = materialize(
        _build_blocks(df.select(id_column, column), *centroids.shape, shard_columns),
        large_rows=True,
    )
    count, min_val, max_val, num_writers = blocks.agg(
        F.sum("count"), F.min("least"), F.max("greatest"), F.max("writer") + 1
    ).first()
    if not count or not centroids.size:
        template_df = df.select(
            id_column,
            F.lit(0).alias("cluster"),
            F.lit(0).cast("long").alias("distance"),
        )
        return Clustering(
            centroids[: len(initial)], 0, template_df.filter(F.lit(False))
        )
    min_val = min(min_val, int(centroids.min()))
    max_val = max(max_val, int(centroids.max()))
    if (
        max(
            centroids.shape[1] * (max_val - min_val) ** 2,
            count * max(max_val, -min_val),
        )
        >= 2**63
    ):
        raise ValueError(
            f"Entries from {min_val} to {max_val} are too large for exact distances. Use a smaller scale."
        )

    blocks = blocks.withColumn("block", F.col("place") * num_writers + F.col("writer"))
    slices = _split_by_shard(centroids, shard_columns)
    shards = _ShardedTiles(
        blocks, len(slices), count * max(shard_columns, len(centroids))
    )
    try:
        iterations = 0
        while iterations < rounds and not all(
            map(np.array_equal, slices, new_slices := shards.updated(slices))
        ):
            slices, iterations = new_slices, iterations + 1
        assignments = shards.stored_assignments(slices)
    finally:
        shards.release()
    per_vector = F.inline(
        F.arrays_zip(F.col("ids").alias(id_column), "cluster", "distance")
    )
    return Clustering(
        np.hstack(slices),
        iterations,
        blocks.join(assignments, "block").select(per_vector),
    )


class _ShardedTiles:
    """Cached tiles, keyed by ``block * num_shards + shard`` so that each partition holds tiles from a single shard.

    Their lineage starts at a materialized table and does not grow across iterations, so recovering from executor loss
    costs one read of that table.
    """

    def __init__(self, blocks: DataFrame, num_shards: int, entries_per_shard: int):
        self._spark = blocks.sparkSession
        self._shards = num_shards
        sc = self._spark.sparkContext
        self._tasks_per_shard = max(
            -(-entries_per_shard // _TASK_ENTRIES), sc.defaultParallelism // num_shards
        )
        tiles = blocks.select(
            "block", "count", "kind", F.posexplode("tiles").alias("shard", "cells")
        )

        def to_keyed_tile(row) -> tuple[int, np.ndarray]:
            return row.block * num_shards + row.shard, np.frombuffer(
                row.cells, row.kind
            ).reshape(row["count"], -1)

        self._tiles = tiles.rdd.map(to_keyed_tile).partitionBy(
            self._tasks_per_shard * num_shards
        )
        self._tiles.persist(StorageLevel.MEMORY_AND_DISK)

    def updated(self, slices: list[np.ndarray]) -> list[np.ndarray]:
        """Run one iteration and return the updated centroid slices."""
        num_shards = self._shards
        broadcasts = self._sent(slices)

        def replicate_to_tiles(
            item: tuple[int, tuple[np.ndarray, np.ndarray]],
        ) -> list[tuple[int, np.ndarray]]:
            block, (clusters, _) = item
            return [
                (block * num_shards + shard, clusters) for shard in range(num_shards)
            ]

        def sum_tile(
            item: tuple[int, tuple[np.ndarray, np.ndarray]],
        ) -> tuple[int, np.ndarray]:
            key, (tile, clusters) = item
            return key % num_shards, _sums_and_counts(
                tile, clusters, len(broadcasts[key % num_shards].value)
            )

        def to_means(item: tuple[int, np.ndarray]) -> tuple[int, np.ndarray]:
            shard, (sums, counts) = item[0], np.split(item[1], [-1], axis=1)
            return shard, np.where(
                counts > 0, sums // np.maximum(counts, 1), broadcasts[shard].value
            )

        num_partitions = self._tiles.getNumPartitions()
        clusters = (
            self._nearest(broadcasts)
            .flatMap(replicate_to_tiles)
            .partitionBy(num_partitions)
        )
        means = (
            self._tiles.join(clusters, num_partitions)
            .map(sum_tile)
            .reduceByKey(np.add, num_shards)
            .map(to_means)
        )
        return [centroid_slice for _, centroid_slice in sorted(means.collect())]

    def stored_assignments(self, slices: list[np.ndarray]) -> DataFrame:
        """Materialize the ``cluster`` and ``distance`` arrays for each ``block``."""
        rows = self._nearest(self._sent(slices)).map(
            lambda item: (item[0], *(array.tolist() for array in item[1]))
        )
        schema = "block long, cluster array<int>, distance array<long>"
        return materialize(
            self._spark.createDataFrame(rows, schema, verifySchema=False),
            large_rows=True,
        )

    def release(self) -> None:
        self._tiles.unpersist()

    def _sent(self, slices: list[np.ndarray]) -> list[Broadcast]:
        """Broadcast each centroid slice separately, so a task fetches only its own (clusters x shard columns)."""
        return [
            self._spark.sparkContext.broadcast(centroid_slice)
            for centroid_slice in slices
        ]

    def _nearest(self, broadcasts: list[Broadcast]) -> RDD:
        """Return each row's nearest centroid and squared distance, keyed by block."""
        num_shards = self._shards

        def compute_partial_distances(
            item: tuple[int, np.ndarray],
        ) -> tuple[int, np.ndarray]:
            key, tile = item
            return key // num_shards, _downcast_integers(
                _squared_distances(tile, broadcasts[key % num_shards].value)
            )

        def add(left: np.ndarray, right: np.ndarray) -> np.ndarray:
            return np.add(left, right, dtype=np.int64)

        distances = self._tiles.map(compute_partial_distances).reduceByKey(
            add, self._tasks_per_shard
        )
        return distances.mapValues(
            lambda matrix: (
                _downcast_integers(matrix.argmin(axis=1)),
                matrix.min(axis=1),
            )
        )


def _build_blocks(
    df: DataFrame, num_clusters: int, dimensions: int, shard_columns: int
) -> DataFrame:
    """Build one row of ``ids`` and ``tiles`` per block, identified by partition (``writer``) and index (``place``)."""
    block_rows = max(1, _BLOCK_ENTRIES // max(dimensions, num_clusters))

    def split_into_blocks(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        parts = (
            batch.slice(start, block_rows)
            for batch in batches
            for start in range(0, len(batch), block_rows)
        )
        for index, part in enumerate(parts):
            matrix, is_valid = vectors_to_matrix(part[1], dimensions, np.int64)
            if matrix.size:
                matrix = _downcast_integers(matrix)
                tiles = [
                    tile.tobytes() for tile in _split_by_shard(matrix, shard_columns)
                ]
                metadata = {
                    "least": int(matrix.min()),
                    "greatest": int(matrix.max()),
                    "kind": matrix.dtype.str,
                }
                block = pa.RecordBatch.from_pylist(
                    [{"place": index, "count": len(matrix), **metadata, "tiles": tiles}]
                )
                yield block.append_column(
                    "ids", to_list_array(part[0].filter(is_valid), [len(matrix)])
                )

    ids_field = f"ids array<{df.dtypes[0][1]}>"
    schema = f"place long, count long, least long, greatest long, kind string, tiles array<binary>, {ids_field}"
    return df.mapInArrow(split_into_blocks, schema).withColumn(
        "writer", F.spark_partition_id()
    )


def _split_by_shard(matrix: np.ndarray, shard_columns: int) -> list[np.ndarray]:
    return np.split(
        matrix, range(shard_columns, matrix.shape[1], shard_columns), axis=1
    )


def _downcast_integers(values: np.ndarray) -> np.ndarray:
    """Downcast to the smallest signed integer type that fits, to reduce cache and shuffle size."""
    return values.astype(
        np.min_scalar_type(min(int(values.min()), -int(values.max()) - 1))
    )


def _squared_distances(tile: np.ndarray, centroids: np.ndarray) -> np.ndarray:
    """Compute exact squared distances: float64 is used only when lossless, and intermediate int64 overflow cancels."""
    rows = tile - centroids[0]
    centres = centroids - centroids[0]
    product_bound = int(np.abs(rows).max()) * int(np.abs(centres).max()) * rows.shape[1]
    dtype = np.float64 if product_bound < 2**53 else np.int64
    products = (rows.astype(dtype) @ centres.T.astype(dtype)).astype(np.int64)
    return (
        (rows**2).sum(axis=1, keepdims=True) - 2 * products + (centres**2).sum(axis=1)
    )


def _sums_and_counts(
    tile: np.ndarray, clusters: np.ndarray, num_clusters: int
) -> np.ndarray:
    """Return one row per cluster: the column sums of its rows in the tile, followed by the row count."""
    order = np.argsort(clusters, kind="stable")
    cluster_ids, starts, counts = np.unique(
        clusters[order], return_index=True, return_counts=True
    )
    totals = np.zeros((num_clusters, tile.shape[1] + 1), np.int64)
    totals[cluster_ids] = np.column_stack(
        [np.add.reduceat(tile[order], starts, dtype=np.int64), counts]
    )
    return totals
