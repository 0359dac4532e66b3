"""Approximate nearest neighbour search using a small number of stable random projections (Sun et al., 2014).

Unit vectors are projected onto ``m`` Gaussian directions. The squared distance between two projections, divided by
the true squared distance, then follows a chi-square distribution with ``m`` degrees of freedom. A kd-tree over the
projections yields candidates in order of projected distance, and each is verified against the original vector. The
search terminates early once any vector closer than the k-th best would already have been seen with the requested
confidence. Recall is therefore a parameter, and the cost of reaching it depends on the data.

The tree is distributed: its top levels partition the projections into regions, and tasks build the lower levels. A
query probes the regions nearest first, in rounds of increasing size, and the same test is used to prune regions.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from dataclasses import dataclass
from functools import cached_property
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, GroupedData, Window
from pyspark.sql import functions as F

from lotgauge.llm.text import to_list_array
from lotgauge.operators.joins import skew_aware_join
from lotgauge.operators.reshape import create_local_df
from lotgauge.sources.scratch import materialize

_RESULT_SCHEMA = "query_id long, vec_id long, score double"
_RESULT_ARROW_SCHEMA = pa.schema(
    {"query_id": pa.int64(), "vec_id": pa.int64(), "score": pa.float64()}
)

# Minimum number of sample points per region, and number of queries compared with all regions at a time.
_REGION_SAMPLE = 16
_ROUTED_QUERIES = 32

# Each search round multiplies the total number of regions considered by this factor.
_EXPANSION_FACTOR = 8


@dataclass(frozen=True)
class StableProjection:
    """Gaussian random projection for vectors of any dimension, with the corresponding chi-square distance bound."""

    dimensions: int
    confidence: float
    seed: int

    def directions(self, input_dim: int) -> np.ndarray:
        return np.random.default_rng(self.seed).standard_normal(
            (input_dim, self.dimensions)
        )

    def reach(self, cosine: float | np.ndarray) -> float | np.ndarray:
        """Return an upper bound on the squared projected distance for this cosine, at the configured confidence."""
        # The epsilon prevents rounding errors from excluding tied vectors.
        return self._stretch * (2 - 2 * cosine + 1e-12)

    def add_points(self, df: DataFrame) -> DataFrame:
        """Add a ``point`` column with the projection of each L2-normalised ``embedding``."""

        def project(embeddings: pa.Array) -> pa.Array:
            lengths = pc.list_value_length(embeddings).to_numpy()
            points = np.empty((len(lengths), self.dimensions))
            for length in np.unique(lengths):
                vectors = _rescale_vectors(
                    _to_matrix(embeddings.filter(lengths == length))
                )
                points[lengths == length] = (
                    vectors
                    / np.linalg.norm(vectors, axis=1, keepdims=True)
                    @ self.directions(length)
                )
            return to_list_array(points.ravel(), np.full(len(points), self.dimensions))

        return df.withColumn(
            "point", F.arrow_udf(project, "array<double>")("embedding")
        )

    @cached_property
    def _stretch(self) -> float:
        return chi_square_quantile(self.confidence, self.dimensions)


class RegionPartitioner:
    """The top ``depth`` levels of a kd-tree, split at the medians of a sample. Each leaf is a region."""

    def __init__(self, sample: np.ndarray, depth: int):
        self._depth, self.regions = depth, 2**depth
        self._axes, self._cuts = np.zeros(self.regions - 1, int), np.zeros(
            self.regions - 1
        )
        nodes = [sample]
        for node in range(self.regions - 1):
            axis = nodes[node].var(axis=0).argmax()
            nodes += np.array_split(
                nodes[node][np.argsort(nodes[node][:, axis], kind="stable")], 2
            )
            self._axes[node], self._cuts[node] = axis, nodes[-1][0, axis]

    def add_regions(self, df: DataFrame) -> DataFrame:
        """Add a ``region`` column with the region that contains each ``point``."""

        def find_regions(point_array: pa.Array) -> pa.Array:
            points = _to_matrix(point_array)
            nodes = np.zeros(len(point_array), np.int64)
            for _ in range(self._depth):
                nodes = (
                    2 * nodes
                    + 1
                    + (
                        points[np.arange(len(nodes)), self._axes[nodes]]
                        >= self._cuts[nodes]
                    )
                )
            return pa.array(nodes - len(self._cuts))

        return df.withColumn("region", F.arrow_udf(find_regions, "long")("point"))


class KdTree:
    """A kd-tree that splits at the median of the widest axis and stores a bounding box for each leaf."""

    def __init__(self, points: np.ndarray, leaf_size: int = 64):
        self._points, self._leaves = points, []
        stack = [np.arange(len(points))]
        while stack:
            indices = stack.pop()
            if len(indices) <= leaf_size:
                self._leaves.append(indices)
            else:
                split_axis = np.ptp(points[indices], axis=0).argmax()
                stack += np.array_split(
                    indices[np.argsort(points[indices, split_axis], kind="stable")], 2
                )
        self._low = np.array([points[indices].min(axis=0) for indices in self._leaves])
        self._high = np.array([points[indices].max(axis=0) for indices in self._leaves])

    def nearest_first(
        self, point: np.ndarray
    ) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Yield all row indices and their squared distances, nearest first, in batches of increasing size.

        Leaves are visited in order of bounding box distance, and a row is yielded once no unvisited leaf can contain
        a closer one. Traversal is lazy, so stopping early skips the remaining leaves.
        """
        bounds = _box_distances(point, self._low, self._high)
        unvisited = np.argsort(bounds)
        indices, distances, step, batch_size = np.empty(0, int), np.empty(0), 2, 32
        while len(unvisited):
            new_indices = np.concatenate(
                [self._leaves[leaf] for leaf in unvisited[:step]]
            )
            unvisited, step = unvisited[step:], 4 * step
            diffs = self._points.take(new_indices, axis=0) - point
            indices = np.append(indices, new_indices)
            distances = np.append(distances, np.einsum("ij,ij->i", diffs, diffs))
            is_ready = distances < (bounds[unvisited[0]] if len(unvisited) else np.inf)
            ready = np.flatnonzero(is_ready)[np.argsort(distances[is_ready])]
            while len(ready):
                yield indices[ready[:batch_size]], distances[ready[:batch_size]]
                ready = ready[batch_size:]
                batch_size = 2 * batch_size
            indices = indices[~is_ready]
            distances = distances[~is_ready]


class ProjectedIndex:
    """In-memory index for one shard, backed by a kd-tree over the projections of its normalised vectors."""

    def __init__(
        self, ids: np.ndarray, vectors: np.ndarray, projection: StableProjection
    ):
        self._ids = ids
        self._vectors = vectors
        self._reach = projection.reach
        self._norms = np.sqrt(np.square(vectors).sum(axis=1))
        self._directions = projection.directions(vectors.shape[1])
        self._tree = KdTree(vectors / self._norms[:, None] @ self._directions)
        self.verified = 0

    def search(
        self, query_id: int, vector: np.ndarray, k: int, min_score: float = -np.inf
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return ids and cosines of the top ``k`` candidates scoring at least ``min_score``, excluding ``query_id``."""
        norm = np.sqrt(np.square(vector).sum())
        ids = np.empty(0, np.int64)
        scores = np.empty(0)
        max_distance = self._reach(min_score)
        for candidates, distances in self._tree.nearest_first(
            vector / norm @ self._directions
        ):
            indices = candidates[
                (distances <= max_distance) & (self._ids[candidates] != query_id)
            ]
            self.verified += len(indices)
            cosines = np.einsum(
                "ij,j->i", self._vectors.take(indices, axis=0), vector
            ) / (self._norms[indices] * norm)
            qualifies = cosines >= min_score
            if qualifies.any():
                ids = np.append(ids, self._ids[indices[qualifies]])
                scores = np.append(scores, cosines[qualifies])
                top_k = np.lexsort((ids, -scores))[:k]
                ids, scores = ids[top_k], scores[top_k]
                if len(ids) == k:
                    min_score = scores[-1]
                    max_distance = self._reach(scores[-1])
            if distances[-1] > max_distance:
                break
        return ids, scores


class SearchRound(NamedTuple):
    """Result of one search round: a row per probed (query, shard) pair, and the best neighbours so far."""

    visits: DataFrame
    best: DataFrame


class VectorIndex:
    """Reusable index over a table of ``vec_id`` and ``embedding``, materialized in shared storage.

    Each true neighbour is found with probability at least ``confidence``. Regions are fitted on at most
    ``sample_rows`` vectors, then every vector is assigned to one. A region with more than ``shard_rows`` vectors is
    hash-partitioned by id into several shards, so a dense cluster cannot overload a task. Identical vectors are indexed
    only under their ``k + 1`` smallest ids, since no others can win a tie-break.

    Rows are dropped if the id is null, or the vector is null, zero, or has a null or non-finite component. Rows are
    deduplicated by id, keeping the lexicographically smallest vector. Other columns are ignored. The same rules apply
    to queries. If either table is empty, so is the result.
    """

    def __init__(
        self,
        vectors: DataFrame,
        k: int = 5,
        projections: int = 12,
        confidence: float = 0.99,
        shard_rows: int = 16_384,
        block_queries: int = 4096,
        sample_rows: int = 65_536,
        seed: int = 0,
    ):
        self._k, self._block_queries = k, block_queries
        self._projection = StableProjection(projections, confidence, seed)
        duplicate_rank = F.row_number().over(
            Window.partitionBy("embedding").orderBy("vec_id")
        )
        entries = (
            _distinct_valid_vectors(vectors)
            .withColumn("place", duplicate_rank)
            .filter(F.col("place") <= k + 1)
            .drop("place")
        )
        points = materialize(self._projection.add_points(entries))
        count = points.count()
        sampled = points.filter(
            F.pmod(F.xxhash64("vec_id", F.lit(seed)), count // sample_rows + 1) == 0
        )
        sample = _to_matrix(
            sampled.orderBy("vec_id")
            .limit(sample_rows)
            .select("point")
            .toArrow()["point"]
            .combine_chunks()
        )
        depth = min(
            (count // shard_rows).bit_length(),
            (len(sample) // (2 * _REGION_SAMPLE)).bit_length(),
        )
        self._top = RegionPartitioner(sample, depth)
        with_regions = self._top.add_regions(points)
        coordinates = [F.col("point")[axis] for axis in range(projections)]
        # Safe to broadcast: at most one row per ``_REGION_SAMPLE`` sample points.
        self._regions = materialize(
            with_regions.groupBy("region").agg(
                F.ceil(F.count("*") / shard_rows).alias("parts"),
                F.array(*map(F.min, coordinates)).alias("low"),
                F.array(*map(F.max, coordinates)).alias("high"),
            )
        )
        self._boxes = self._regions.toArrow()
        sharded = self._in_shard(with_regions, "pmod(xxhash64(vec_id), parts)")
        self._shards = materialize(sharded.select("shard", "vec_id", "embedding"))

    def search(self, queries: DataFrame) -> DataFrame:
        """Return each query's nearest neighbours by cosine similarity.

        The columns are ``query_id``, 1-based ``rank``, ``vec_id`` and the exact ``score``. A query never matches its
        own id or a vector of a different dimension. Ties are broken by the smaller ``vec_id``.
        """
        return list(self.rounds(queries))[-1].best

    def rounds(self, queries: DataFrame) -> Iterator[SearchRound]:
        """Yield the rounds of ``search``, starting with each query's nearest region and expanding outwards."""
        points = materialize(
            self._projection.add_points(_distinct_valid_vectors(queries))
        )
        top_k = self._best(create_local_df(queries.sparkSession, [], _RESULT_SCHEMA))
        start = 0
        end = 1
        while start < max(len(self._boxes), 1):
            kth_scores = top_k.filter(F.col("rank") == self._k).selectExpr(
                "query_id AS vec_id", "score"
            )
            with_bounds = points.join(kth_scores, "vec_id", "left").withColumn(
                "to_beat", F.coalesce("score", F.lit(-math.inf))
            )
            probes = materialize(self._within_reach(with_bounds, slice(start, end)))
            top_k = materialize(
                self._best(top_k.drop("rank").union(self._visit(probes)))
            )
            yield SearchRound(probes, top_k)
            start, end = end, _EXPANSION_FACTOR * end

    def _within_reach(self, queries: DataFrame, region_ranks: slice) -> DataFrame:
        """Route each query to the shards that could improve its results, among regions at these distance ranks."""
        low, high = (
            _to_matrix(self._boxes[corner].combine_chunks())
            for corner in ("low", "high")
        )
        regions = self._boxes["region"].to_numpy()
        distance_bound = self._projection.reach

        def route_queries(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                for start in range(0, len(batch), _ROUTED_QUERIES):
                    chunk = batch.slice(start, _ROUTED_QUERIES)
                    distances = _box_distances(
                        _to_matrix(chunk["point"])[:, None], low, high
                    )
                    candidates = np.argsort(distances, axis=1, kind="stable")[
                        :, region_ranks
                    ]
                    in_range = (
                        np.take_along_axis(distances, candidates, axis=1)
                        <= distance_bound(chunk["to_beat"].to_numpy())[:, None]
                    )
                    routed_chunk = chunk.drop_columns("point").take(
                        np.nonzero(in_range)[0]
                    )
                    yield routed_chunk.append_column(
                        "region", pa.array(regions[candidates[in_range]])
                    )

        query_points = queries.select("vec_id", "embedding", "to_beat", "point")
        routed = query_points.mapInArrow(
            route_queries, query_points.drop("point").schema.add("region", "long")
        )
        probes = self._in_shard(routed, "explode(sequence(0L, parts - 1))")
        return probes.select("shard", "vec_id", "embedding", "to_beat")

    def _in_shard(self, df: DataFrame, part_expr: str) -> DataFrame:
        with_parts = df.join(
            F.broadcast(self._regions.select("region", "parts")), "region"
        )
        return with_parts.withColumn("part", F.expr(part_expr)).selectExpr(
            "*", f"region + part * {self._top.regions} AS shard"
        )

    def _visit(self, probes: DataFrame) -> DataFrame:
        """Search each shard for the queries routed to it. A hot shard is searched by several tasks."""
        projection, k = self._projection, self._k
        block_counts = probes.groupBy("shard").agg(
            F.ceil(F.count("*") / self._block_queries).alias("blocks")
        )
        # Each (shard, block) group is small but compute-heavy, so its partitions must not be coalesced by size.
        num_groups = (
            sum(self._boxes["parts"].to_pylist())
            + probes.count() // self._block_queries
        )
        num_partitions = max(
            num_groups,
            int(probes.sparkSession.conf.get("spark.sql.shuffle.partitions")),
        )

        def group_by_block(
            df: DataFrame, block_expr: str, *extra_cols: str
        ) -> GroupedData:
            with_blocks = skew_aware_join(df, block_counts, "shard").selectExpr(
                "shard",
                f"{block_expr} AS block",
                "size(embedding) AS length",
                "vec_id",
                "embedding",
                *extra_cols,
            )
            return with_blocks.repartition(
                num_partitions, "shard", "block", "length"
            ).groupBy("shard", "block", "length")

        def search_shard(shard: pa.Table, query_block: pa.Table) -> pa.Table:
            if not len(shard) or not len(query_block):
                return _RESULT_ARROW_SCHEMA.empty_table()
            index = ProjectedIndex(
                *_ids_and_vectors(shard.sort_by("vec_id")), projection
            )
            query_ids, vectors = _ids_and_vectors(query_block)
            queries = zip(query_ids, vectors, query_block["to_beat"].to_numpy())
            ids, scores = zip(
                *(
                    index.search(query_id, vector, k, min_score)
                    for query_id, vector, min_score in queries
                )
            )
            result_query_ids = np.repeat(
                query_ids, [len(neighbour_ids) for neighbour_ids in ids]
            )
            return pa.table(
                [result_query_ids, np.concatenate(ids), np.concatenate(scores)],
                schema=_RESULT_ARROW_SCHEMA,
            )

        vector_groups = group_by_block(
            self._shards, "explode(sequence(0L, blocks - 1))"
        )
        query_groups = group_by_block(
            probes, "pmod(xxhash64(vec_id, shard), blocks)", "to_beat"
        )
        return vector_groups.cogroup(query_groups).applyInArrow(
            search_shard, _RESULT_SCHEMA
        )

    def _best(self, candidates: DataFrame) -> DataFrame:
        rank = F.row_number().over(
            Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
        )
        return candidates.select(
            "query_id", rank.alias("rank"), "vec_id", "score"
        ).filter(F.col("rank") <= self._k)


def nearest_neighbours(
    vectors: DataFrame, queries: DataFrame, **index_options
) -> DataFrame:
    """Build a ``VectorIndex`` and search it once."""
    return VectorIndex(vectors, **index_options).search(queries)


def chi_square_quantile(probability: float, degrees_of_freedom: int) -> float:
    """Compute a chi-square quantile by bisection, using the series for the lower incomplete gamma function."""

    def cdf(value: float) -> float:
        powers = (degrees_of_freedom / 2 + term for term in range(int(value) + 100))
        return sum(
            math.exp(power * math.log(value / 2) - value / 2 - math.lgamma(power + 1))
            for power in powers
        )

    low, high = 0.0, 10.0 * degrees_of_freedom + 100
    while high - low > 1e-6:
        middle = (low + high) / 2
        low, high = (middle, high) if cdf(middle) < probability else (low, middle)
    return high


def _distinct_valid_vectors(df: DataFrame) -> DataFrame:
    is_finite = "forall(embedding, x -> x IS NOT NULL AND abs(x) < double('infinity'))"
    valid_df = df.filter(
        f"vec_id IS NOT NULL AND {is_finite} AND exists(embedding, x -> x != 0)"
    )
    return valid_df.groupBy(F.col("vec_id").cast("long").alias("vec_id")).agg(
        F.min("embedding").alias("embedding")
    )


def _box_distances(point: np.ndarray, low: np.ndarray, high: np.ndarray) -> np.ndarray:
    return np.square(np.clip(point, low, high) - point).sum(axis=-1)


def _to_matrix(lists: pa.Array) -> np.ndarray:
    """Convert equal-length lists to a float64 matrix with one row per list."""
    return (
        lists.flatten()
        .to_numpy()
        .astype(np.float64)
        .reshape(len(lists), -1 if len(lists) else 1)
    )


def _rescale_vectors(vectors: np.ndarray) -> np.ndarray:
    """Scale each vector by a power of two, which prevents overflow without losing precision."""
    return np.ldexp(vectors, -np.frexp(np.abs(vectors).max(axis=1, keepdims=True))[1])


def _ids_and_vectors(table: pa.Table) -> tuple[np.ndarray, np.ndarray]:
    return table["vec_id"].to_numpy(), _rescale_vectors(
        _to_matrix(table["embedding"].combine_chunks())
    )
