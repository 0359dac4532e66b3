import hashlib
import math

import numpy as np
import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from lotgauge.llm.clustering import collect_centroids, cluster_vectors
from lotgauge.llm.queries import embedding_clusters
from tests.llm.corpus import write_data_dir, embeddings


def reference_kmeans(vectors, centroids, iterations):
    """Run unsharded k-means with Python integers. Return the centroids and each vector's (distance, cluster)."""

    def find_nearest_centroid(vector):
        return min(
            (sum((a - b) ** 2 for a, b in zip(vector, centroid)), i)
            for i, centroid in enumerate(centroids)
        )

    for _ in range(iterations):
        clusters = [[] for _ in centroids]
        for vector in vectors:
            clusters[find_nearest_centroid(vector)[1]].append(vector)
        centroids = [
            [sum(column) // len(members) for column in zip(*members)] or previous
            for members, previous in zip(clusters, centroids)
        ]
    return centroids, [find_nearest_centroid(vector) for vector in vectors]


def sha256(text):
    return hashlib.sha256(text.encode()).hexdigest()


def test_sample_embedding_clusters_match_reference_kmeans(spark, sample_dir, tmp_path):
    samples = pq.read_table(f"{sample_dir}/embeddings.parquet")["embedding"].to_pylist()
    invalid = [
        None,
        [],
        samples[0][:63],
        [*samples[0], 0.0],
        [None] * 64,
        [math.nan] * 64,
        [math.inf] * 64,
    ]
    vectors = [[math.floor(1024 * value) for value in vector] for vector in samples]
    initial_ids = sorted(range(len(vectors)), key=lambda vec_id: sha256(f"3:{vec_id}"))[
        :8
    ]
    centroids, assignments = reference_kmeans(
        vectors, [vectors[vec_id] for vec_id in initial_ids], 10
    )
    inertias = [
        sum(distance for distance, label in assignments if label == cluster)
        for cluster in range(8)
    ]

    result = embedding_clusters(
        spark,
        write_data_dir(
            tmp_path, embeddings=embeddings(spark, samples + invalid, "float")
        ),
    )
    assert [dtype for _, dtype in result.dtypes] == [
        "bigint",
        "int",
        "bigint",
        "bigint",
        "bigint",
        "string",
    ]
    assert sorted(result.collect()) == [
        (
            vec_id,
            cluster,
            distance,
            inertias[cluster],
            sum(inertias),
            sha256(",".join(map(str, centroids[cluster]))),
        )
        for vec_id, (distance, cluster) in enumerate(assignments)
    ]


@pytest.mark.parametrize(
    ("shard_columns", "step", "offset"), [(1, 1, 0), (2, 10**8 + 1, 10**15), (9, 3, -7)]
)
def test_sharding_is_exact_with_ties_duplicates_and_empty_clusters(
    spark, shard_columns, step, offset
):
    samples = (
        np.random.default_rng(4).integers(-2, 3, (60, 5)) * step + offset
    ).tolist()
    vectors = samples + [samples[0]] * 30
    initial_centroids = [samples[0], samples[0], samples[1], [offset + 9 * step] * 5]
    centroids, assignments = reference_kmeans(vectors, initial_centroids, 2)

    df = embeddings(
        spark, [*vectors, None, [1, None, 1, 1, 1], [1]], "long"
    ).withColumn("cluster", F.lit("clash"))
    result = cluster_vectors(
        df, initial_centroids, 2, "embedding", shard_columns=shard_columns
    )
    assert (
        result.centroids.tolist() == centroids and centroids[3] == initial_centroids[3]
    )
    assert [
        (row.distance, row.cluster) for row in sorted(result.assignments.collect())
    ] == assignments


def test_stops_at_convergence_and_preserves_null_and_duplicate_ids(spark):
    df = embeddings(spark, [[-4], [-1], [10], [10]], "int").selectExpr(
        "if(vec_id < 2, NULL, 'x') AS id", "embedding"
    )
    result = cluster_vectors(df, [[0], [9]], 50, "embedding", "id")
    assert (result.centroids.tolist(), result.rounds) == ([[-3], [10]], 1)
    expected = [("x", 1, 0), ("x", 1, 0), (None, 0, 1), (None, 0, 4)]
    assert result.assignments.orderBy("distance").collect() == expected


def test_rejects_values_too_large_for_exact_distances(spark):
    with pytest.raises(ValueError, match="too large for exact distances"):
        cluster_vectors(embeddings(spark, [[2**32]], "long"), [[0]], column="embedding")


@pytest.mark.parametrize("count", [0, 2])
def test_fewer_vectors_than_clusters_yields_singleton_clusters(spark, tmp_path, count):
    df = embeddings(spark, [[float(i)] * 64 for i in range(count)])
    result = embedding_clusters(
        spark, write_data_dir(tmp_path, embeddings=df)
    ).collect()
    assert sorted((row.cluster, row.inertia) for row in result) == [
        (cluster, 0) for cluster in range(count)
    ]


def test_clusters_table_summarizes_each_cluster_and_supports_resuming(spark, tmp_path):
    vectors = np.random.default_rng(6).integers(-9, 10, (40, 3)).tolist() * 2
    df = spark.createDataFrame(
        list(enumerate(vectors)), "vec_id long, vector array<long>"
    )
    initial_centroids = [*vectors[:3], [500, 500, 500]]
    cluster_vectors(df, initial_centroids, rounds=1).clusters().write.parquet(
        f"{tmp_path}/clusters"
    )
    saved_clusters = spark.read.parquet(f"{tmp_path}/clusters")

    centroids, assignments = reference_kmeans(vectors, initial_centroids, 1)
    *non_empty_clusters, empty_cluster = sorted(saved_clusters.collect())
    assert empty_cluster == (3, initial_centroids[3], 0, 0, None, None)
    for cluster, row in enumerate(non_empty_clusters):
        distances = {
            vec_id: distance
            for vec_id, (distance, label) in enumerate(assignments)
            if label == cluster
        }
        nearest_and_farthest = min(distances, key=distances.get), max(
            distances, key=distances.get
        )
        assert row == (
            cluster,
            centroids[cluster],
            len(distances),
            sum(distances.values()),
            *nearest_and_farthest,
        )
    resumed = cluster_vectors(df, collect_centroids(saved_clusters), rounds=1)
    assert (
        resumed.centroids.tolist()
        == reference_kmeans(vectors, initial_centroids, 2)[0]
        != centroids
    )
    assert cluster_vectors(df.limit(0), []).clusters().collect() == []
