import numpy as np
import pytest
from pyspark.sql import functions as F

from lotgauge.llm.neighbours import (
    KdTree,
    ProjectedIndex,
    StableProjection,
    VectorIndex,
    chi_square_quantile,
    nearest_neighbours,
)
from lotgauge.operators.reshape import create_local_df

VECTORS_SCHEMA = "vec_id long, embedding array<double>"


def test_chi_square_quantiles_match_reference_values():
    actual = [chi_square_quantile(*case) for case in [(0.95, 1), (0.9, 6), (0.99, 12)]]
    assert actual == pytest.approx([3.841, 10.645, 26.217], abs=1e-3)


def test_kd_tree_yields_each_point_once_in_distance_order():
    points = np.random.default_rng(0).integers(0, 6, (1000, 3)).astype(float)
    indices, distances = map(
        np.concatenate, zip(*KdTree(points, leaf_size=8).nearest_first(np.full(3, 2.2)))
    )
    assert sorted(indices) == list(range(1000))
    assert distances == pytest.approx(np.sort(np.square(points - 2.2).sum(axis=1)))


def test_search_stops_early_on_clustered_vectors():
    rng = np.random.default_rng(1)
    vectors = np.repeat(
        rng.standard_normal((200, 32)), 20, axis=0
    ) + 0.05 * rng.standard_normal((4000, 32))
    index = ProjectedIndex(
        np.arange(4000), vectors, StableProjection(8, confidence=0.99, seed=0)
    )
    ids, _ = index.search(0, vectors[0], k=5)
    assert len(ids) == 5 and set(ids) < set(range(1, 20)) and index.verified < 40


def test_recall_against_brute_force_across_shards_and_blocks(spark):
    vectors = (
        np.random.default_rng(2).standard_normal((3000, 64))
        * np.linspace(0.1, 9, 3000)[:, None]
    )
    df = create_local_df(spark, enumerate(vectors.tolist()), VECTORS_SCHEMA)
    actual = nearest_neighbours(
        df, df.filter("vec_id % 25 = 0"), shard_rows=1000, block_queries=50
    ).collect()
    unit_vectors = vectors / np.linalg.norm(vectors, axis=1, keepdims=True)
    cosines = unit_vectors @ unit_vectors.T - 3 * np.eye(3000)
    expected = {
        (query_id, vec_id)
        for query_id in range(0, 3000, 25)
        for vec_id in np.argsort(-cosines[query_id])[:5]
    }
    assert (
        len(actual) == 600
        and len({(row.query_id, row.vec_id) for row in actual} & expected) >= 0.97 * 600
    )
    assert all(
        row.score == pytest.approx(cosines[row.query_id, row.vec_id], abs=1e-14)
        for row in actual
    )


@pytest.mark.parametrize(
    ("sample_rows", "most_visits"),
    [(4000, 4), (64, 20)],
    ids=["regions", "dealt_regions"],
)
def test_clustered_queries_are_routed_to_few_shards(spark, sample_rows, most_visits):
    rng = np.random.default_rng(3)
    vectors = np.repeat(
        rng.standard_normal((200, 32)), 20, axis=0
    ) + 0.05 * rng.standard_normal((4000, 32))
    df = create_local_df(spark, enumerate(vectors.tolist()), VECTORS_SCHEMA)
    index = VectorIndex(df, shard_rows=100, sample_rows=sample_rows)
    queries = df.filter("vec_id % 40 = 0")
    assert (
        100
        <= sum(search_round.visits.count() for search_round in index.rounds(queries))
        < 100 * most_visits
    )
    unit_vectors = vectors / np.linalg.norm(vectors, axis=1, keepdims=True)
    expected = {
        (query_id, vec_id)
        for query_id in range(0, 4000, 40)
        for vec_id in np.argsort(-unit_vectors @ unit_vectors[query_id])[1:6]
    }
    assert (
        len(
            set(index.search(queries).select("query_id", "vec_id").collect()) & expected
        )
        >= 0.97 * 500
    )


def test_breaks_ties_by_id_and_skips_invalid_vectors(spark):
    invalid_vectors = [
        None,
        [],
        [0.0, -0.0],
        [1.0, None],
        [1.0, float("nan")],
        [float("inf"), 1.0],
    ]
    rows = [
        *enumerate(invalid_vectors),
        *((i, [1.0, 0.0]) for i in range(10, 200)),
        (10, [1.0, 0.0]),
        (None, [1.0, 0.0]),
    ]
    rows += [(9, [1e300, 0.0]), (300, [1.0, 0.0, 0.0]), (301, [-1.0, 0.0, 0.0])]
    df = create_local_df(spark, rows, VECTORS_SCHEMA).withColumn(
        "score", F.lit("clash")
    )
    actual = nearest_neighbours(
        df, df.filter("vec_id < 9 OR vec_id IN (11, 300)"), k=3, shard_rows=70
    )
    assert sorted(actual.collect()) == [
        (11, 1, 9, 1.0),
        (11, 2, 10, 1.0),
        (11, 3, 12, 1.0),
        (300, 1, 301, -1.0),
    ]


def test_empty_input_returns_no_neighbours(spark):
    empty_df = create_local_df(spark, [], VECTORS_SCHEMA)
    assert nearest_neighbours(empty_df, empty_df).collect() == []
