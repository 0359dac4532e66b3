import random
from fractions import Fraction
from itertools import combinations

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from lotgauge.llm import near_duplicates
from lotgauge.llm.components import connected_components
from lotgauge.llm.minhash import CirculantMinHash, SimilarityCriterion
from lotgauge.llm.near_duplicates import near_duplicate_groups
from lotgauge.operators.reshape import create_local_df
from tests.llm.corpus import EDGE_CASE_TEXTS, documents, generate_text, words_of


def shingle_set(text, width):
    words = words_of((text or "").encode().lower().decode())
    return {
        tuple(words[start : start + width])
        for start in range(max(len(words) - width + 1, bool(words)))
    }


def brute_force_clusters(rows, width, threshold_pct):
    shingles = {doc_id: shingle_set(text, width) for doc_id, text in rows}
    roots = {doc_id: doc_id for doc_id in shingles}
    for left, right in combinations(shingles, 2):
        if shingles[left] and 100 * len(
            shingles[left] & shingles[right]
        ) >= threshold_pct * len(shingles[left] | shingles[right]):
            low, high = sorted((roots[left], roots[right]))
            roots = {
                doc_id: low if root == high else root for doc_id, root in roots.items()
            }
    return sorted(
        (doc_id, len(shingles[doc_id]), root, doc_id == root)
        for doc_id, root in roots.items()
    )


def apply_random_edits(text, n_edits, seed):
    words, rng = text.split(), random.Random(seed)
    for position in rng.sample(range(0, len(words), 7), n_edits):
        words[position] = f"edit{rng.randrange(2)}"
    return " ".join(words)


def make_borderline_rows():
    """Return near-duplicates on both sides of the similarity threshold, plus unrelated texts sharing a long passage."""
    texts = [
        apply_random_edits(generate_text(1, 70), 2 + seed % 3, seed)
        for seed in range(120)
    ]
    texts += [
        generate_text(2, 60) + " " + generate_text(100 + seed, 20) for seed in range(60)
    ]
    random.Random(0).shuffle(texts)
    return list(enumerate(texts, 100))


def test_groups_match_brute_force_on_borderline_and_edge_case_rows(spark):
    words = [f"w{i}" for i in range(22)]
    at_threshold = [" ".join(words), " ".join(words[:19]), "x " + " ".join(words[3:])]
    long_text = generate_text(3, 20_000)
    extra_texts = [
        *EDGE_CASE_TEXTS,
        *EDGE_CASE_TEXTS,
        "ONE",
        "é a",
        "É a",
        "Two\nWORDS",
        *at_threshold,
        long_text,
        long_text + " end",
    ]
    rows = make_borderline_rows() + list(enumerate(extra_texts, -5))
    docs = documents(spark, rows + rows[:9] + [(None, "one")]).withColumn(
        "component_id", F.lit("clash")
    )
    expected = brute_force_clusters(rows, 3, 85)
    assert 20 < sum(not is_canonical for *_, is_canonical in expected) < 120
    assert sorted(near_duplicate_groups(docs, 3, 0.85).collect()) == expected


def test_tiled_comparison_alone_finds_all_edges(spark, monkeypatch):
    empty_edges = create_local_df(spark, [], "one long, other long")
    monkeypatch.setattr(near_duplicates, "_links_to_first", lambda *_: empty_edges)
    rows = make_borderline_rows()
    actual = near_duplicate_groups(documents(spark, rows), block_shingles=15_000)
    assert sorted(actual.collect()) == brute_force_clusters(rows, 5, 80)


def test_empty_input_returns_no_groups(spark):
    assert near_duplicate_groups(documents(spark, [])).collect() == []


def test_signatures_are_minima_under_circular_shifts_and_estimate_similarity():
    minhash = CirculantMinHash(
        SimilarityCriterion(1, Fraction(1, 2)),
        band_rows=5,
        miss_rate=1e-3,
        seed=1,
        universe_bits=16,
    )
    texts = [" ".join(map(str, range(3000))), " ".join(map(str, range(1000, 4000)))]
    shingles = minhash.resemblance.shingles(pa.array(texts))
    signatures = minhash.signatures(shingles)
    assert np.mean(signatures[0] == signatures[1]) == pytest.approx(0.5, abs=0.06)
    rng = np.random.default_rng([1, 0])
    initial_permutation = rng.permutation(2**16)
    ranks = rng.permutation(2**16)
    positions = initial_permutation[
        (shingles.hashes()[:3000] >> np.uint64(48)).astype(int)
    ]
    assert signatures[0, :20].tolist() == [
        np.roll(ranks, -shift)[positions].min() for shift in range(1, 21)
    ]


def test_connected_components_of_shuffled_path_and_star_graphs(spark):
    path = random.Random(1).sample(range(40), 40)
    edges = [
        *zip(path, path[1:]),
        *((999, leaf) for leaf in range(100, 400)),
        (7, 7),
        (None, 500),
        (999, 100),
    ]
    actual = connected_components(
        create_local_df(spark, edges, "one long, other long")
    ).collect()
    assert sorted(actual) == [(node, 0) for node in range(1, 40)] + [
        (node, 100) for node in [*range(101, 400), 999]
    ]
