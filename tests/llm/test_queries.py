"""Test each operator with its production corpus configuration on the full sample tables."""

import zlib
from collections import Counter, defaultdict
from itertools import accumulate, cycle

import duckdb
import numpy as np
import pyarrow.parquet as pq
import pytest

from lotgauge.llm import queries, sql
from tests.llm.corpus import collect_by_doc_id, token_ids, words_of


def table(sample_dir, name):
    """Read a sample table into a dict of rows, keyed and sorted by the first column."""
    arrow_table = pq.read_table(f"{sample_dir}/{name}.parquet")
    return dict(sorted(zip(arrow_table[0].to_pylist(), arrow_table.to_pylist())))


@pytest.fixture(scope="module")
def encoded(sample_dir):
    return {
        doc_id: token_ids(doc["text"])
        for doc_id, doc in table(sample_dir, "documents").items()
    }


@pytest.mark.parametrize(
    ("query", "statement"),
    [
        (queries.document_duplicates, sql.DOCUMENT_DUPLICATES),
        (queries.document_rule_verdicts, sql.DOCUMENT_RULE_VERDICTS),
        (queries.archived_pages, sql.ARCHIVED_PAGES),
    ],
    ids=["duplicates", "rule_verdicts", "archived_pages"],
)
def test_query_matches_reference_sql(spark, sample_dir, query, statement):
    with duckdb.connect() as connection:
        for table_name in ("documents", "pages"):
            connection.read_parquet(f"{sample_dir}/{table_name}.parquet").create_view(
                table_name
            )
        expected = connection.sql(statement)
        actual = query(spark, sample_dir)
        assert actual.columns == expected.columns
        assert sorted(actual.collect()) == sorted(expected.fetchall())


def test_quality_scores_cover_all_documents_and_match_labels(spark, sample_dir):
    actual = collect_by_doc_id(queries.document_quality_scores(spark, sample_dir))
    labels = table(sample_dir, "labels")
    assert actual.keys() == table(sample_dir, "documents").keys()
    assert sum(
        actual[doc_id].kept == label["quality"] for doc_id, label in labels.items()
    ) >= 0.99 * len(labels)


def test_target_likeness_covers_all_documents_and_separates_quality_classes(
    spark, sample_dir
):
    actual = collect_by_doc_id(queries.document_target_likeness(spark, sample_dir))
    assert actual.keys() == table(sample_dir, "documents").keys()
    scores = defaultdict(list)
    for doc_id, label in table(sample_dir, "labels").items():
        scores[label["quality"], label["toxic"]].append(actual[doc_id].score)
    assert np.less.outer(scores[1, 0], scores[0, 0]).mean() > 0.8


def test_neighbour_recall_against_brute_force(spark, sample_dir):
    embeddings = table(sample_dir, "embeddings")
    ids = np.array(list(embeddings))
    vectors = np.array([row["embedding"] for row in embeddings.values()])
    unit_vectors = vectors / np.linalg.norm(vectors, axis=1, keepdims=True)
    expected = {
        (query_id, vec_id)
        for query_id, vector in zip(ids, unit_vectors)
        for vec_id in ids[np.argsort(-unit_vectors @ vector)[1:6]]
    }
    actual = queries.embedding_neighbours(spark, sample_dir).collect()
    expected_ranks = [
        (query_id, rank) for query_id in ids[ids % 50 == 0] for rank in range(1, 6)
    ]
    assert sorted((row.query_id, row.rank) for row in actual) == expected_ranks
    assert sum((row.query_id, row.vec_id) in expected for row in actual) >= 0.94 * len(
        actual
    )


def test_stored_tokens_match_tokenizer_output(spark, sample_dir, encoded):
    offsets = accumulate(map(len, encoded.values()), initial=0)
    expected = [
        (doc_id, start, len(ids), zlib.crc32(np.array(ids, "<u4").tobytes()))
        for (doc_id, ids), start in zip(encoded.items(), offsets)
    ]
    actual = queries.stored_tokens(spark, sample_dir).select(
        "doc_id", "start", "n_tokens", "ids_crc32"
    )
    assert sorted(actual.collect()) == expected


def test_batches_contain_each_token_once(spark, sample_dir, encoded):
    reconstructed = defaultdict(list)
    for row in (
        queries.document_batches(spark, sample_dir)
        .toArrow()
        .sort_by("start")
        .to_pylist()
    ):
        reconstructed[row["doc_id"]] += row["input_ids"][: row["length"]]
    assert reconstructed == encoded


def test_mix_meets_per_source_targets(spark, sample_dir):
    docs = table(sample_dir, "documents")
    sizes = Counter()
    for doc in docs.values():
        sizes[doc["source"]] += len(words_of(doc["text"]))
    weights = dict(zip(sorted(sizes), cycle([3, 1, 2])))
    targets = {}
    for source in sorted(sizes, key=lambda source: sizes[source] / weights[source]):
        remaining_budget = 1.5 * sizes.total() - sum(targets.values())
        share = weights[source] / sum(
            weight for other, weight in weights.items() if other not in targets
        )
        targets[source] = min(2 * sizes[source], remaining_budget * share)

    actual = collect_by_doc_id(queries.document_mix(spark, sample_dir))
    assert actual.keys() == docs.keys()
    for source, target in targets.items():
        source_rows = [row for row in actual.values() if row.source == source]
        assert all(
            row.target == pytest.approx(target) and row.taken <= 2 * row.size
            for row in source_rows
        )
        assert abs(sum(row.taken for row in source_rows) - target) <= max(
            max(row.size for row in source_rows), 0.05 * target
        )
