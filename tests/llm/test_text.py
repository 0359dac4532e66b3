import numpy as np
import pyarrow as pa
from hypothesis import given, settings
from hypothesis import strategies as st

from lotgauge.llm.text import Shingles, Words, iter_slices, word_count
from tests.llm.corpus import EDGE_CASE_TEXTS, documents, words_of


@settings(deadline=None, database=None)
@given(
    st.lists(st.text("ab é\n\x0b\xa0", max_size=30), min_size=1, max_size=6),
    st.integers(1, 5),
)
def test_shingles_match_word_ngrams(texts, width):
    shingles = Shingles(Words.of(pa.array(["skipped", *texts])[1:]), width)
    expected = [
        tuple(words[start : start + width])
        for words in map(words_of, texts)
        for start in range(max(len(words) - width + 1, bool(words)))
    ]
    for shingle_ids in (shingles.keys(), shingles.hashes()):
        assert len(shingle_ids) == len(expected)
        assert (
            len(set(zip(shingle_ids, expected)))
            == len(set(shingle_ids))
            == len(set(expected))
        )


def test_shingle_keys_are_exact_when_vocabulary_is_too_large_to_pack():
    words = [f"w{i}" for i in range(70_000)]
    shingles = Shingles(
        Words.of(pa.array([" ".join(words), " ".join(words[:9] * 3)])), 5
    )
    assert np.bincount(shingles.sets()[0]).tolist() == [69_996, 9]


def test_slices_are_size_bounded_and_do_not_split_texts():
    texts = ["x" * 5000, None, "y" * 50_000, "z"] * 5
    slices = list(iter_slices(pa.array(range(20)), pa.array(texts), size=8192))
    assert [text for _, text_slice in slices for text in text_slice.to_pylist()] == [
        text or "" for text in texts
    ]
    assert all(
        sum(map(len, text_slice.to_pylist()[:-1])) < 8192 for _, text_slice in slices
    )


def test_word_count(spark):
    actual = (
        documents(spark, enumerate(EDGE_CASE_TEXTS))
        .coalesce(1)
        .select(word_count("text"))
        .collect()
    )
    assert [row[0] for row in actual] == [0, 0, 0, 1, 2, 1, 3, 1]
