import math

import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from lotgauge.llm.language import (
    BLOCK_BYTES,
    MAX_LANGUAGES,
    LanguageIdentifier,
    SuffixAutomaton,
    fit_language_identifier,
    identify_languages,
    filter_known_languages,
)
from lotgauge.llm.queries import read_corpus_table, document_languages
from tests.llm.corpus import SYLLABLES, collect_by_doc_id, documents, generate_text


def reference_greedy_phrases(text, sample):
    phrases = 0
    while text:
        length = 1
        while length < len(text) and text[: length + 1] in sample:
            length += 1
        text, phrases = text[length:], phrases + 1
    return phrases


def test_phrase_spans_multiple_blocks():
    text = generate_text(0, BLOCK_BYTES)
    identifier = LanguageIdentifier({"x": SuffixAutomaton.of(f" {text} ".encode())})
    assert identifier.phrase_counts(pa.array([text, f"{text} {text}", "ka"]))[
        0
    ].tolist() == [[1, 2, 1]]


@settings(deadline=None, database=None, max_examples=60)
@given(
    st.text("abé ", min_size=1, max_size=60),
    st.lists(st.text("abcé", min_size=1, max_size=40), min_size=1),
)
def test_phrase_counts_match_greedy_longest_match_parsing(sample, texts):
    texts = [*texts, texts[0] * 700]
    identifier = LanguageIdentifier({"x": SuffixAutomaton.of(sample.encode())})
    expected = [
        reference_greedy_phrases(f" {text} ".encode(), sample.encode())
        for text in texts
    ]
    assert identifier.phrase_counts(pa.array(texts))[0].tolist() == [expected]


@pytest.fixture(scope="module")
def identifier(spark):
    rows = [
        (seed, generate_text(seed, 80, lang), lang)
        for seed in range(20)
        for lang in SYLLABLES
    ]
    edge_case_rows = [
        (90, None, "ka"),
        (91, "12 34", "digits"),
        (92, generate_text(1, 50), None),
        (None, "q", "tiny"),
    ]
    return fit_language_identifier(documents(spark, rows + rows[:5] + edge_case_rows))


def test_edge_case_rows_have_defined_predictions(spark, identifier):
    assert list(identifier.automata) == ["el", "ka", "tiny", "zu"]
    mixed_language_text = (
        generate_text(50, 300, "ka") + " " + generate_text(51, 100_000, "zu")
    )
    texts = [
        None,
        "",
        "12 + 34 😀",
        generate_text(52, 30, "el").upper(),
        mixed_language_text,
        "совсем другой язык",
    ]
    docs = documents(spark, enumerate(texts)).withColumn("score", F.lit("clash"))
    actual = collect_by_doc_id(identify_languages(docs, identifier))
    assert [
        (actual[doc_id].lang_pred, round(actual[doc_id].score)) for doc_id in range(5)
    ] == [
        *[("und", 0)] * 3,
        ("el", 1),
        ("zu", 1),
    ]
    assert sorted(
        row.doc_id
        for row in filter_known_languages(docs.union(docs), identifier).collect()
    ) == [3, 3, 4, 4]


def test_ties_are_broken_alphabetically(spark):
    docs = documents(
        spark, [(1, generate_text(1, 40), "b"), (2, generate_text(1, 40), "a")]
    )
    actual = identify_languages(docs, fit_language_identifier(docs)).collect()
    assert [(row.lang_pred, row.score) for row in actual] == [
        ("a", pytest.approx(0.5))
    ] * 2


def test_duplicates_do_not_change_training_sample(spark):
    rows = [(seed, generate_text(seed, 40), "ka") for seed in range(12)]
    baseline, with_duplicates = (
        fit_language_identifier(documents(spark, data), sample_docs=8)
        for data in (rows, rows * 50)
    )
    assert with_duplicates.automata["ka"].sample_bytes > 1500
    assert (
        with_duplicates.automata["ka"].edges.tolist()
        == baseline.automata["ka"].edges.tolist()
    )


def test_training_texts_are_not_truncated_and_predictions_match_brute_force(spark):
    samples = {"ka": generate_text(1, 3000), "zu": generate_text(2, 40, "zu")}
    oversized_rows = [
        (2, generate_text(3, 4000), "ka"),
        (3, generate_text(4, 900, "zu"), "zu"),
    ]
    rows = [*((1, text, lang) for lang, text in samples.items()), *oversized_rows]
    model = fit_language_identifier(documents(spark, rows), sample_bytes=1000)
    samples = {lang: f" {text} ".encode() for lang, text in samples.items()}
    assert [automaton.sample_bytes for automaton in model.automata.values()] == list(
        map(len, samples.values())
    )

    texts = [
        "ra",
        "ach",
        "a",
        "xyz",
        *(
            f"{generate_text(seed, 2)} {generate_text(seed, 2, 'zu')}"
            for seed in range(20)
        ),
    ]
    actual = collect_by_doc_id(
        identify_languages(documents(spark, enumerate(texts)), model)
    )
    for doc_id, text in enumerate(f" {text} ".encode() for text in texts):
        bits = {
            lang: reference_greedy_phrases(text, sample)
            * (1 + math.log2(max(len(sample), 256)))
            for lang, sample in samples.items()
        }
        best_lang = min(bits, key=bits.get)
        score = 2 ** -bits[best_lang] / sum(
            2**-n_bits for n_bits in [*bits.values(), 8 * len(text)]
        )
        assert (actual[doc_id].lang_pred, actual[doc_id].score) == (
            best_lang,
            pytest.approx(score),
        )


def test_rejects_too_many_languages(spark):
    with pytest.raises(ValueError, match="languages"):
        fit_language_identifier(
            documents(spark, [(i, "word", f"l{i}") for i in range(MAX_LANGUAGES + 1)])
        )


def test_empty_training_set_predicts_undetermined(spark):
    actual = identify_languages(
        documents(spark, [(1, "words")]), fit_language_identifier(documents(spark, []))
    )
    assert actual.select("lang_pred", "score").collect() == [("und", 0.0)]


def test_held_out_accuracy(spark, sample_dir):
    labeled_docs = read_corpus_table(spark, sample_dir, "documents")
    held_out_rows = (
        document_languages(spark, sample_dir)
        .filter("held_out")
        .join(labeled_docs, "doc_id")
        .collect()
    )
    assert len(held_out_rows) > 150
    assert sum(row.lang_pred == row.lang for row in held_out_rows) >= 0.99 * len(
        held_out_rows
    )
