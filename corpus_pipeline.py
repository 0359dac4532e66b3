"""Five-stage pipeline that turns raw documents into training batches, built on ``lotgauge.llm``.

Each stage takes the Spark session, the previous stage's output, and the data directory. All but the last return rows
of their input and preserve its schema, whatever that is. Every stage accepts an empty DataFrame and processes texts
of any length without truncation.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from lotgauge.llm.cotraining import drop_low_quality
from lotgauge.llm.language import fit_language_identifier, filter_known_languages
from lotgauge.llm.near_duplicates import drop_near_duplicates
from lotgauge.llm.queries import read_corpus_table, production_batches, production_mix
from lotgauge.llm.text import word_count
from lotgauge.sources.scratch import materialize


def known_languages(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep documents in a language that the corpus has labels for. Null texts and texts with no letters are dropped.

    If there are no labels, all other documents are kept. Duplicate rows are kept or dropped together.
    """
    return filter_known_languages(docs, fit_language_identifier(docs))


def good_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that are more likely than not to be low quality. If there are no labels, all are kept.

    A null text is scored as an empty string, by the same model as any other text. Duplicate rows are kept or dropped
    together.
    """
    return drop_low_quality(docs, read_corpus_table(spark, sf_dir, "labels"))


def distinct_documents(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Deduplicate documents, keeping the smallest id of each group that shares 80% of its five-word shingles.

    Duplicate rows are reduced to one. Texts with no words belong to no group and are kept.
    """
    return drop_near_duplicates(docs, shingle_words=5, threshold=0.8)


def mixed_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Resample documents according to the production mix, so that each appears zero, one or two times.

    Documents with no words are dropped. Duplicate rows count as one document.
    """
    return production_mix(docs).apply_to(docs, word_count("text"))


def packed_batches(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Return one row per training sequence, with its batch and padded token ids.

    Duplicate documents are packed once per occurrence. A null or empty text yields only the end token id. The
    vocabulary is loaded from the directory given by the TOKENIZER_DIR environment variable.
    """
    # Workers still hold memory from the earlier stages, so use a smaller tokenizer word cache than a standalone run.
    return production_batches(docs, remembered_words=100_000)


STAGES = [
    ("language_id", known_languages),
    ("quality_classifier", good_quality),
    ("near_dedup", distinct_documents),
    ("mixing", mixed_sources),
    ("packing", packed_batches),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the ``documents`` table, materializing each stage's output in the shared directory."""
    docs = read_corpus_table(spark, sf_dir, "documents")
    for _, stage in STAGES:
        docs = materialize(stage(spark, docs, sf_dir))
    return docs
