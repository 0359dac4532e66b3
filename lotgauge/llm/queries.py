"""Queries that run each operator on a full table in a data directory, using the production corpus settings."""

from __future__ import annotations

import hashlib
import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from lotgauge.llm.clustering import cluster_vectors
from lotgauge.llm.cotraining import score_quality
from lotgauge.llm.cross_entropy import cross_entropy_difference
from lotgauge.llm.language import fit_language_identifier, identify_languages
from lotgauge.llm.mixing import SourceMix, cyclic_weights
from lotgauge.llm.near_duplicates import near_duplicate_groups
from lotgauge.llm.neighbours import nearest_neighbours
from lotgauge.llm.quality_rules import (
    STATISTICS,
    remove_frequent_lines,
    with_text_statistics,
)
from lotgauge.llm.secret_ledger import BlobLedger
from lotgauge.llm.secret_rules import BASE_RULES, LISTING_RULES
from lotgauge.llm.text import word_count
from lotgauge.llm.token_store import (
    make_encoding_step,
    read_token_store,
    build_token_index,
    write_token_store,
)
from lotgauge.llm.training_batches import pack_tokens
from lotgauge.llm.vectors import fixed_point, is_finite, scaled_deviation
from lotgauge.llm.warc import build_capture_index, read_warc, write_warc
from lotgauge.llm.whitening import fit_whitening, identity_error
from lotgauge.operators.joins import bloom_semi_join
from lotgauge.sources.scratch import materialize, new_scratch_path

# Token id appended to every document, also used to pad its last sequence.
EOS_TOKEN_ID = 2


def read_corpus_table(spark: SparkSession, data_dir: str, table_name: str) -> DataFrame:
    """Read the ``documents``, ``labels``, ``embeddings`` or ``pages`` table."""
    return spark.read.parquet(f"{data_dir}/{table_name}.parquet")


def production_mix(docs: DataFrame) -> SourceMix:
    """Build a mix with a budget of 1.5x the corpus word count, at most two epochs and cyclic source weights 3, 1, 2."""
    doc_sizes = docs.select("doc_id", "source", word_count("text").alias("size"))
    return SourceMix(
        doc_sizes, cyclic_weights([3, 1, 2]), budget_share=1.5, max_epochs=2
    )


def production_batches(
    docs: DataFrame, tokenizer_dir: str | None = None, **encoding_options
) -> DataFrame:
    """Tokenize documents as in ``stored_tokens`` and pack them into padded sequences, each with a batch and slot."""
    encode = make_encoding_step(
        docs.sparkSession,
        _resolve_vocabulary_path(tokenizer_dir),
        EOS_TOKEN_ID,
        by_word=True,
        **encoding_options,
    )
    return pack_tokens(docs, encode, pad_id=EOS_TOKEN_ID)


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each document's language. 20% of the labels are ``held_out`` for measuring accuracy."""
    held_out = F.crc32(F.col("doc_id").cast("string").cast("binary")) % 5 == 0
    docs = read_corpus_table(spark, data_dir, "documents").withColumn(
        "held_out", held_out
    )
    identifier = fit_language_identifier(docs.filter("NOT held_out"))
    return identify_languages(docs, identifier).select(
        "doc_id", "held_out", "lang_pred", "score", "bits_per_byte"
    )


def document_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group near-duplicate documents (85% similarity on three-word shingles) and keep the first of each group."""
    return near_duplicate_groups(
        read_corpus_table(spark, data_dir, "documents"), shingle_words=3, threshold=0.85
    )


def document_rule_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag documents as ``kept`` if they pass the length and repetition rules and are not mostly boilerplate."""
    docs = read_corpus_table(spark, data_dir, "documents").select(
        "doc_id", "source", "text"
    )
    return remove_frequent_lines(with_text_statistics(docs)).selectExpr(
        "doc_id",
        *STATISTICS,
        "base_failed",
        "NOT (base_failed OR depleted) AS kept",
        "n_removed_lines",
        "n_removed_words",
        "depleted",
    )


def document_quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score every document's quality, learning from the labelled subset."""
    return score_quality(
        read_corpus_table(spark, data_dir, "documents"),
        read_corpus_table(spark, data_dir, "labels"),
    )


def document_target_likeness(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score documents by cross-entropy difference between the subset labelled good and non-toxic and the corpus."""
    docs = read_corpus_table(spark, data_dir, "documents").select("doc_id", "text")
    target_labels = read_corpus_table(spark, data_dir, "labels").filter(
        "quality = 1 AND toxic IS DISTINCT FROM 1"
    )
    return cross_entropy_difference(
        docs, materialize(bloom_semi_join(docs, target_labels, "doc_id"))
    )


def embedding_neighbours(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the five nearest neighbours, among all embeddings, of each embedding whose id is divisible by 50.

    These vectors are only weakly clustered, so more projections than usual are needed to separate near from far.
    """
    vectors = read_corpus_table(spark, data_dir, "embeddings")
    return nearest_neighbours(
        vectors, vectors.filter("vec_id % 50 = 0"), k=5, projections=24, confidence=0.97
    )


def archived_pages(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write the pages as WARC to a new directory or scratch space, read them back and return the capture index."""
    path = output_dir or new_scratch_path(spark, "warc")
    write_warc(read_corpus_table(spark, data_dir, "pages"), path)
    return build_capture_index(read_warc(spark, path, payloads=False)).select(
        "page_id",
        "payload_bytes",
        "payload_digest",
        "record_type",
        "refers_to",
        "problem",
    )


def stored_tokens(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    tokenizer_dir: str | None = None,
) -> DataFrame:
    """Write the documents' token ids as ORC to a new directory or scratch space, and return an index of the output.

    The vocabulary is loaded from ``tokenizer_dir``, falling back to the TOKENIZER_DIR environment variable.
    """
    path = output_dir or new_scratch_path(spark, "tokens")
    docs = read_corpus_table(spark, data_dir, "documents")
    write_token_store(
        docs, path, _resolve_vocabulary_path(tokenizer_dir), EOS_TOKEN_ID, by_word=True
    )
    return build_token_index(read_token_store(spark, path))


def document_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the number of words the production mix takes from each document."""
    allocation = production_mix(
        read_corpus_table(spark, data_dir, "documents")
    ).allocation()
    return allocation.select(
        "doc_id", "size", "source_size", "target", "taken", "source", "copies"
    )


def document_batches(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Pack the token ids of all documents into length-bucketed training batches."""
    return production_batches(
        read_corpus_table(spark, data_dir, "documents"), tokenizer_dir
    )


def whitened_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the whitened coordinates of each finite, fixed-point embedding on the top eight principal components.

    ``n`` is the number of vectors, and ``deviation`` is a vector's exact squared distance from the mean, times n
    squared. It is null if it overflows a long, which happens with a few million vectors or more; ``wide_deviation``
    holds the same value as a 38-digit decimal. ``identity_error`` is computed on the returned coordinates.
    Zero-variance components produce no rows.
    """
    vectors = materialize(_fixed_point_embeddings(spark, data_dir, offset=100_000))
    whitening = fit_whitening(vectors, "vector")
    valid_vectors = vectors.filter(F.size("vector") == len(whitening.mean))
    sums = (
        valid_vectors.select(F.posexplode("vector")).groupBy("pos").sum("col").collect()
    )
    deviation = scaled_deviation(
        "vector", whitening.count, [total for _, total in sorted(sums)]
    ).alias("deviation")
    whitened = materialize(
        valid_vectors.select(
            "vec_id", deviation, whitening.transform("vector", 8).alias("coordinates")
        )
    )
    return whitened.select(
        "*", F.posexplode("coordinates").alias("place", "whitened")
    ).select(
        "vec_id",
        (F.col("place") + 1).alias("component"),
        F.lit(whitening.count).cast("long").alias("n"),
        F.col("deviation").try_cast("long").alias("deviation"),
        "whitened",
        F.get(
            F.lit(whitening.explained[:8].tolist()).cast("array<double>"), "place"
        ).alias("explained"),
        F.lit(identity_error(whitened, "coordinates")).alias("identity_error"),
        F.col("deviation").alias("wide_deviation"),
    )


def embedding_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group the finite 64-dimensional embeddings into eight clusters, using ten iterations in fixed-point arithmetic.

    The initial centroids are the vectors with the smallest id hashes. ``cluster_inertia`` and ``inertia`` are the sums
    of squared distances per cluster and overall, and ``centroid_sha256`` identifies a final centroid.
    """
    vectors = _fixed_point_embeddings(spark, data_dir, dimensions=64)
    id_hash = F.sha2(F.concat(F.lit("3:"), F.col("vec_id").cast("string")), 256)
    initial_centroids = [
        row.vector
        for row in vectors.orderBy(id_hash.asc_nulls_last(), "vector").take(8)
    ]
    centroids, _, assignments = cluster_vectors(vectors, initial_centroids, rounds=10)

    inertia_by_cluster = dict(assignments.groupBy("cluster").sum("distance").collect())
    inertias = [inertia_by_cluster.get(cluster, 0) for cluster in range(len(centroids))]
    digests = [
        hashlib.sha256(",".join(map(str, centroid)).encode()).hexdigest()
        for centroid in centroids.tolist()
    ]
    return assignments.select(
        "*",
        F.get(F.lit(inertias).cast("array<long>"), "cluster").alias("cluster_inertia"),
        F.lit(sum(inertias)).cast("long").alias("inertia"),
        F.get(F.lit(digests).cast("array<string>"), "cluster").alias("centroid_sha256"),
    )


def document_secrets(
    spark: SparkSession, data_dir: str, ledger_dir: str | None = None
) -> DataFrame:
    """Scan every document for secrets. Given a previous run's ``ledger_dir``, only new texts and rules are scanned.

    ``spans`` lists all findings as kind:start:end. The counts and ``base_sha256`` cover only base rule findings,
    which span the full match: for an assignment, from its name to the end of its value.
    """
    docs = read_corpus_table(spark, data_dir, "documents").select("doc_id", "text")
    scanned = (
        BlobLedger(spark, ledger_dir or new_scratch_path(spark, "ledger"))
        .scan(docs, LISTING_RULES)
        .versions
    )

    def filter_findings(*kinds: str) -> Column:
        return F.filter("findings", lambda span: span["kind"].isin(*kinds))

    def format_findings(findings: Column | str) -> Column:
        return F.array_join(
            F.transform(
                findings, lambda span: F.concat_ws(":", span.kind, span.start, span.end)
            ),
            ",",
        )

    base_kinds = [rule.kind for rule in BASE_RULES]
    return scanned.select(
        "doc_id",
        *(
            F.size(filter_findings(kind)).cast("long").alias(f"n_{kind}")
            for kind in base_kinds
        ),
        F.sha2(format_findings(filter_findings(*base_kinds)), 256).alias("base_sha256"),
        format_findings("findings").alias("spans"),
    )


def _resolve_vocabulary_path(tokenizer_dir: str | None) -> str:
    return os.path.join(
        tokenizer_dir or os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"
    )


def _fixed_point_embeddings(
    spark: SparkSession, data_dir: str, offset: int = 0, dimensions: int | None = None
) -> DataFrame:
    embeddings = read_corpus_table(spark, data_dir, "embeddings").filter(
        is_finite("embedding")
    )
    if dimensions:
        embeddings = embeddings.filter(F.size("embedding") == dimensions)
    return embeddings.select(
        "vec_id", fixed_point("embedding", 1024, offset).alias("vector")
    )
