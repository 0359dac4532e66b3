"""Build training batches of padded token ids from raw text."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lotgauge.llm.packing import pack_in_length_buckets
from lotgauge.llm.text import (
    to_list_array,
    counts_to_offsets,
    counts_to_run_ids,
    concat_ranges,
)
from lotgauge.llm.token_store import EncodingStep
from lotgauge.llm.varints import pack, unpack
from lotgauge.operators.joins import skew_aware_join
from lotgauge.sources.scratch import materialize

_PADDING_BATCH_TOKENS = 2**19


def pack_tokens(
    docs: DataFrame,
    encode: EncodingStep,
    pad_id: int,
    max_length: int = 2048,
    **options,
) -> DataFrame:
    """Tokenize documents, pack them by token count with ``pack_in_length_buckets``, and add ``input_ids`` to each row.

    ``input_ids`` holds ``length`` token ids from offset ``start`` in the document, padded with ``pad_id`` to
    ``padded_length``, so ``start`` is also a valid offset into that document in a token store. ``encode`` comes from
    ``make_encoding_step``, and ``options`` are forwarded to ``pack_in_length_buckets``.

    Each text, regardless of length, is tokenized once and split into sequences before any shuffle. The packing plan
    uses only the lengths, and the token ids are shuffled once, at about two bytes each, to join with it. A null or
    empty text becomes a sequence containing only the end id. Duplicate rows are all packed, as are distinct texts with
    the same or a null id, each of which starts at ``copy`` 0. An empty input returns no rows. Other columns are
    ignored.
    """
    stored = materialize(
        _split_into_sequences(docs, encode, max_length).withColumn(
            "sequence", F.monotonically_increasing_id()
        )
    )
    sequences = stored.withColumn("doc_id", F.struct("doc_id", "digest"))
    plan = pack_in_length_buckets(sequences.filter("start = 0"), max_length, **options)
    # Duplicates have identical token ids, so one representative sequence is enough.
    deduped = sequences.groupBy("start", "doc_id").agg(
        F.min("sequence").alias("sequence")
    )
    joined = skew_aware_join(plan, deduped, "start", "doc_id").join(
        stored.select("sequence", "ids"), "sequence"
    )
    return _pad_sequences(
        joined.select("doc_id.doc_id", *plan.drop("doc_id").columns, "ids"),
        pad_id,
        max_length,
    )


def group_into_batches(sequences: DataFrame) -> DataFrame:
    """Return one row per ``batch_id`` with its ``input_ids`` matrix and each sequence's doc id, start and length."""
    sorted_slots = F.sort_array(
        F.collect_list(F.struct("slot", "doc_id", "start", "length", "input_ids"))
    )
    batches = sequences.groupBy("batch_id").agg(sorted_slots.alias("slots"))
    return batches.selectExpr(
        "batch_id",
        "slots.doc_id AS doc_ids",
        "slots.start AS starts",
        "slots.length AS lengths",
        "slots.input_ids",
    )


def _split_into_sequences(
    docs: DataFrame, encode: EncodingStep, max_length: int
) -> DataFrame:
    """Return each sequence's varint ``ids`` and ``start``, with its document's id, ``n_tokens`` and ``digest``."""

    def encode_and_split(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for encoded in encode(batches):
            ids = encoded["ids"].values.to_numpy()
            counts = np.diff(encoded["ids"].offsets).astype(np.int64)
            digests = np.fromiter(
                map(xxhash.xxh3_64_intdigest, np.split(ids, np.cumsum(counts)[:-1])),
                np.uint64,
            )
            n_seqs = -(-counts // max_length)
            doc_indices = counts_to_run_ids(n_seqs)
            starts = concat_ranges(np.zeros_like(n_seqs), n_seqs) * max_length
            yield pa.record_batch(
                {
                    "doc_id": encoded["doc_id"].take(doc_indices),
                    "digest": digests.view(np.int64)[doc_indices],
                    "n_tokens": counts[doc_indices],
                    "start": starts,
                    "ids": pack(
                        ids, np.minimum(counts[doc_indices] - starts, max_length)
                    ),
                }
            )

    texts = docs.selectExpr("bigint(doc_id) AS doc_id", "text")
    return texts.mapInArrow(
        encode_and_split,
        "doc_id long, digest long, n_tokens long, start long, ids binary",
    )


def _pad_sequences(sequences: DataFrame, pad_id: int, max_length: int) -> DataFrame:
    max_rows = max(1, _PADDING_BATCH_TOKENS // max_length)

    def pad(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for chunk in (
            batch.slice(start, max_rows)
            for batch in batches
            for start in range(0, len(batch), max_rows)
        ):
            ids, lengths = unpack(pa.chunked_array([chunk["ids"]]))
            padded_lengths = chunk["padded_length"].to_numpy()
            padded = np.full(padded_lengths.sum(), pad_id, np.int32)
            padded[concat_ranges(counts_to_offsets(padded_lengths)[:-1], lengths)] = ids
            yield chunk.drop_columns("ids").append_column(
                "input_ids", to_list_array(padded, padded_lengths)
            )

    return sequences.mapInArrow(
        pad,
        sequences.drop("ids").schema.toNullable().toDDL() + ", input_ids array<int>",
    )
