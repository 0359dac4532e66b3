"""Exact unigram and bigram counts for two corpora with a shared vocabulary, joined to the texts being scored.

With one row per bigram, the shuffle would dominate the cost. Instead, texts are encoded to ids once and stored in
chunks of a few megabytes, and bigrams are hash-partitioned into enough shards to keep each one small. A chunk sends its
distinct bigrams to each shard as one packed request row. The shard aggregates across chunks and responds to each with
the totals, in request order. A bigram costs one entry per chunk regardless of its frequency, and the most frequent
bigrams are broadcast instead of being repeated in every response.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lotgauge.llm.text import (
    Words,
    to_list_array,
    counts_to_run_ids,
    run_sums,
    iter_slices,
    split_words,
)
from lotgauge.llm.varints import pack, unpack
from lotgauge.operators.joins import skew_aware_join
from lotgauge.sources.scratch import materialize

MODELS = ("target", "background")

# Reserved ids: the end-of-text token (also the context of a text's first word) and the out-of-vocabulary token.
BOUNDARY, UNKNOWN = 0, 1

CHUNK_BYTES = 2**22
SHARD_TOKENS = 1_500_000

_WORD_STATISTICS = [
    f"{model}_{statistic}" for model in MODELS for statistic in ("count", "followers")
]
_RESPONSE_COLUMNS = [f"{model}_reply" for model in MODELS]


class ModelCounts(NamedTuple):
    """Counts for one corpus: word frequencies, distinct successors per word, and bigram frequencies."""

    words: np.ndarray
    followers: np.ndarray
    bigrams: np.ndarray


class Chunk:
    """A chunk decoded within a task: its ``tokens``, and the ``contexts`` and ``words`` of its distinct bigrams.

    All three use chunk-local ids: head words keep their vocabulary ids, and the chunk's tail words are numbered next.
    """

    def __init__(
        self,
        chunk_table: pa.Table,
        tail_words: pa.Table,
        head_size: int,
        num_shards: int,
    ):
        self.tail_words = tail_words.sort_by("place")
        encoded, _ = unpack(chunk_table["tokens"])
        local_ids = np.full(max(head_size, encoded.max() + 1), UNKNOWN)
        known_ids = np.concatenate(
            [np.arange(head_size), head_size + self.tail_words["place"].to_numpy()]
        )
        local_ids[known_ids] = np.arange(len(known_ids))
        self.tokens = local_ids[encoded]
        self.ids = np.concatenate(
            [np.arange(head_size), self.tail_words["word"].to_numpy()]
        )

        self._keys = np.roll(self.tokens, 1) * len(known_ids) + self.tokens
        unique_keys, self.seen = np.unique(self._keys, return_counts=True)
        self.contexts, self.words = np.divmod(unique_keys, len(known_ids))
        self.shards = (
            _hash_bigrams(self.ids[self.contexts], self.ids[self.words]) % num_shards
        )
        self.by_shard = np.argsort(
            self.shards.astype(np.min_scalar_type(num_shards)), kind="stable"
        )

    def bigram_of_each_token(self) -> np.ndarray:
        """Return the index of the distinct bigram ending at each token."""
        indices = np.empty_like(self.tokens)
        indices[np.argsort(self._keys)] = counts_to_run_ids(self.seen)
        return indices


class BigramCounts:
    """Distributed counts for the ``target`` and ``background`` corpora. If ``background`` is None, ``docs`` is used.

    The vocabulary contains every lowercased word that occurs at least twice in the target. Its head, at most
    ``broadcast_words`` of the most frequent words, is looked up during encoding. Its tail is a table that is joined.
    """

    def __init__(
        self,
        docs: DataFrame,
        target: DataFrame,
        background: DataFrame | None,
        broadcast_words: int,
        broadcast_bigrams: int,
    ):
        head, tail = _build_vocabulary(target, broadcast_words)
        self._head_size = 2 + len(head)
        self.vocabulary_size = self._head_size + tail.count()

        corpora = (
            [(docs, "scored"), (background, "background")]
            if background
            else [(docs, "scored", "background")]
        )
        chunks = _encode_corpus(head, target, "target")
        for corpus in corpora:
            chunks = chunks.union(_encode_corpus(head, *corpus))
        self._chunks = materialize(
            chunks.withColumn("chunk", F.monotonically_increasing_id()), large_rows=True
        )
        non_head_words = self._chunks.select(
            "chunk", "scored", F.posexplode("others").alias("place", "spelling")
        )
        self._tail_words = materialize(
            skew_aware_join(non_head_words, tail, "spelling").drop("spelling")
        )

        sum_exprs = (
            f"coalesce(sum(n_tokens) FILTER (WHERE {predicate}), 0)"
            for predicate in ("true", *MODELS)
        )
        total_tokens, *model_tokens = self._chunks.selectExpr(*sum_exprs).first()
        self.tokens = dict(zip(MODELS, model_tokens))
        self._shards = max(
            -(-total_tokens // SHARD_TOKENS), self._chunks.rdd.getNumPartitions()
        )
        self._counted = materialize(
            self._count(broadcast_bigrams // max(self._shards, 1))
        )

    def map_chunks(
        self, score_fn: Callable[[Chunk, dict[str, ModelCounts]], dict], schema: str
    ) -> DataFrame:
        """Apply ``score_fn`` to each chunk and its per-model counts, returning ``doc_id`` and the computed columns."""
        head_size = self._head_size
        num_shards = self._shards
        partial_stats = self._counted.dropna(subset=_WORD_STATISTICS[0]).groupBy("word")
        word_stats = materialize(
            partial_stats.agg(*(F.sum(name).alias(name) for name in _WORD_STATISTICS))
        )
        head = word_stats.filter(F.col("word") < head_size).toArrow()
        frequent = (
            self._counted.dropna(subset="bigram")
            .select("bigram", *MODELS)
            .toArrow()
            .sort_by("bigram")
        )
        counts_bc = word_stats.sparkSession.sparkContext.broadcast(
            (head.combine_chunks(), frequent.combine_chunks())
        )

        def score_chunk(chunk_table: pa.Table, lookup_table: pa.Table) -> pa.Table:
            head, frequent = counts_bc.value
            chunk = Chunk(
                chunk_table,
                lookup_table.filter(pc.is_valid(lookup_table["place"])),
                head_size,
                num_shards,
            )
            responses = lookup_table.filter(pc.is_valid(lookup_table["shard"])).sort_by(
                "shard"
            )
            broadcast_keys = np.append(frequent["bigram"].to_numpy(), head_size**2)
            keys = _head_keys(chunk.contexts, chunk.words, head_size)
            positions = np.searchsorted(broadcast_keys, keys)
            response_indices = chunk.by_shard[
                (broadcast_keys[positions] != keys)[chunk.by_shard]
            ]

            def get_word_stat(statistic: str) -> np.ndarray:
                values = np.concatenate(
                    [
                        np.zeros(head_size, np.int64),
                        chunk.tail_words[statistic].to_numpy(),
                    ]
                )
                values[head["word"].to_numpy()] = head[statistic].to_numpy()
                return values

            def get_model_counts(model: str) -> ModelCounts:
                bigrams = np.append(frequent[model].to_numpy(), 0)[positions]
                bigrams[response_indices] = unpack(responses[f"{model}_reply"])[0]
                return ModelCounts(
                    get_word_stat(f"{model}_count"),
                    get_word_stat(f"{model}_followers"),
                    bigrams,
                )

            columns = score_fn(
                chunk, {model: get_model_counts(model) for model in MODELS}
            )
            return pa.table(
                {"doc_id": pc.list_flatten(chunk_table["doc_ids"]), **columns}
            )

        tail_words = skew_aware_join(
            self._tail_words.filter("scored").drop("scored"), word_stats, "word"
        )
        responses = self._counted.dropna(subset="chunk").select(
            "chunk", "shard", *_RESPONSE_COLUMNS
        )
        grouped_lookups = tail_words.unionByName(
            responses, allowMissingColumns=True
        ).groupBy("chunk")
        grouped_chunks = (
            self._chunks.filter("scored")
            .selectExpr("chunk AS own", "doc_ids", "tokens")
            .groupBy("own")
        )
        return grouped_chunks.cogroup(grouped_lookups).applyInArrow(
            score_chunk, f"doc_id long, {schema}"
        )

    def _count(self, broadcast_per_shard: int) -> DataFrame:
        """Aggregate each shard into three row types: responses, partial word statistics, and frequent bigrams."""
        head_size = self._head_size
        num_shards = self._shards

        def build_requests(chunk_table: pa.Table, tail_words: pa.Table) -> pa.Table:
            chunk = Chunk(chunk_table, tail_words, head_size, num_shards)
            shard_ids, sizes = np.unique(chunk.shards, return_counts=True)
            sender = chunk_table.drop_columns("tokens").take(
                np.zeros(len(shard_ids), int)
            )
            entries = {
                "contexts": chunk.ids[chunk.contexts],
                "words": chunk.ids[chunk.words],
                "seen": chunk.seen,
            }
            packed = {
                name: pack(values[chunk.by_shard], sizes)
                for name, values in entries.items()
            }
            return pa.table(
                {
                    **dict(zip(sender.column_names, sender.columns)),
                    "shard": shard_ids,
                    **packed,
                }
            )

        def answer_requests(requests: pa.Table) -> pa.Table:
            return _answer_shard_requests(requests, head_size, broadcast_per_shard)

        chunks = self._chunks.selectExpr("chunk AS sender", "scored", *MODELS, "tokens")
        cogrouped = chunks.groupBy("sender").cogroup(
            self._tail_words.drop("scored").groupBy("chunk")
        )
        fields = "shard long, contexts binary, words binary, seen binary"
        requests = cogrouped.applyInArrow(
            build_requests,
            f"{chunks.drop('tokens').schema.toNullable().toDDL()}, {fields}",
        )
        long_fields = (
            f"{name} long"
            for name in ("chunk", "shard", "word", *_WORD_STATISTICS, "bigram", *MODELS)
        )
        output_schema = ", ".join(
            [*long_fields, *(f"{name} binary" for name in _RESPONSE_COLUMNS)]
        )
        return requests.groupBy("shard").applyInArrow(answer_requests, output_schema)


def _answer_shard_requests(
    requests: pa.Table, head_size: int, max_broadcast: int
) -> pa.Table:
    """Aggregate one shard's requests into per-chunk responses, partial word statistics and bigrams to broadcast."""
    counts, sizes = unpack(requests["seen"])
    context_ids, context_codes = _factorize(unpack(requests["contexts"])[0])
    word_ids, word_codes = _factorize(unpack(requests["words"])[0])
    pairs, bigram_codes = _factorize(context_codes * len(word_ids) + word_codes)
    contexts, words = np.divmod(pairs, len(word_ids))
    is_scored, *masks = (
        np.repeat(requests[role].to_numpy(), sizes) for role in ("scored", *MODELS)
    )
    totals = {
        model: np.bincount(bigram_codes, counts * mask).astype(np.int64)
        for model, mask in zip(MODELS, masks)
    }

    # Every token is a context exactly once, so summing by context gives the word counts.
    statistics = {"word": context_ids}
    for model, model_totals in totals.items():
        statistics[f"{model}_count"] = np.bincount(contexts, model_totals).astype(
            np.int64
        )
        statistics[f"{model}_followers"] = np.bincount(
            contexts[model_totals > 0], minlength=len(context_ids)
        )

    keys = _head_keys(context_ids[contexts], word_ids[words], head_size)
    combined_totals = sum(totals.values())
    candidates = np.flatnonzero((keys >= 0) & (combined_totals > 2))
    frequent = candidates[np.argsort(-combined_totals[candidates])[:max_broadcast]]
    broadcast = {
        "bigram": keys[frequent],
        **{model: model_totals[frequent] for model, model_totals in totals.items()},
    }

    needs_response = is_scored & ~np.isin(bigram_codes, frequent, kind="table")
    responses = {"chunk": requests["sender"], "shard": requests["shard"]}
    for model, model_totals in totals.items():
        responses[f"{model}_reply"] = pack(
            model_totals[bigram_codes[needs_response]], run_sums(needs_response, sizes)
        )
    parts = [
        pa.table(responses).filter(requests["scored"]),
        pa.table(statistics).sort_by("word"),
        pa.table(broadcast),
    ]
    return pa.concat_tables(parts, promote_options="default")


def _factorize(values: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Dictionary-encode ``values``, returning the distinct values and each input's index into them."""
    encoded = pc.dictionary_encode(values)
    return encoded.dictionary.to_numpy(), encoded.indices.to_numpy().astype(np.int64)


def _hash_bigrams(contexts: np.ndarray, words: np.ndarray) -> np.ndarray:
    factor = np.uint64(0x9E3779B97F4A7C15)
    return (
        (contexts.view(np.uint64) * factor + words.view(np.uint64)) * factor
        >> np.uint64(32)
    ).view(np.int64)


def _head_keys(contexts: np.ndarray, words: np.ndarray, head_size: int) -> np.ndarray:
    """Return a unique key for each bigram with both words in the vocabulary head, and -1 for the rest."""
    return np.where(
        np.maximum(contexts, words) < head_size, contexts * head_size + words, -1
    )


def _iter_batch_slices(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[tuple[pa.Array, ...]]:
    for batch in batches:
        yield from iter_slices(*batch.columns, size=CHUNK_BYTES)
    # Python workers are reused across tasks and would otherwise retain their peak memory allocation.
    pa.default_memory_pool().release_unused()


def _build_vocabulary(
    target: DataFrame, broadcast_words: int
) -> tuple[pa.Array, DataFrame]:
    """Return the head words by descending count, and a table mapping each tail ``spelling`` to its ``word`` id."""

    def count_words(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for (texts,) in _iter_batch_slices(batches):
            yield pa.record_batch(
                pc.value_counts(split_words(pc.utf8_lower(texts))[0]).flatten(),
                ["spelling", "seen"],
            )

    partial_counts = target.select("text").mapInArrow(
        count_words, "spelling string, seen long"
    )
    repeated_words = (
        partial_counts.groupBy("spelling")
        .agg(F.sum("seen").alias("seen"))
        .filter("seen > 1")
    )
    words = materialize(
        repeated_words.withColumn("number", F.monotonically_increasing_id())
    )
    histogram = words.groupBy(F.length(F.bin("seen"))).count().collect()
    bits = next(
        low
        for low in range(63)
        if sum(rows for length, rows in histogram if length > low) <= broadcast_words
    )
    frequent = (
        words.filter(F.col("seen") >= 2**bits).select("spelling", "seen").toArrow()
    )
    head = (
        frequent.sort_by([("seen", "descending")])["spelling"]
        .combine_chunks()
        .cast(pa.string())
    )
    return head, words.filter(F.col("seen") < 2**bits).selectExpr(
        "spelling", f"number + {2 + len(head)} AS word"
    )


def _encode_corpus(head: pa.Array, corpus: DataFrame, *roles: str) -> DataFrame:
    """Encode a corpus as one row per chunk. Ids in ``tokens`` past the head range are offsets into ``others``."""

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for doc_ids, texts in _iter_batch_slices(batches):
            words = Words.of(pc.utf8_lower(texts))
            ids = (
                pc.index_in(words.vocabulary, value_set=head)
                .fill_null(UNKNOWN - 2)
                .to_numpy()
                .astype(np.int64)
                + 2
            )
            non_head_indices = np.flatnonzero(ids == UNKNOWN)
            ids[non_head_indices] = 2 + len(head) + np.arange(len(non_head_indices))
            tokens = np.insert(ids[words.ids], np.cumsum(words.counts), BOUNDARY)
            yield pa.record_batch(
                {
                    "doc_ids": to_list_array(doc_ids, [len(doc_ids)]),
                    "n_tokens": [len(tokens)],
                    "tokens": pack(tokens, [len(tokens)]),
                    "others": to_list_array(
                        words.vocabulary.take(non_head_indices), [len(non_head_indices)]
                    ),
                }
            )

    texts = corpus.selectExpr(
        f"bigint({'doc_id' if 'scored' in roles else 'NULL'}) AS doc_id", "text"
    )
    chunks = texts.mapInArrow(
        encode,
        "doc_ids array<long>, n_tokens long, tokens binary, others array<string>",
    )
    return chunks.withColumns(
        {role: F.lit(role in roles) for role in ("scored", *MODELS)}
    )
