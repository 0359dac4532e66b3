"""Store a corpus's token ids as ORC files sorted by document id.

ORC applies integer run-length encoding to the token ids, list lengths and document ids, in stripes that tasks read
independently. Sorting makes the row index min/max statistics selective, and Bloom filters rule out absent ids within
those ranges, so a document lookup decodes a single row group.
"""

from __future__ import annotations

import os
import re
import zlib
from array import array
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from lotgauge.llm.text import Words, to_list_array, run_sums, iter_slices
from lotgauge.operators.ordered import scan_in_blocks, sum_before

SCHEMA = "doc_id long, shard int, n_tokens long, ids array<int>"

# Runs inside a task, mapping batches of ``doc_id`` and ``text`` to batches of ``doc_id`` and ``ids``.
EncodingStep = Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]

# A plain word consists of Latin-1 letters, optionally followed by these punctuation marks.
_LETTER_CHARS = "".join(filter(str.isalpha, map(chr, range(256))))
_PUNCTUATION = ".,;:!?#$%&*"
_PLAIN_WORD = re.compile(f"([{_LETTER_CHARS}]+)([{re.escape(_PUNCTUATION)}]*)")


class _CachingEncoder:
    """A tokenizer wrapper with a bounded cache of encoded words."""

    def __init__(self, definition: str, remembered_words: int):
        # Spark already runs one task per core.
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        self._tokenizer = Tokenizer.from_str(definition)
        self._tokenizer.no_truncation()
        self._tokenizer.no_padding()
        self._model = self._tokenizer.model
        self._spelling = self._letter_spelling()
        self._known: dict[str, bytes] = {}
        self._remembered_words = remembered_words

    def by_text(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Encode each text whole, returning the flattened token ids and the token count per text."""
        return _unpack_token_ids([self._encode(text) for text in texts.to_pylist()])

    def by_word(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Like ``by_text``, but assemble the result from the cached token ids of each distinct word."""
        words, cache = Words.of(texts), self._known
        # Evict the newest entries first, since frequent words tend to be cached early.
        while len(cache) > self._remembered_words:
            cache.popitem()
        vocabulary = words.vocabulary.to_numpy(zero_copy_only=False).tolist()
        ids, sizes = _unpack_token_ids(
            [cache.get(word) or self._learn(word) for word in vocabulary]
        )
        return to_list_array(ids, sizes).take(words.ids).flatten().to_numpy(), run_sums(
            sizes[words.ids], words.counts
        )

    def _learn(self, word: str) -> bytes:
        """Encode and cache a word. Plain letters go directly to the model, at a quarter of the full tokenizer cost."""
        plain_match = self._spelling and _PLAIN_WORD.fullmatch(word)
        if not plain_match:
            ids = self._encode(word)
        elif plain_match[2]:
            ids = b"".join(
                [
                    self._known.get(part) or self._learn(part)
                    for part in plain_match.groups()
                ]
            )
        else:
            ids = array(
                "i",
                [
                    token.id
                    for token in self._model.tokenize(word.translate(self._spelling))
                ],
            ).tobytes()
        self._known[word] = ids
        return ids

    def _encode(self, text: str) -> bytes:
        return array(
            "i", self._tokenizer.encode(text, add_special_tokens=False).ids
        ).tobytes()

    def _letter_spelling(self) -> dict[int, str] | None:
        """Map each letter to its pre-tokenized form, or return None unless plain words split just before punctuation."""
        normalizer = self._tokenizer.normalizer
        pre_tokenizer = self._tokenizer.pre_tokenizer
        added_tokens = [
            token.content
            for token in self._tokenizer.get_added_tokens_decoder().values()
        ]
        if pre_tokenizer is None or any(
            set(token) <= set(_LETTER_CHARS + _PUNCTUATION) for token in added_tokens
        ):
            return None

        def pre_tokenize(text: str) -> list[str]:
            normalized = text if normalizer is None else normalizer.normalize_str(text)
            return [piece for piece, _ in pre_tokenizer.pre_tokenize_str(normalized)]

        char_map = {
            ord(letter): "".join(pre_tokenize(letter)) for letter in _LETTER_CHARS
        }
        mapped = _LETTER_CHARS.translate(char_map)
        return (
            char_map
            if all(
                pre_tokenize(_LETTER_CHARS + mark) == [mapped, *pre_tokenize(mark)]
                for mark in _PUNCTUATION
            )
            else None
        )


def tokenize(
    docs: DataFrame, tokenizer_file: str, end_id: int, by_word: bool = False
) -> DataFrame:
    """Tokenize each full text, returning ``doc_id`` and token ``ids`` with ``end_id`` appended, in input order.

    Null text is treated as empty, and no other special tokens are added. Set ``by_word`` only if the tokenizer drops
    ASCII whitespace and no token spans it. Each distinct word is then encoded once, which gives the same ids several
    times faster. The tokenizer file only needs to exist on the driver.
    """
    encode = make_encoding_step(docs.sparkSession, tokenizer_file, end_id, by_word)
    return docs.selectExpr("bigint(doc_id) AS doc_id", "text").mapInArrow(
        encode, "doc_id long, ids array<int>"
    )


def make_encoding_step(
    spark: SparkSession,
    tokenizer_file: str,
    end_id: int,
    by_word: bool = False,
    remembered_words: int = 1_000_000,
) -> EncodingStep:
    """Build the function that ``tokenize`` runs in each task.

    ``remembered_words`` is the word cache size. It trades worker memory for speed and does not affect the token ids.
    """
    with open(tokenizer_file, encoding="utf-8") as file:
        broadcast = spark.sparkContext.broadcast({"definition": file.read()})

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        # Workers retain broadcast values across tasks, so storing the encoder here preserves its cache.
        if "encoder" not in broadcast.value:
            broadcast.value["encoder"] = _CachingEncoder(
                broadcast.value["definition"], remembered_words
            )
        encoder = broadcast.value["encoder"]
        for batch in batches:
            for doc_ids, texts in iter_slices(*batch.columns, size=2**21):
                ids, counts = (
                    encoder.by_word(texts) if by_word else encoder.by_text(texts)
                )
                ids_with_eos = to_list_array(
                    np.insert(ids, np.cumsum(counts), end_id), counts + 1
                )
                yield pa.record_batch({"doc_id": doc_ids, "ids": ids_with_eos})

    return encode


def write_token_store(
    docs: DataFrame,
    path: str,
    tokenizer_file: str,
    end_id: int,
    by_word: bool = False,
    stripe_bytes: int = 2**24,
    row_index_stride: int = 1000,
) -> None:
    """Write the output of ``tokenize`` to a new directory at ``path``, sorted by ascending ``doc_id``.

    Range partitioning produces one file per ``shard``, and texts are tokenized after the shuffle, as they are written.
    Null ids sort first. Rows with duplicate ids are all written. An empty input produces an empty store. Other columns
    are ignored.
    """
    encoded = tokenize(
        docs.select("doc_id", "text").orderBy("doc_id"), tokenizer_file, end_id, by_word
    )
    sharded = encoded.selectExpr(
        "doc_id",
        "spark_partition_id() AS shard",
        "bigint(size(ids)) AS n_tokens",
        "ids",
    )
    options = {
        "compression": "zstd",
        "orc.stripe.size": stripe_bytes,
        "orc.rows.between.memory.checks": row_index_stride,
        "orc.create.index": "true",
        "orc.row.index.stride": row_index_stride,
        "orc.bloom.filter.columns": "doc_id",
        "orc.bloom.filter.fpp": 0.01,
    }
    sharded.write.options(**options).orc(path)


def read_token_store(spark: SparkSession, path: str) -> DataFrame:
    """Read a token store. Filters on ``doc_id`` are pushed down to the ORC indexes and Bloom filters."""
    return spark.read.schema(SCHEMA).orc(path)


def build_token_index(store: DataFrame) -> DataFrame:
    """Return ``doc_id``, the global token offset ``start``, ``n_tokens`` and the checksum ``ids_crc32`` for each row.

    The checksum covers the token ids as little-endian uint32. It also breaks ties between rows that share a ``doc_id``.
    """

    def add_checksums(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            values, offsets = (
                batch["ids"].values.to_numpy(),
                batch["ids"].offsets.to_pylist(),
            )
            id_arrays = (
                values[start:end].astype("<u4")
                for start, end in zip(offsets, offsets[1:])
            )
            yield batch.drop_columns("ids").append_column(
                "ids_crc32", pa.array(map(zlib.crc32, id_arrays), pa.int64())
            )

    stored = store.select("doc_id", "shard", "n_tokens", "ids")
    checksums = stored.mapInArrow(
        add_checksums, "doc_id long, shard int, n_tokens long, ids_crc32 long"
    )
    order_cols = [F.col("doc_id"), F.col("ids_crc32")]
    with_offsets = scan_in_blocks(
        checksums, [], order_cols, F.col("shard"), start=sum_before(F.col("n_tokens"))
    )
    return with_offsets.select("doc_id", "start", "n_tokens", "ids_crc32")


def _unpack_token_ids(packed: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
    return (
        np.frombuffer(b"".join(packed), np.int32),
        np.fromiter(map(len, packed), np.int64, len(packed)) // 4,
    )
