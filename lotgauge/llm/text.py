"""Words and shingles of many texts at once, for use inside tasks.

A word is a run of characters other than ASCII white space. Texts are handled in slices of bounded size, so a task's
memory depends on its longest text and not on its partition. A null text is an empty one.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import Column
from pyspark.sql import functions as F

SLICE_BYTES = 2**20
SLICE_ROWS = 4096


def iter_slices(
    *columns: pa.Array, size: int = SLICE_BYTES
) -> Iterator[tuple[pa.Array, ...]]:
    """Cut parallel columns into runs of rows that hold about ``size`` bytes of text. No text is cut."""
    weights = np.full(len(columns[0]), size // SLICE_ROWS)
    filled = []
    for column in columns:
        if column.type in (pa.string(), pa.large_string()):
            column = pc.fill_null(column, "").cast(pa.string())
            weights += pc.binary_length(column).to_numpy()
        filled.append(column)
    starts = np.flatnonzero(
        np.diff(counts_to_offsets(weights)[:-1] // size, prepend=-1)
    )
    for start, end in zip(starts, [*starts[1:], len(weights)]):
        yield tuple(column[start:end] for column in filled)


def make_text_udf(
    kernel: Callable[..., pa.Array], returns: str, size: int = SLICE_BYTES
) -> Callable[..., Column]:
    """A column function from a ``kernel`` that maps slices of its arguments to one value per row."""

    def evaluate(*columns: pa.Array) -> pa.Array:
        values = pa.concat_arrays(
            [kernel(*part) for part in iter_slices(*columns, size=size)]
        )
        # A worker outlives its task, and would hold on to the most memory that any step has needed.
        pa.default_memory_pool().release_unused()
        return values

    return F.arrow_udf(evaluate, returns)


def to_struct_array(**fields: np.ndarray | pa.Array) -> pa.StructArray:
    return pa.StructArray.from_arrays(list(fields.values()), names=list(fields))


def to_list_array(values: np.ndarray | pa.Array, counts: np.ndarray) -> pa.ListArray:
    """One list per count, taking the values in order."""
    return pa.ListArray.from_arrays(
        pa.array(counts_to_offsets(counts), pa.int32()), values
    )


def counts_to_offsets(counts: np.ndarray) -> np.ndarray:
    """Where each of some consecutive runs starts, and where the last one ends."""
    return np.concatenate([[0], np.cumsum(counts, dtype=np.int64)])


def counts_to_run_ids(counts: np.ndarray) -> np.ndarray:
    """For every element of some consecutive runs, the number of its run."""
    return np.repeat(np.arange(len(counts)), counts)


def concat_ranges(starts: np.ndarray, counts: np.ndarray) -> np.ndarray:
    """``counts[i]`` consecutive numbers from each ``starts[i]``, one run after another."""
    offsets = counts_to_offsets(counts)
    return np.repeat(starts - offsets[:-1], counts) + np.arange(offsets[-1])


def run_sums(values: np.ndarray, counts: np.ndarray) -> np.ndarray:
    """The total of each of some consecutive runs of integers."""
    return np.diff(counts_to_offsets(values)[counts_to_offsets(counts)])


def utf8_bytes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The bytes of all the texts, and the offsets that part them."""
    offsets = np.frombuffer(
        texts.buffers()[1], np.int32, len(texts) + 1, 4 * texts.offset
    )
    return (
        np.frombuffer(texts.buffers()[2] or b"", np.uint8)[offsets[0] : offsets[-1]],
        offsets - offsets[0],
    )


def count_flags_per_run(flags: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """How many flags are set from each offset to the next."""
    return np.diff(np.searchsorted(np.flatnonzero(flags), offsets))


def is_space(data: np.ndarray) -> np.ndarray:
    return (data == 0x20) | ((data >= 0x09) & (data <= 0x0D))


def word_count(text: Column | str) -> Column:
    """The number of words in a text; 0 for null."""

    def count(texts: pa.Array) -> pa.Array:
        data, offsets = utf8_bytes(texts)
        space = is_space(data)
        follows_gap = np.concatenate([[True], space])
        follows_gap[offsets] = True
        return pa.array(count_flags_per_run(follows_gap[:-1] & ~space, offsets))

    return make_text_udf(count, "long")(text)


def split_words(texts: pa.Array) -> tuple[pa.Array, np.ndarray]:
    """All words in order, and how many each text has."""
    trimmed = pc.ascii_trim_whitespace(texts)
    words = pc.ascii_split_whitespace(
        pc.if_else(pc.equal(trimmed, ""), pa.scalar(None, pa.string()), trimmed)
    )
    return words.flatten(), np.diff(words.offsets.to_numpy()).astype(np.int64)


@dataclass(frozen=True)
class Words:
    """The words of some texts as ``ids`` into their own ``vocabulary``, with the ``counts`` that each text has."""

    vocabulary: pa.Array
    ids: np.ndarray
    counts: np.ndarray

    @classmethod
    def of(cls, texts: pa.Array) -> Words:
        words, counts = split_words(texts)
        encoded = pc.dictionary_encode(words)
        return cls(
            encoded.dictionary, encoded.indices.to_numpy().astype(np.int64), counts
        )

    def vocabulary_hashes(self) -> np.ndarray:
        """A 64-bit hash per id, which is the same for a word wherever it is met."""
        words = self.vocabulary.cast(pa.binary()).to_numpy(zero_copy_only=False)
        return np.fromiter(map(xxhash.xxh3_64_intdigest, words), np.uint64, len(words))


class Shingles:
    """Every window of ``width`` words, in order. A shorter text with a word has one: its whole sequence."""

    def __init__(self, words: Words, width: int):
        self._words = words
        self._padding = len(words.vocabulary)
        missing = np.where(words.counts > 0, np.maximum(width - words.counts, 0), 0)
        padded = np.insert(
            words.ids, np.repeat(np.cumsum(words.counts), missing), self._padding
        )
        self.counts = np.maximum(words.counts + missing - width + 1, 0)
        self.owners = counts_to_run_ids(self.counts)
        starts = concat_ranges(
            counts_to_offsets(words.counts + missing)[:-1], self.counts
        )
        self._columns = [padded[place:][starts] for place in range(width)]
        self.key_bits = 63 - len(self.counts).bit_length()

    def hashes(self) -> np.ndarray:
        """A 64-bit hash per shingle, which is the same wherever it is met."""
        word_hashes = np.append(self._words.vocabulary_hashes(), np.uint64(0))
        hashes = np.zeros(len(self.owners), np.uint64)
        for column in self._columns:
            hashes += word_hashes[column]
            hashes *= np.uint64(0x9E3779B97F4A7C15)
        return hashes

    def keys(self) -> np.ndarray:
        """A number of ``key_bits`` bits per shingle. Among these texts, equal numbers mean equal words, exactly."""
        base = self._padding + 1
        keys, span = self._columns[0], base
        for column in self._columns[1:]:
            if (span * base) >> self.key_bits:
                renumbered = pc.dictionary_encode(keys)
                keys = renumbered.indices.to_numpy().astype(np.int64)
                span = len(renumbered.dictionary)
            keys, span = keys * base + column, span * base
        return keys

    def sets(self) -> tuple[np.ndarray, np.ndarray]:
        """The distinct shingles of each text, as parallel arrays of text numbers and keys."""
        pairs = np.sort((self.owners << self.key_bits) | self.keys())
        pairs = pairs[np.diff(pairs, prepend=-1) != 0]
        return pairs >> self.key_bits, pairs & ((1 << self.key_bits) - 1)
