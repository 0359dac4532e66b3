"""Executor-side computations on word shingle sets: circulant MinHash LSH bands and exact Jaccard similarity."""

from __future__ import annotations

import math
from dataclasses import dataclass
from fractions import Fraction
from functools import cached_property

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from numpy.lib.stride_tricks import sliding_window_view

from lotgauge.llm.text import (
    Shingles,
    Words,
    to_list_array,
    counts_to_offsets,
    to_struct_array,
)

# Number of shingles processed per rank lookup or matrix multiplication.
_CHUNK_SIZE = 2048


@dataclass(frozen=True)
class SimilarityCriterion:
    """Two texts match if the Jaccard similarity of their ASCII-lowercased shingle sets meets the threshold."""

    shingle_words: int
    threshold: Fraction

    def reached(self, count, total):
        """Check whether ``count / total`` meets the threshold, using exact arithmetic on arrays or columns."""
        return count * self.threshold.denominator >= total * self.threshold.numerator

    def shingles(self, texts: pa.Array) -> Shingles:
        return Shingles(Words.of(pc.ascii_lower(texts)), self.shingle_words)

    def shingle_hashes(self, texts: pa.Array) -> pa.Array:
        """Return the list of distinct shingle hashes for each text."""
        shingles = self.shingles(texts)
        hashes = [
            pc.unique(part)
            for part in np.split(
                shingles.hashes().view(np.int64), np.cumsum(shingles.counts)[:-1]
            )
        ]
        return to_list_array(
            pa.concat_arrays(hashes), np.array([len(part) for part in hashes])
        )

    def linked_pairs(self, left: pa.Array, right: pa.Array) -> pa.Array:
        """Check element-wise whether ``left`` matches ``right``. Compares the actual words, not hashes."""
        n_pairs = len(left)
        shingles = self.shingles(pa.concat_arrays([left, right]))
        text_ids, keys = shingles.sets()
        merged = np.sort(((text_ids % n_pairs) << shingles.key_bits) | keys)
        intersection = np.bincount(
            merged[np.diff(merged, prepend=-1) == 0] >> shingles.key_bits,
            minlength=n_pairs,
        )
        union = np.bincount(text_ids % n_pairs, minlength=n_pairs) - intersection
        return pa.array((intersection > 0) & self.reached(intersection, union))

    def link_matrix(self, texts: pa.Array) -> np.ndarray:
        """Return the pairwise match matrix for a bounded number of texts. Compares the actual words, not hashes."""
        text_ids, keys = self.shingles(texts).sets()
        sizes = np.bincount(text_ids, minlength=len(texts))
        _, shingle_ids, doc_freq = np.unique(
            keys, return_inverse=True, return_counts=True
        )
        is_shared = doc_freq[shingle_ids] > 1
        text_ids = text_ids[is_shared]
        shingle_ids = (np.cumsum(doc_freq > 1) - 1)[shingle_ids[is_shared]]
        intersection = np.zeros((len(texts), len(texts)), np.int64)
        n_shared = np.count_nonzero(doc_freq > 1)
        for chunk_start in range(0, n_shared, _CHUNK_SIZE):
            in_chunk = (shingle_ids >= chunk_start) & (
                shingle_ids < chunk_start + _CHUNK_SIZE
            )
            incidence = np.zeros(
                (len(texts), min(_CHUNK_SIZE, n_shared - chunk_start)), np.float32
            )
            incidence[text_ids[in_chunk], shingle_ids[in_chunk] - chunk_start] = 1
            intersection += (incidence @ incidence.T).astype(np.int64)
        return (intersection > 0) & self.reached(
            intersection, sizes[:, None] + sizes - intersection
        )


@dataclass(frozen=True)
class CirculantMinHash:
    """C-MinHash (Li and Li, 2022), which uses two permutations instead of one per signature coordinate.

    Shingles are hashed to positions in a fixed universe. The first permutation shuffles the positions. The second
    ranks them and is circularly shifted one step per coordinate, so a shingle's ranks are contiguous in memory.
    """

    resemblance: SimilarityCriterion
    band_rows: int
    miss_rate: float
    seed: int
    universe_bits: int = 20

    @property
    def bands(self) -> int:
        """Number of bands needed to limit the false negative rate at the threshold to ``miss_rate``."""
        band_miss_prob = 1 - float(self.resemblance.threshold) ** self.band_rows
        return (
            math.ceil(math.log(self.miss_rate, band_miss_prob)) if band_miss_prob else 1
        )

    def signatures(self, shingles: Shingles) -> np.ndarray:
        """Compute each text's MinHash signature: its minimum shingle rank for each coordinate."""
        initial_perm, shifted_ranks = self._permutations
        positions = initial_perm[
            (shingles.hashes() >> np.uint64(64 - self.universe_bits)).view(np.int64)
        ]
        signatures = np.full(
            (len(shingles.counts), shifted_ranks.shape[1]), len(initial_perm), np.int32
        )
        offsets = counts_to_offsets(shingles.counts).tolist()
        for signature, start, end in zip(signatures, offsets, offsets[1:]):
            for chunk_start in range(start, end, _CHUNK_SIZE):
                ranks = shifted_ranks[
                    positions[chunk_start : min(chunk_start + _CHUNK_SIZE, end)]
                ]
                np.minimum(signature, ranks.min(axis=0), out=signature)
        return signatures

    def sketch(self, texts: pa.Array) -> pa.Array:
        """Return each text's exact shingle set size, a digest for exact deduplication, and one LSH bucket per band."""
        shingles = self.resemblance.shingles(texts)
        bands = (
            self.signatures(shingles).reshape(len(texts), self.bands, self.band_rows)
            + 1
        )
        weights = (
            np.random.default_rng([self.seed, 1]).integers(
                2**63, size=(self.bands, self.band_rows)
            )
            | 1
        )
        return to_struct_array(
            n_shingles=np.bincount(shingles.sets()[0], minlength=len(texts)),
            digest=pa.array(
                map(xxhash.xxh3_128_digest, texts.cast(pa.binary()).to_pylist()),
                pa.binary(),
            ),
            buckets=to_list_array(
                (bands * weights).sum(axis=2).ravel(), np.full(len(texts), self.bands)
            ),
        )

    @cached_property
    def _permutations(self) -> tuple[np.ndarray, np.ndarray]:
        """The first permutation, and each position's ranks under every circular shift of the second."""
        rng = np.random.default_rng([self.seed, 0])
        universe_size = 2**self.universe_bits
        n_hashes = self.bands * self.band_rows
        initial_perm, ranks = (
            rng.permutation(universe_size).astype(np.int32) for _ in range(2)
        )
        return initial_perm, sliding_window_view(
            np.resize(ranks, universe_size + n_hashes)[1:], n_hashes
        )
