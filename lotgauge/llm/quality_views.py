"""Two disjoint feature views of a document, used for co-training.

Each feature lies in [0, 1] and is quantised to one byte, so a view is stored as a short binary value.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column
from pyspark.sql import functions as F

from lotgauge.llm.text import (
    Shingles,
    Words,
    count_flags_per_run,
    counts_to_run_ids,
    to_struct_array,
    make_text_udf,
    utf8_bytes,
)

_WORD_SLOTS = 128
_CATEGORY_SLOTS = 128
_NUM_MEASURES = 5
_STEPS_PER_MEASURE = 16

VIEW_WIDTHS = {
    "content": 256 + _WORD_SLOTS + 2,
    "metadata": _CATEGORY_SLOTS + _NUM_MEASURES * _STEPS_PER_MEASURE,
}


@dataclass(frozen=True)
class FeatureViews:
    """Builds both feature views from a page's ``text`` and the configured metadata columns.

    The ``content`` view holds byte and hashed word frequencies, plus word and bigram repetition rates. The
    ``metadata`` view holds hashed ``categories``, such as the source, and up to five ``measures``: numeric columns
    from the crawl, such as depth or link density, already scaled to [0, 1]. Null measures are treated as 0.

    If no measures are configured, five are derived from the text: size, line count, bytes per line, bytes per word and
    compression ratio. The views are then not independent, since repetitive text affects both.
    """

    categories: Sequence[str] = ("source", "lang")
    measures: Sequence[str] = ()

    def __post_init__(self) -> None:
        if len(self.measures) > _NUM_MEASURES:
            raise ValueError(
                f"The metadata view has room for {_NUM_MEASURES} measures."
            )

    def stored(self) -> Column:
        """Return a struct column containing both encoded views."""
        return self.mapped(
            lambda *views: to_struct_array(**dict(zip(VIEW_WIDTHS, views))),
            "content binary, metadata binary",
        )

    def mapped(
        self, func: Callable[[pa.Array, pa.Array], pa.Array], return_type: str
    ) -> Column:
        """Apply ``func`` to both views within the same UDF that computes them."""
        num_categories = len(self.categories)

        def apply_to_views(texts: pa.Array, *metadata_cols: pa.Array) -> pa.Array:
            words = Words.of(pc.ascii_lower(texts))
            measures = [
                col.to_numpy() for col in metadata_cols[num_categories:]
            ] or _text_measures(texts, words.counts)
            return func(
                _encode_features(_content_features(texts, words)),
                _encode_features(_metadata(metadata_cols[:num_categories], measures)),
            )

        category_hashes = (
            F.xxhash64(F.lit(name), F.col(name).cast("string"))
            for name in self.categories
        )
        measure_cols = (
            F.coalesce(F.nanvl(F.col(name).cast("double"), F.lit(0.0)), F.lit(0.0))
            for name in self.measures
        )
        return make_text_udf(apply_to_views, return_type)(
            "text",
            *(F.pmod(col, _CATEGORY_SLOTS) for col in category_hashes),
            *measure_cols,
        )


def decode_features(encoded: pa.Array, view: str) -> np.ndarray:
    """Decode a view into a feature matrix, with a trailing column of ones for the intercept."""
    data, _ = utf8_bytes(encoded.cast(pa.binary()))
    features = np.ones((len(encoded), VIEW_WIDTHS[view] + 1))
    np.divide(data.reshape(len(encoded), VIEW_WIDTHS[view]), 255, out=features[:, :-1])
    return features


def _content_features(texts: pa.Array, words: Words) -> np.ndarray:
    num_rows = len(texts)
    data, offsets = utf8_bytes(texts)
    byte_counts = np.array(
        [
            np.bincount(text_bytes, minlength=256)
            for text_bytes in np.split(data, offsets[1:-1])
        ]
    )
    row_ids = counts_to_run_ids(words.counts)
    slots = (words.vocabulary_hashes() % _WORD_SLOTS).astype(np.int64)[words.ids]
    word_counts = np.bincount(
        row_ids * _WORD_SLOTS + slots, minlength=num_rows * _WORD_SLOTS
    ).reshape(num_rows, _WORD_SLOTS)
    repeats_previous = (words.ids[1:] == words.ids[:-1]) & (row_ids[1:] == row_ids[:-1])
    bigrams = Shingles(words, 2)
    repeat_counts = [
        np.bincount(row_ids[1:][repeats_previous], minlength=num_rows),
        bigrams.counts - np.bincount(bigrams.sets()[0], minlength=num_rows),
    ]
    sqrt_freqs = [
        np.sqrt(counts / np.maximum(counts.sum(axis=1, keepdims=True), 1))
        for counts in (byte_counts, word_counts)
    ]
    return np.column_stack(
        [*sqrt_freqs, *(count / np.maximum(words.counts, 1) for count in repeat_counts)]
    )


def _text_measures(texts: pa.Array, word_counts: np.ndarray) -> list[np.ndarray]:
    data, offsets = utf8_bytes(texts)
    sizes = np.maximum(np.diff(offsets), 1)
    line_counts = count_flags_per_run(data == ord("\n"), offsets) + 1
    codec = pa.Codec("lz4_raw")
    compressed_sizes = np.array(
        [
            codec.compress(text_bytes).size
            for text_bytes in np.split(data, offsets[1:-1])
        ]
    )
    return [
        np.log2(sizes) / 20,
        np.log2(line_counts) / 12,
        np.log2(sizes / line_counts) / 12,
        sizes / np.maximum(word_counts, 1) / 16,
        compressed_sizes / sizes,
    ]


def _metadata(
    category_slots: Sequence[pa.Array], measures: Sequence[np.ndarray]
) -> np.ndarray:
    features = np.zeros((len(measures[0]), VIEW_WIDTHS["metadata"]))
    for slot in category_slots:
        # A small value strengthens the effective ridge penalty, so favouring a whole source takes more evidence.
        features[np.arange(len(features)), slot.to_numpy()] = 0.2
    # Use a piecewise linear encoding of each measure so that a linear model can fit nonlinear effects.
    encoded = np.hstack(
        [
            np.clip(
                value[:, None] * _STEPS_PER_MEASURE - np.arange(_STEPS_PER_MEASURE),
                0,
                1,
            )
            for value in measures
        ]
    )
    features[:, _CATEGORY_SLOTS : _CATEGORY_SLOTS + encoded.shape[1]] = encoded
    return features


def _encode_features(features: np.ndarray) -> pa.Array:
    return pa.array(
        [row.tobytes() for row in np.rint(features * 255).astype(np.uint8)], pa.binary()
    )
