"""Score documents by cross-entropy difference (Moore and Lewis, 2010).

The target and background models are word bigram models with the same vocabulary and smoothing: absolute discounting
with a discount of one, interpolated with add-one unigrams. With ``n(v)`` distinct words observed after ``v``,

    P(w | v) = (max(c(v, w) - 1, 0) + n(v) P(w)) / c(v).

Discounting by a full count prevents a bigram that occurs only once, in the scored text, from lowering that text's loss.

A text's loss decomposes into a per-token term that depends only on the word, minus a gain for each bigram observed at
least twice. The vocabulary and all counts are exact, cover the full corpora, and remain distributed.
"""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lotgauge.llm.bigram_counts import (
    BOUNDARY,
    MODELS,
    BigramCounts,
    Chunk,
    ModelCounts,
)
from lotgauge.llm.text import run_sums

# Fixed-point scale. Losses are summed as integers so that the result is independent of row order.
_UNITS_PER_BIT = 2**16


def cross_entropy_difference(
    docs: DataFrame,
    target: DataFrame,
    background: DataFrame | None = None,
    *,
    broadcast_words: int = 500_000,
    broadcast_bigrams: int = 1_000_000,
) -> DataFrame:
    """Return ``n_tokens``, the mean losses ``target_bits`` and ``background_bits``, and ``score`` per ``doc_id``.

    ``score`` is the target loss minus the background loss. Lower scores mean a document is more similar to ``target``
    and less similar to ``background``, which defaults to ``docs``.

    The vocabulary has no size limit and contains every word that occurs at least twice in the target. All other words
    map to a single unknown token. ``broadcast_words`` and ``broadcast_bigrams`` limit how many words and bigrams are
    broadcast rather than joined, and do not affect the result.

    Null or empty text has only the end-of-text token. Each text is scored by a single task and is never truncated. Rows
    with the same id, including null, are scored as one document, and duplicate rows are all counted. An empty corpus
    yields a uniform model, and empty input yields no rows. Other columns are ignored.
    """
    counts = BigramCounts(docs, target, background, broadcast_words, broadcast_bigrams)
    add_one_totals = {
        name: counts.tokens[name] + counts.vocabulary_size for name in MODELS
    }

    def score_chunk(
        chunk: Chunk, models: dict[str, ModelCounts]
    ) -> dict[str, np.ndarray]:
        n_tokens = np.diff(np.flatnonzero(chunk.tokens == BOUNDARY), prepend=-1)
        losses = {
            name: _bigram_losses(chunk, model, add_one_totals[name])
            for name, model in models.items()
        }
        bigram_indices = chunk.bigram_of_each_token()
        return {
            "n_tokens": n_tokens,
            **{
                name: run_sums(losses[name][bigram_indices], n_tokens)
                for name in MODELS
            },
        }

    row_losses = counts.map_chunks(
        score_chunk, "n_tokens long, target long, background long"
    )
    totals = row_losses.groupBy("doc_id").agg(
        *(F.sum(name).alias(name) for name in ("n_tokens", *MODELS))
    )
    normalizer = F.col("n_tokens") * _UNITS_PER_BIT
    return totals.select(
        "doc_id",
        "n_tokens",
        *((F.col(name) / normalizer).alias(f"{name}_bits") for name in MODELS),
        ((F.col("target") - F.col("background")) / normalizer).alias("score"),
    )


def _quantize_bits(bits: np.ndarray) -> np.ndarray:
    return np.rint(bits * _UNITS_PER_BIT).astype(np.int64)


def _word_loss(
    counts: np.ndarray, successor_counts: np.ndarray, total: int
) -> np.ndarray:
    """Return each word's unigram loss plus its backoff loss as a context, assuming its bigrams occur at most once."""
    backoff_weight = np.maximum(successor_counts, 1) / np.maximum(counts, 1)
    return _quantize_bits(-np.log2(backoff_weight)) + _quantize_bits(
        -np.log2((counts + 1) / total)
    )


def _bigram_gain(
    counts: np.ndarray,
    successor_counts: np.ndarray,
    word_counts: np.ndarray,
    total: int,
) -> np.ndarray:
    """Return the reduction in token loss for bigrams with the given ``counts``."""
    expected = np.maximum(successor_counts, 1) * ((word_counts + 1) / total)
    return _quantize_bits(np.log2(1 + np.maximum(counts - 1, 0) / expected))


def _bigram_losses(chunk: Chunk, model: ModelCounts, total: int) -> np.ndarray:
    """Return the loss attributed to the second token of each distinct bigram in the chunk."""
    gains = _bigram_gain(
        model.bigrams, model.followers[chunk.contexts], model.words[chunk.words], total
    )
    return _word_loss(model.words, model.followers, total)[chunk.words] - gains
