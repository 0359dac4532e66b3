"""Length bucketing for training batches, minimising padding for a given number of buckets."""

from __future__ import annotations

from collections.abc import Mapping

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lotgauge.operators.ordered import rank, scan_in_ranges
from lotgauge.operators.reshape import create_local_df
from lotgauge.sources.scratch import materialize


def optimal_boundaries(histogram: Mapping[int, int], buckets: int) -> list[int]:
    """Return up to ``buckets`` ascending boundaries that minimise the cost of padding each sequence to its boundary."""
    lengths = sorted(histogram)
    buckets = min(buckets, len(lengths))
    cumulative_counts = np.cumsum(
        [0, *(histogram[length] for length in lengths)], dtype=np.int64
    )
    # min_cost[b, end] is the minimum total padded size for the first ``end`` lengths using ``b`` buckets.
    min_cost = np.full((buckets + 1, len(lengths) + 1), np.iinfo(np.int64).max // 2)
    min_cost[0, 0] = 0
    backpointers = np.zeros_like(min_cost)
    for end, length in enumerate(lengths, 1):
        costs = min_cost[:-1, :end] + length * (
            cumulative_counts[end] - cumulative_counts[:end]
        )
        min_cost[1:, end], backpointers[1:, end] = costs.min(axis=1), costs.argmin(
            axis=1
        )
    boundaries, end = [], len(lengths)
    for bucket in range(buckets, 0, -1):
        boundaries.append(lengths[end - 1])
        end = backpointers[bucket, end]
    return boundaries[::-1]


def pack_in_length_buckets(
    docs: DataFrame,
    max_length: int = 2048,
    buckets: int = 16,
    batch_tokens: int = 32_768,
    seed: int = 0,
) -> DataFrame:
    """Plan training batches from each document's ``n_tokens``. Returns one row per sequence and drops no tokens.

    Each document is split into sequences of ``max_length`` plus a remainder, described by ``doc_id``, ``start`` and
    ``length``. The length histogram, which has at most ``max_length`` rows, determines each sequence's ``bucket`` and
    ``padded_length``. Within a bucket, sequences are shuffled and then assigned a ``batch_id`` and ``slot`` in order.
    A batch holds up to ``batch_tokens`` tokens including padding, and only a bucket's last batch can be partial. Batch
    ids are consecutive from 0 across buckets. Numbering stays parallel even if one bucket holds most of the corpus.

    Duplicate rows are packed separately and distinguished by the 0-based ``copy``. Null is treated as a regular id.
    Null or non-positive token counts produce no sequences, and empty input returns no rows. Other columns are ignored.
    The plan is independent of input row order.
    """
    if not 1 <= max_length <= batch_tokens or buckets < 1:
        raise ValueError(
            "Packing needs a bucket, and batches that hold a sequence of the greatest length."
        )
    doc_counts = materialize(
        docs.groupBy("doc_id", F.expr("bigint(n_tokens) AS n_tokens")).count()
    )
    sequences = (
        doc_counts.filter("n_tokens > 0")
        .withColumn("copy", F.expr("explode(sequence(0L, count - 1))"))
        .withColumn(
            "start", F.expr(f"explode(sequence(0L, n_tokens - 1, {max_length}))")
        )
        .selectExpr(
            "doc_id",
            "n_tokens",
            "copy",
            "start",
            f"least(n_tokens - start, {max_length}) AS length",
        )
    )
    histogram = dict(sequences.groupBy("length").count().collect())
    layout = create_local_df(
        docs.sparkSession,
        _layout(histogram, optimal_boundaries(histogram, buckets), batch_tokens),
        "length long, bucket int, padded_length long, slots long, first_batch long",
    )
    key_cols = [F.col(name) for name in ("doc_id", "n_tokens", "copy", "start")]
    random_order = [F.xxhash64(F.lit(seed), *key_cols), *key_cols]
    ranked = scan_in_ranges(
        sequences.join(F.broadcast(layout), "length"),
        ["bucket"],
        random_order,
        place=rank(),
    )
    return ranked.selectExpr(
        "doc_id",
        "copy",
        "start",
        "length",
        "bucket",
        "padded_length",
        "first_batch + (place - 1) div slots AS batch_id",
        "int((place - 1) % slots) AS slot",
    )


def _layout(
    histogram: Mapping[int, int], boundaries: list[int], batch_tokens: int
) -> list[tuple[int, ...]]:
    rows, first_batch = [], 0
    for bucket, (prev_boundary, boundary) in enumerate(
        zip([0, *boundaries], boundaries)
    ):
        lengths = [length for length in histogram if prev_boundary < length <= boundary]
        batch_size = batch_tokens // boundary
        rows += [
            (length, bucket, boundary, batch_size, first_batch) for length in lengths
        ]
        first_batch += -(-sum(histogram[length] for length in lengths) // batch_size)
    return rows
