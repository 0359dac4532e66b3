"""Mix sources to target weights using weighted fair queueing (Demers, Keshav and Shenker, 1989).

Each source has a queue of documents, reshuffled for each epoch. A document's virtual finish time is its source's
cumulative token count, including the document, divided by the source's target. Sorting by finish time interleaves the
sources in their target proportions throughout the stream, which is then truncated to the token budget.
"""

from __future__ import annotations

from collections.abc import Callable, Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lotgauge.llm.repeated_rows import (
    filter_ambiguous_rows,
    deduplicate_by_key,
    find_duplicate_ids,
)
from lotgauge.operators.joins import skew_aware_join, bloom_anti_join
from lotgauge.operators.ordered import rank, scan_in_ranges, sum_before
from lotgauge.sources.scratch import materialize

Weighting = Callable[[DataFrame], DataFrame]
"""Adds a ``weight`` column to a DataFrame with one row per ``source``."""

# Null-safe join key for the source.
_SOURCE_KEY_SQL = "coalesce(concat('+', string(source)), '-') AS queue"


def named_weights(
    weights: Mapping[str | None, float], default: float = 0.0
) -> Weighting:
    """Return a weighting that looks up each source's weight by name."""
    weight = F.coalesce(
        *(
            F.when(F.col("source").eqNullSafe(name), float(value))
            for name, value in weights.items()
        ),
        F.lit(default),
    )
    return lambda sources: sources.withColumn("weight", weight)


def cyclic_weights(pattern: Sequence[float]) -> Weighting:
    """Return a weighting that cycles through ``pattern`` over the sources in code point order, nulls last."""

    def add_weights(sources: DataFrame) -> DataFrame:
        ranked = scan_in_ranges(
            sources, [], [F.isnull("source"), F.col("source")], place=rank()
        )
        weight = F.get(
            F.lit([float(value) for value in pattern]),
            ((F.col("place") - 1) % len(pattern)).cast("int"),
        )
        return ranked.withColumn("weight", weight).drop("place")

    return add_weights


class SourceMix:
    """A weighted mix of documents, each identified by ``doc_id``, ``source`` and ``size`` in tokens.

    The token budget is ``budget_share`` times the corpus size, allocated to sources by weight. Each source is capped at
    ``max_epochs`` times its size, and any excess is redistributed to the others by weight. Documents are never split,
    so a source falls short of its target by less than one document, and the total never exceeds the budget.

    Null is a valid source and a valid id. Null or negative sizes and weights are treated as 0. Rows are deduplicated
    on the three columns, and other columns are ignored. The mix depends on ``seed`` but not on row order. Empty input
    produces an empty mix. Neither a whole source nor the list of sources is ever collected into a single task.
    """

    def __init__(
        self,
        docs: DataFrame,
        weighting: Weighting,
        budget_share: float = 1.0,
        max_epochs: int = 1,
        seed: int = 0,
    ):
        if max_epochs < 1 or budget_share < 0:
            raise ValueError(
                "A mix needs at least one epoch and a budget that is not negative."
            )
        self._max_epochs, self._seed = max_epochs, seed
        self._docs = materialize(
            docs.selectExpr(
                "doc_id", "source", "greatest(bigint(size), 0L) AS size"
            ).distinct()
        )
        sizes = materialize(
            self._docs.groupBy("source").agg(F.sum("size").alias("source_size"))
        )
        sources = materialize(
            weighting(sizes).withColumn(
                "weight", F.expr("greatest(double(weight), 0D)")
            )
        )
        cap = F.col("source_size") * max_epochs
        total, available = sources.agg(
            F.sum("source_size"), F.sum(F.when(F.col("weight") > 0, cap))
        ).first()
        self.budget = min(budget_share * (total or 0), available or 0)
        scale = _tokens_per_weight(sources.filter("weight > 0"), cap, self.budget)
        target = F.when(
            F.col("weight") > 0, F.least(F.col("weight") * scale, cap.cast("double"))
        ).otherwise(0.0)
        self.targets = sources.select("source", "source_size", target.alias("target"))

    def schedule(self) -> DataFrame:
        """Return one row per document occurrence, with its ``epoch``, ``finish`` time and ``start`` token offset.

        Ties in finish time are broken by source, nulls first.
        """
        epoch = F.explode(F.sequence(F.lit(0), F.lit(self._max_epochs - 1)))
        queued = (
            self._with_targets()
            .filter("size > 0 AND target > 0")
            .withColumn("epoch", epoch)
        )
        with_offsets = scan_in_ranges(
            queued, ["queue"], self._queue_order(), ahead=sum_before(F.col("size"))
        )
        with_finish = with_offsets.selectExpr(
            "doc_id", "source", "size", "epoch", "(ahead + size) / target AS finish"
        )
        sort_cols = [F.col(name) for name in ("finish", "source", "epoch", "doc_id")]
        stream = scan_in_ranges(
            with_finish, [], sort_cols, start=sum_before(F.col("size"))
        )
        return stream.filter(F.col("start") + F.col("size") <= self.budget)

    def allocation(self) -> DataFrame:
        """Return each document with its source's ``source_size`` and ``target``, its ``copies`` and tokens ``taken``."""
        doc_key = F.struct("doc_id", "source", "size").alias("document")
        copy_counts = self.schedule().groupBy(doc_key).count()
        return (
            self._with_targets()
            .select(doc_key, "source_size", "target")
            .join(copy_counts, "document", "left")
            .selectExpr(
                "document.*", "source_size", "target", "coalesce(count, 0) AS copies"
            )
            .withColumn("taken", F.expr("copies * size"))
        )

    def apply_to(self, docs: DataFrame, size: Column | str = "size") -> DataFrame:
        """Return one row of ``docs``, with all its columns, for each scheduled occurrence of a document.

        ``docs`` and ``size`` must match the documents and sizes used to build the mix. The schedule takes a prefix of
        each queue, so a source's last scheduled position determines the copy count of all its documents. The texts are
        therefore joined to one row per source rather than per document, which avoids a shuffle as long as that table
        is small enough for Spark to broadcast.

        Rows are deduplicated per document, so duplicates do not inflate the mix.
        """
        position = F.struct(*self._queue_order())
        cutoffs = materialize(
            self.schedule()
            .groupBy(F.expr(_SOURCE_KEY_SQL))
            .agg(F.max(position).alias("last_use"))
        )
        size_col = F.col(size) if isinstance(size, str) else size
        unique_docs = _deduplicate_documents(docs, size_col).selectExpr(
            "*", _SOURCE_KEY_SQL
        )
        queued = skew_aware_join(unique_docs, cutoffs, "queue").withColumn(
            "epoch", F.col("last_use.epoch")
        )
        copies = F.when(
            F.col("size") > 0,
            F.col("epoch") + (position <= F.col("last_use")).cast("int"),
        )
        return queued.select("row", F.explode(F.array_repeat(F.lit(0), copies))).select(
            "row.*"
        )

    def _queue_order(self) -> list[Column]:
        return [
            F.col("epoch"),
            F.xxhash64(F.lit(self._seed), "epoch", "doc_id"),
            F.col("doc_id"),
            F.col("size"),
        ]

    def _with_targets(self) -> DataFrame:
        targets = self.targets.selectExpr("*", _SOURCE_KEY_SQL).drop("source")
        return skew_aware_join(
            self._docs.selectExpr("*", _SOURCE_KEY_SQL), targets, "queue"
        )


def _deduplicate_documents(docs: DataFrame, size: Column) -> DataFrame:
    """Deduplicate on ``doc_id``, ``source`` and ``size``, keeping one full row per key in the ``row`` struct."""
    doc_key = F.struct("doc_id", "source", size.cast("long").alias("size"))
    duplicate_ids = find_duplicate_ids(docs)
    unique_docs = bloom_anti_join(docs.dropna(subset="doc_id"), duplicate_ids, "doc_id")
    deduped = deduplicate_by_key(filter_ambiguous_rows(docs, duplicate_ids), doc_key)
    return (
        unique_docs.select(doc_key.alias("key"), F.struct("*").alias("row"))
        .union(deduped)
        .select("key.*", "row")
    )


def _tokens_per_weight(sources: DataFrame, cap: Column, budget: float) -> float:
    """Find the tokens per unit of weight at which the capped source allocations sum to the budget.

    Uses water-filling: each iteration divides the budget left by capped sources among the others. The scale only
    increases, and the loop ends when no additional source reaches its cap.
    """
    scale = 0.0
    while True:
        capped = cap <= F.col("weight") * scale
        allocated, weight = sources.agg(
            F.sum(F.when(capped, cap)), F.sum(F.when(~capped, F.col("weight")))
        ).first()
        if not weight:
            return float("inf")
        next_scale = (budget - (allocated or 0)) / weight
        if next_scale <= scale:
            return scale
        scale = next_scale
