"""Near-duplicate document clustering with circulant MinHash, LSH banding and exact verification.

A bucket may hold a third of the corpus, so its pairs are never enumerated. Only connected components are needed, and
three steps compute them without missing any matching pair that shares a bucket:

1. Collapse exact duplicates, then verify every bucket member against the bucket's first member. This resolves
   buckets whose members all end up in one component, as large clusters of near-duplicates do.
2. In the remaining buckets, prune documents that share too few shingles with other components to reach the
   threshold. This resolves buckets that were filled by a common passage, such as boilerplate.
3. Split the rest into tiles of bounded size and verify all pairs of a tile in one task. A bucket's largest component
   is not tiled against itself, and each tile returns only the edges that merge components.
"""

from __future__ import annotations

from fractions import Fraction

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lotgauge.llm.components import connected_components
from lotgauge.llm.minhash import CirculantMinHash, SimilarityCriterion
from lotgauge.llm.repeated_rows import (
    filter_ambiguous_rows,
    deduplicate_by_key,
    find_duplicate_ids,
)
from lotgauge.llm.text import make_text_udf
from lotgauge.operators.joins import (
    bloom_semi_join,
    skew_aware_join,
    bloom_prefilter,
    bloom_anti_join,
)
from lotgauge.sources.scratch import materialize

# Fixed overhead added to each document's shingle count, so tiles are bounded in document count as well as text size.
_DOCUMENT_WEIGHT = 1000


def near_duplicate_groups(
    docs: DataFrame,
    shingle_words: int = 5,
    threshold: float = 0.8,
    band_rows: int = 5,
    miss_rate: float = 1e-7,
    block_shingles: int = 500_000,
    seed: int = 0,
) -> DataFrame:
    """Cluster near-duplicates, returning ``n_shingles``, ``component_id`` and ``kept`` for each ``doc_id``.

    ``component_id`` is the smallest id in the connected component, and ``kept`` is true for that document.

    Two texts match if the Jaccard similarity of their shingle sets is at least ``threshold``. Every match is verified
    on the full sets. A pair exactly at the threshold is missed with probability ``miss_rate``, and more similar pairs
    far less often. ``block_shingles`` controls the work per task and does not affect the result.

    A text with fewer than ``shingle_words`` words is a single shingle. Null texts and texts without words never match.
    Rows with a null id are dropped. Rows that share an id are treated as one document, which can match on any of its
    texts and reports the largest shingle count. Other columns are ignored, and empty input produces an empty result.
    """
    if not 0 < threshold <= 1:
        raise ValueError(
            f"The threshold must be above 0 and at most 1, not {threshold}."
        )
    criterion = SimilarityCriterion(
        shingle_words, Fraction(threshold).limit_denominator(10**6)
    )
    minhash = CirculantMinHash(criterion, band_rows, miss_rate, seed)
    sketch_udf = make_text_udf(
        minhash.sketch, "n_shingles long, digest binary, buckets array<long>"
    )
    texts = docs.selectExpr("bigint(doc_id) AS doc_id", "text").dropna(subset="doc_id")
    sketches = materialize(
        texts.select("doc_id", sketch_udf("text").alias("sketch")).select(
            "doc_id", "sketch.*"
        )
    )

    non_empty = sketches.filter("n_shingles > 0")
    members = materialize(_candidate_bucket_members(non_empty))
    candidates = materialize(bloom_semi_join(texts, members, "doc_id").distinct())
    components = connected_components(
        _exact_duplicate_links(non_empty).union(
            _links_to_first(members, candidates, criterion)
        )
    )

    unresolved = materialize(
        _filter_multi_component_buckets(_with_component_id(members, components))
    )
    if not unresolved.isEmpty():
        overlapping = materialize(
            _filter_by_shingle_overlap(unresolved, candidates, criterion)
        )
        new_edges = _find_links_in_tiles(
            overlapping, candidates, criterion, block_shingles
        )
        components = connected_components(components.union(new_edges))

    sizes = sketches.groupBy("doc_id").agg(F.max("n_shingles").alias("n_shingles"))
    return _with_component_id(sizes, components).withColumn(
        "kept", F.expr("doc_id = component_id")
    )


def drop_near_duplicates(docs: DataFrame, **kwargs) -> DataFrame:
    """Keep rows with the smallest id in each ``near_duplicate_groups`` component, plus rows with a null id.

    The result is deduplicated on id and text.
    """
    ids_to_drop = materialize(
        near_duplicate_groups(docs, **kwargs).filter("NOT kept").select("doc_id")
    )
    duplicate_ids = find_duplicate_ids(docs)
    deduped = deduplicate_by_key(
        filter_ambiguous_rows(docs, duplicate_ids.subtract(ids_to_drop)),
        F.struct("doc_id", F.sha2("text", 256)),
    )
    return bloom_anti_join(
        docs.dropna(subset="doc_id"), ids_to_drop.union(duplicate_ids), "doc_id"
    ).union(deduped.select("row.*"))


def _with_component_id(rows: DataFrame, components: DataFrame) -> DataFrame:
    joined = rows.join(components.withColumnRenamed("node", "doc_id"), "doc_id", "left")
    return joined.withColumn("component_id", F.coalesce("root", "doc_id")).drop("root")


def _exact_duplicate_links(sketches: DataFrame) -> DataFrame:
    canonical_docs = sketches.groupBy("digest").agg(
        F.min("doc_id").alias("original"), F.count("*").alias("copies")
    )
    return skew_aware_join(
        sketches, canonical_docs.filter("copies > 1"), "digest"
    ).select("doc_id", "original")


def _candidate_bucket_members(sketches: DataFrame) -> DataFrame:
    """Return the members of buckets with multiple distinct texts, along with the first member's id and size."""
    canonical_docs = sketches.groupBy("digest", "n_shingles", "buckets").agg(
        F.min("doc_id").alias("doc_id")
    )
    members = canonical_docs.select(
        F.explode("buckets").alias("bucket"), "doc_id", "n_shingles"
    )
    bucket_stats = members.groupBy("bucket").agg(
        F.min("doc_id").alias("first_id"),
        F.min_by("n_shingles", "doc_id").alias("first_size"),
        F.max("doc_id").alias("last_id"),
    )
    candidate_buckets = materialize(
        bucket_stats.filter("first_id < last_id").drop("last_id")
    )
    return skew_aware_join(
        bloom_prefilter(members, "bucket", candidate_buckets.select("bucket")),
        candidate_buckets,
        "bucket",
    )


def _links_to_first(
    members: DataFrame, texts: DataFrame, criterion: SimilarityCriterion
) -> DataFrame:
    size_filter = criterion.reached(
        F.least("n_shingles", "first_size"), F.greatest("n_shingles", "first_size")
    )
    pairs = (
        members.filter(F.expr("doc_id > first_id") & size_filter)
        .select("doc_id", "first_id")
        .distinct()
    )
    with_texts = skew_aware_join(
        pairs.join(texts, "doc_id"), texts.toDF("first_id", "first_text"), "first_id"
    )
    is_match_udf = make_text_udf(criterion.linked_pairs, "boolean")
    return with_texts.filter(is_match_udf("text", "first_text")).select(
        "doc_id", "first_id"
    )


def _filter_multi_component_buckets(members: DataFrame) -> DataFrame:
    bucket_flags = members.groupBy("bucket").agg(
        F.expr("min(component_id) < max(component_id) AS divided")
    )
    unresolved = skew_aware_join(
        members, bucket_flags.filter("divided"), "bucket", how="left_semi"
    )
    return unresolved.select("bucket", "doc_id", "n_shingles", "component_id")


def _filter_by_shingle_overlap(
    members: DataFrame, texts: DataFrame, criterion: SimilarityCriterion
) -> DataFrame:
    """Keep members that share enough of their shingles with other components to possibly reach the threshold."""
    hashes_udf = make_text_udf(criterion.shingle_hashes, "array<long>")
    candidates = (
        members.select("doc_id", "component_id").distinct().join(texts, "doc_id")
    )
    hashed = materialize(
        candidates.select(
            "doc_id", "component_id", hashes_udf("text").alias("shingles")
        )
    )
    shingles = hashed.select(
        "doc_id", "component_id", F.explode("shingles").alias("shingle")
    )
    shingle_flags = shingles.groupBy("shingle").agg(
        F.expr("min(component_id) < max(component_id) AS common")
    )
    overlap_counts = (
        skew_aware_join(
            shingles, shingle_flags.filter("common"), "shingle", how="left_semi"
        )
        .groupBy("doc_id")
        .count()
    )
    meets_threshold = criterion.reached(F.col("count"), F.col("n_shingles"))
    return members.join(overlap_counts, "doc_id").filter(meets_threshold).drop("count")


def _find_links_in_tiles(
    members: DataFrame,
    texts: DataFrame,
    criterion: SimilarityCriterion,
    block_shingles: int,
) -> DataFrame:
    """Find edges between components that share a bucket.

    A bucket's largest component is its core. Non-core members are hash-partitioned into the first blocks and core
    members into the remaining ones. A tile is a pair of distinct blocks, at least one of them non-core, so every pair
    of members from different components is compared.
    """
    with_blocks = skew_aware_join(
        members, _block_counts(members, block_shingles), "bucket"
    ).selectExpr(
        "bucket",
        "doc_id",
        "component_id",
        "if(component_id = core_id, rest_blocks + pmod(hash(doc_id), core_blocks), pmod(hash(doc_id), rest_blocks))"
        " AS block",
        "rest_blocks + if(component_id = core_id, 0, core_blocks) AS partners",
    )
    tiles = (
        with_blocks.join(texts, "doc_id")
        .withColumn("partner", F.expr("explode(sequence(0, partners - 1))"))
        .filter("partner != block")
        .withColumns(
            {"low": F.least("block", "partner"), "high": F.greatest("block", "partner")}
        )
        .select("bucket", "low", "high", "component_id", "text")
    )

    def merge_components(tile: pa.Table) -> pa.Table:
        component_ids, component_idx = np.unique(
            tile["component_id"].to_numpy(), return_inverse=True
        )
        matches = criterion.link_matrix(tile["text"].combine_chunks().cast(pa.string()))
        left, right = np.nonzero(matches & (component_idx[:, None] != component_idx))
        roots = component_ids[
            _local_connected_components(
                len(component_ids), component_idx[left], component_idx[right]
            )
        ]
        return pa.table(
            {
                "node": component_ids[roots < component_ids],
                "root": roots[roots < component_ids],
            }
        )

    return tiles.groupBy("bucket", "low", "high").applyInArrow(
        merge_components, "node long, root long"
    )


def _block_counts(members: DataFrame, block_shingles: int) -> DataFrame:
    """Return the core component id and the core and non-core block counts for each bucket that needs tiling."""
    component_stats = members.groupBy("bucket", "component_id").agg(
        F.sum(F.col("n_shingles") + _DOCUMENT_WEIGHT).alias("weight"),
        F.bit_xor(F.xxhash64("doc_id")).alias("roster"),
    )
    bucket_stats = component_stats.groupBy("bucket").agg(
        F.max(F.struct("weight", "component_id")).alias("core"),
        F.sum("weight").alias("weight"),
        F.bit_xor("roster").alias("roster"),
    )
    # The same documents often collide in many bands, so keep only one bucket per set of members.
    multi_component_buckets = bucket_stats.filter("core.weight < weight")
    return (
        multi_component_buckets.groupBy("roster", "core", "weight")
        .agg(F.min("bucket").alias("bucket"))
        .selectExpr(
            "bucket",
            "core.component_id AS core_id",
            f"ceil((weight - core.weight) / {block_shingles}) AS rest_blocks",
            f"ceil(core.weight / {block_shingles}) AS core_blocks",
        )
    )


def _local_connected_components(
    n_nodes: int, left: np.ndarray, right: np.ndarray
) -> np.ndarray:
    """Compute connected components within one tile. Edges must be listed in both directions."""
    roots = np.arange(n_nodes)
    while (roots[left] != roots[right]).any():
        np.minimum.at(roots, left, roots[right])
        roots = roots[roots]
    return roots
