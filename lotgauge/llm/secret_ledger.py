"""Incremental secret scanning across all historical versions of a set of texts.

Each version's content is a blob, identified by its SHA-256. Most blobs are shared across versions and paths, and rules
change one at a time, so a ledger caches the findings for each (blob, rule version) pair. A scan determines which pairs
are missing from the ledger, scans one copy of each affected blob, and joins the findings back to all versions.

The ledger is an append-only Parquet directory. Each row is self-contained (a blob, rule versions, and all their
findings), so interrupted or concurrent scans leave it consistent. It stores only offsets, never the secrets themselves.
"""

from __future__ import annotations

from collections.abc import Sequence
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from lotgauge.llm.secret_rules import DEFAULT_RULES, SecretRule
from lotgauge.llm.text import to_list_array, to_struct_array, make_text_udf
from lotgauge.operators.joins import skew_aware_join, bloom_prefilter
from lotgauge.sources.files import Folder
from lotgauge.sources.scratch import materialize

_FINDINGS_TYPE = "array<struct<rule: string, start: long, end: long>>"
_LEDGER_SCHEMA = f"blob binary, rules array<string>, findings {_FINDINGS_TYPE}"


class SecretScan(NamedTuple):
    """Scan result: every version with its findings, and the numbers of blobs and (blob, rule) pairs scanned."""

    versions: DataFrame
    scanned_blobs: int
    scanned_pairs: int


class BlobLedger:
    """A ledger of scan results, initially empty. Its directory must be accessible to all executors."""

    def __init__(self, spark: SparkSession, path: str):
        self._spark = spark
        self._folder = Folder(spark, path)

    def entries(self) -> DataFrame:
        """Return a snapshot of the ledger entries, unaffected by later scans."""
        return self._spark.read.schema(_LEDGER_SCHEMA).parquet(
            *([self._folder.uri] if self._folder.exists("") else [])
        )

    def scan(
        self, versions: DataFrame, rules: Sequence[SecretRule] = DEFAULT_RULES
    ) -> SecretScan:
        """Scan the full ``text`` of every row for secrets, passing through other columns such as path and commit.

        All rows are returned, with duplicates and nulls preserved. ``text`` is replaced by ``blob`` (the hex content
        hash) and ``findings`` (each secret's ``kind``, ``start`` and exclusive ``end`` in code points, sorted by start
        and then by rule order). Existing columns with those names are overwritten. Findings from different rules may
        overlap, and findings from rule versions not in ``rules`` are excluded. Null text is treated as empty. An empty
        input scans nothing and returns no rows.
        """
        rules = list(dict.fromkeys(rules))
        hashed = materialize(
            versions.withColumn("blob", content_hash()).drop("text", "findings")
        )
        pending = materialize(self._pending(hashed, rules))
        # Collect one row per distinct set of pending rule versions. The row count depends on scan history, not blobs.
        rule_sets = sorted(
            pending.groupBy("rules").count().select("count", "rules").collect()
        )
        n_blobs = sum(n for n, ids in rule_sets if ids)
        n_pairs = sum(n * len(ids) for n, ids in rule_sets)
        if n_blobs:
            _scan_blobs(
                _get_pending_texts(versions, pending, rule_sets[-1].rules), rules
            ).write.parquet(self._folder.uri, "append")

        joined = skew_aware_join(hashed, self.findings(rules), "blob", how="left")
        output_cols = {
            "blob": F.lower(F.hex("blob")),
            "findings": F.coalesce("findings", F.array()),
        }
        return SecretScan(
            joined.withColumns(output_cols).select(*hashed.columns, "findings"),
            n_blobs,
            n_pairs,
        )

    def findings(self, rules: Sequence[SecretRule]) -> DataFrame:
        """Return one row per ``blob`` that has ``findings`` for the given rule versions."""
        kinds = F.lit([rule.kind for rule in rules]).cast("array<string>")
        rank = F.array_position(_rule_versions(rules), F.col("rule")).cast("int")
        active = (
            self.entries()
            .select("blob", F.inline("findings"))
            .withColumn("rank", rank)
            .filter("rank > 0")
        )
        sorted_spans = F.array_sort(F.collect_set(F.struct("start", "rank", "end")))

        def to_finding(span: Column) -> Column:
            kind = F.element_at(kinds, span["rank"])
            return F.struct(
                kind.alias("kind"),
                span["start"].alias("start"),
                span["end"].alias("end"),
            )

        return active.groupBy("blob").agg(
            F.transform(sorted_spans, to_finding).alias("findings")
        )

    def compacted(
        self, path: str, rules: Sequence[SecretRule] = DEFAULT_RULES
    ) -> BlobLedger:
        """Write and return a compacted ledger with one entry per blob, keeping only the given rule versions.

        Each rule change adds an entry per blob, and every scan reads all entries. For these rules, the compacted ledger
        has the same pending pairs and the same findings. The current ledger is not modified. Fails if ``path`` already
        exists.
        """
        rule_versions = _rule_versions(rules)
        blobs = (
            self.entries()
            .groupBy("blob")
            .agg(
                F.array_intersect(
                    rule_versions, F.flatten(F.collect_set("rules"))
                ).alias("rules"),
                F.flatten(F.collect_set("findings")).alias("findings"),
            )
        )
        active_findings = F.filter(
            "findings", lambda finding: F.array_contains(rule_versions, finding["rule"])
        )
        blobs.filter(F.size("rules") > 0).withColumn(
            "findings", active_findings
        ).write.parquet(path)
        return BlobLedger(self._spark, path)

    def _pending(self, hashed: DataFrame, rules: Sequence[SecretRule]) -> DataFrame:
        """Return each blob with its row count (``copies``) and any rule versions not yet applied to it (``rules``)."""
        scanned = (
            self.entries()
            .groupBy("blob")
            .agg(F.flatten(F.collect_list("rules")).alias("seen"))
        )
        blobs = (
            hashed.groupBy("blob")
            .agg(F.count("*").alias("copies"))
            .join(scanned, "blob", "left")
        )
        pending_rules = F.array_except(
            _rule_versions(rules), F.coalesce("seen", F.array())
        )
        return blobs.select("blob", "copies", pending_rules.alias("rules"))


def find_exposed_paths(
    versions: DataFrame, path: str = "path", order_col: str = "commit"
) -> DataFrame:
    """Return one row per path that has ever contained a secret, given the ``versions`` of a scan.

    A deleted secret remains in the history, so it still has to be revoked. ``first_exposed`` and ``last_exposed`` are
    the minimum and maximum ``order_col`` of the ``exposed_versions``, ``kinds`` lists the secret kinds found, and
    ``still_exposed`` is true if the latest version, or any version tied for latest, has findings. A null ``order_col``
    sorts as oldest. Duplicate rows are all counted, null paths form one group, and other columns are ignored. An input
    that is empty or has no findings returns no rows. Each task shuffles one small row per path, regardless of the
    number of versions.
    """
    is_exposed = F.size("findings") > 0
    kinds = F.array_sort(F.array_distinct("findings.kind"))
    path_stats = versions.groupBy(path).agg(
        F.count("*").alias("versions"),
        F.count_if(is_exposed).alias("exposed_versions"),
        F.min(F.when(is_exposed, F.col(order_col))).alias("first_exposed"),
        F.max(F.when(is_exposed, F.col(order_col))).alias("last_exposed"),
        F.array_sort(F.array_distinct(F.flatten(F.collect_set(kinds)))).alias("kinds"),
        F.max(F.struct(F.col(order_col).alias("order"), is_exposed.alias("exposed")))[
            "exposed"
        ].alias("still_exposed"),
    )
    return path_stats.filter("exposed_versions > 0")


def content_hash() -> Column:
    """Return the SHA-256 of the ``text`` column as binary."""
    return F.unhex(F.sha2(F.coalesce("text", F.lit("")), 256))


def _rule_versions(rules: Sequence[SecretRule]) -> Column:
    return F.lit([rule.version for rule in rules]).cast("array<string>")


def _get_pending_texts(
    versions: DataFrame, pending: DataFrame, common_rules: list[str]
) -> DataFrame:
    """Return one ``text`` per ``blob`` that has pending ``rules``.

    Most blobs share the same pending set, ``common_rules``: all rules on the first scan, one after a rule change, and
    otherwise none. Their texts are not shuffled. Only possible exceptions are shuffled, with map-side deduplication,
    so each blob is a single row before the join, regardless of how many copies it has.
    """
    common_rules_col = F.lit(common_rules).cast("array<string>")
    is_pending = F.size("rules") > 0
    exceptions = pending.filter(
        (F.col("rules") != common_rules_col) | (is_pending & (F.col("copies") > 1))
    )
    keys = exceptions.select(F.xxhash64("blob").alias("key"))
    texts = versions.select(content_hash().alias("blob"), "text").withColumn(
        "key", F.xxhash64("blob")
    )
    candidates, unmatched = (
        bloom_prefilter(texts, "key", keys, how).drop("key")
        for how in ("left_semi", "left_anti")
    )
    deduped = candidates.dropDuplicates(["blob"]).join(
        pending.filter(is_pending).drop("copies"), "blob"
    )
    return (
        deduped.unionByName(unmatched.withColumn("rules", common_rules_col))
        if common_rules
        else deduped
    )


def _scan_blobs(blobs: DataFrame, rules: Sequence[SecretRule]) -> DataFrame:
    """Scan the output of ``_get_pending_texts`` and return the new ledger entries."""

    def find_secrets(texts: pa.Array, pending_rules: pa.Array) -> pa.Array:
        parent_indices = pc.list_parent_indices(pending_rules).to_numpy()
        findings = []
        for rule_index, rule in enumerate(rules):
            rows = parent_indices[
                pc.equal(pending_rules.flatten(), rule.version).to_numpy(
                    zero_copy_only=False
                )
            ]
            findings += [
                (rows[row], rule_index, start, end)
                for row, start, end in rule.spans(texts.take(rows))
            ]
        rows, rule_indices, starts, ends = (
            np.array(sorted(findings), np.int64).reshape(-1, 4).T
        )
        spans = to_struct_array(
            rule=pa.array([rule.version for rule in rules]).take(rule_indices),
            start=starts,
            end=ends,
        )
        return to_list_array(spans, np.bincount(rows, minlength=len(texts)))

    return blobs.select(
        "blob",
        "rules",
        make_text_udf(find_secrets, _FINDINGS_TYPE)("text", "rules").alias("findings"),
    )
