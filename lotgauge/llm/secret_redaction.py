"""Redact the secrets recorded in a ledger so that the affected documents can stay in the corpus."""

from __future__ import annotations

from collections.abc import Iterable, Mapping, Sequence

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lotgauge.llm.secret_ledger import BlobLedger, content_hash
from lotgauge.llm.secret_rules import DEFAULT_RULES, SecretRule
from lotgauge.llm.text import make_text_udf
from lotgauge.operators.joins import skew_aware_join, bloom_prefilter
from lotgauge.sources.scratch import materialize


def redact_secrets(
    versions: DataFrame,
    ledger: BlobLedger,
    rules: Sequence[SecretRule] = DEFAULT_RULES,
    mask: str = "<{kind}>",
) -> DataFrame:
    """Replace every secret in ``text`` with ``mask``, preserving all rows and columns.

    Anything missing from the ledger is scanned first. Overlapping findings are merged into one mask that takes the kind
    of the earliest finding, with ties broken by rule order. Texts without findings, including null and empty ones, are
    unchanged. Duplicate rows and other columns of any name are preserved. An empty input returns no rows.

    Only texts that may have findings are shuffled and sent to Python. Copies of the same text are spread across tasks.
    """
    ledger.scan(versions.select("text"), rules)
    blob_findings = materialize(ledger.findings(rules))
    keys = blob_findings.select(F.xxhash64("blob").alias("key"))
    hashed = versions.select(F.struct("*").alias("row"), content_hash().alias("blob"))
    hashed = hashed.withColumn("key", F.xxhash64("blob"))
    candidates, clean = (
        bloom_prefilter(hashed, "key", keys, how) for how in ("left_semi", "left_anti")
    )

    def redact(texts: pa.Array, findings: pa.Array) -> pa.Array:
        pairs = zip(texts.to_pylist(), findings.to_pylist())
        return pa.array(
            [
                _mask_findings(text, spans, mask) if spans else text
                for text, spans in pairs
            ],
            texts.type,
        )

    redacted = make_text_udf(redact, "string")("row.text", "findings")
    masked = skew_aware_join(candidates, blob_findings, "blob", how="left").withColumn(
        "row", F.col("row").withField("text", redacted)
    )
    return clean.select("row.*").union(masked.select("row.*"))


def _mask_findings(text: str, findings: Iterable[Mapping], mask: str) -> str:
    """Replace the findings in ``text`` with ``mask``. ``findings`` must be sorted by start offset."""
    parts, cursor = [], 0
    for finding in findings:
        if finding["start"] >= cursor:
            parts += [
                text[cursor : finding["start"]],
                mask.format(kind=finding["kind"]),
            ]
        cursor = max(cursor, finding["end"])
    return "".join([*parts, text[cursor:]])
