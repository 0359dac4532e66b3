"""Schema drift detection for each model version's JSON payloads, to catch renamed, moved or retyped amount fields."""

from __future__ import annotations

import json
import re
from collections.abc import Iterator
from itertools import batched

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lotgauge.sources.scratch import materialize
from lotgauge.sources.tables import read_table

_MEMBERS_PER_ROW = 64


def infer_payload_schemas(score_fact: DataFrame) -> DataFrame:
    """Return the model version, timestamp and inferred schema (``shape``) of each JSON object payload.

    The schema is a JSON list of distinct (path, type) pairs, root first. Large schemas are split across rows.
    This step runs in Python because Spark's parser is limited to 1,000 nesting levels and no built-in function
    traverses a value to arbitrary depth. The helpers are nested functions so they are serialized with the task.
    """
    json_types = {
        dict: "object",
        list: "array",
        str: "string",
        float: "number",
        bool: "boolean",
        type(None): "null",
    }

    def reject_constant(constant: str) -> None:
        raise ValueError(f"{constant} is not JSON")

    def decode_iteratively(text: str) -> object:
        """Decode JSON nested beyond the recursion limit, replacing each container with a NaN placeholder as it closes."""
        stack = [([], [])]

        def pop_and_decode() -> object:
            tokens, children = stack.pop()
            children.reverse()
            return json.loads(
                "".join(tokens),
                parse_int=float,
                parse_constant=lambda _: children.pop(),
            )

        for token in re.findall(r'(?s)"(?:[^"\\]|\\.)*+"?|[][{}]|[^][{}"]+', text):
            if token[0] != '"' and ("NaN" in token or "Infinity" in token):
                reject_constant(token)
            if token in ("[", "{"):
                stack.append(([], []))
            stack[-1][0].append(token)
            if token in ("]", "}") and len(stack) > 1:
                container = pop_and_decode()
                stack[-1][0].append(" NaN ")
                stack[-1][1].append(container)
        return pop_and_decode()

    def extract_fields(payload: dict) -> list[tuple[str, str]]:
        fields, stack = set(), [("$", payload)]
        while stack:
            path, value = stack.pop()
            fields.add((path, json_types[type(value)]))
            if isinstance(value, dict):
                stack += [(f"{path}.{key}", child) for key, child in value.items()]
            elif isinstance(value, list):
                stack += [(f"{path}[]", element) for element in value]
        return sorted(fields)

    def infer_batch_schemas(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        decoder = json.JSONDecoder(parse_int=float, parse_constant=reject_constant)

        def decode(text: str) -> object:
            try:
                return decoder.decode(text)
            except RecursionError:
                return decode_iteratively(text)

        for batch in batches:
            row_indices, schema_chunks = [], []
            for row_index, text in enumerate(batch["output_details_json"].to_pylist()):
                try:
                    payload = decode(text or "")
                except ValueError:
                    continue
                for fields in batched(
                    extract_fields(payload) if isinstance(payload, dict) else [],
                    _MEMBERS_PER_ROW,
                ):
                    row_indices.append(row_index)
                    schema_chunks.append(json.dumps(fields))
            output_batch = batch.drop_columns("output_details_json").take(
                pa.array(row_indices, pa.int32())
            )
            yield output_batch.append_column(
                "shape", pa.array(schema_chunks, pa.string())
            )

    payloads = score_fact.select("lids_version", "crt_dt", "output_details_json")
    return payloads.mapInArrow(
        infer_batch_schemas, "lids_version string, crt_dt timestamp_ntz, shape string"
    )


def profile_json_paths(score_fact: DataFrame) -> DataFrame:
    """Compute the payload count, share and first/last seen timestamps per version, ``path`` and ``json_type``."""
    # Payloads have few distinct schemas, so aggregate by schema before exploding into fields.
    schema_stats = materialize(
        infer_payload_schemas(score_fact)
        .groupBy(F.struct("lids_version").alias("version"), "shape")
        .agg(
            F.count("*").alias("answers"),
            F.min("crt_dt").alias("first_seen"),
            F.max("crt_dt").alias("last_seen"),
        )
    )
    field_stats = (
        schema_stats.withColumn(
            "member", F.explode(F.from_json("shape", "array<array<string>>"))
        )
        .groupBy("version", "member")
        .agg(
            F.sum("answers").alias("scorings"),
            F.min("first_seen").alias("first"),
            F.max("last_seen").alias("last"),
        )
    )
    root_chunks = schema_stats.filter(F.col("shape").startswith('[["$",'))
    version_totals = root_chunks.groupBy("version").agg(
        F.sum("answers").alias("answers")
    )
    non_root_fields = field_stats.filter("member[0] <> '$'")
    return non_root_fields.join(version_totals, "version").selectExpr(
        "version.lids_version",
        "member[0] AS path",
        "member[1] AS json_type",
        "scorings",
        "scorings / answers AS share",
        "first AS first_seen",
        "last AS last_seen",
    )


def payload_schema_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile payload paths and types per model version to detect changes that would make amounts parse as null."""
    return profile_json_paths(read_table(spark, data_dir, "score_fact"))
