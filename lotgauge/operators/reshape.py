"""Helpers for exploding, unpivoting and repeating rows, and for creating small DataFrames from constants."""

from __future__ import annotations

from collections.abc import Iterable, Mapping, Sequence
from typing import Any

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType


def create_local_df(
    spark: SparkSession, rows: Iterable[Sequence], schema: str
) -> DataFrame:
    """Create a small DataFrame from local rows, using Arrow to avoid starting Python workers."""
    struct_type = StructType.fromDDL(schema)
    records = [dict(zip(struct_type.names, row, strict=True)) for row in rows]
    return spark.createDataFrame(
        pa.Table.from_pylist(records, to_arrow_schema(struct_type)), struct_type
    )


def explode_mappings(rows: Iterable[Mapping[str, Any]]) -> Column:
    """Return a generator column that emits one row per mapping.

    All mappings must have the same keys. Values may be constants or columns.
    """
    structs = [
        F.struct(*(F.lit(value).alias(name) for name, value in row.items()))
        for row in rows
    ]
    return F.inline(F.array(*structs))


def unpivot_features(features: Iterable[str]) -> Column:
    """Return a generator column that unpivots string columns into ``feature`` (name) and ``level`` (value)."""
    return explode_mappings(
        {"feature": feature, "level": F.col(feature)} for feature in features
    )


def repeat_rows(df: DataFrame, count_col: str, chunk: int = 256) -> DataFrame:
    """Repeat each row ``count_col`` times and drop that column. Counts must be at least 1.

    Each row's copies are split into chunks that are rebalanced across the cluster before being exploded, so a
    row with a billion copies is not expanded by a single task.
    """
    # Explode in two stages to keep the arrays small, with up to 65,536 chunks per bundle.
    bundle_size = chunk * 65_536
    chunks = df.selectExpr(
        "*", f"explode(sequence(0L, {count_col} - 1, {bundle_size})) AS _bundle"
    ).selectExpr(
        "*",
        f"explode(sequence(_bundle, least(_bundle + {bundle_size}, {count_col}) - 1, {chunk})) AS _first",
    )
    explode_sql = f"explode(sequence(_first, least(_first + {chunk}, {count_col}) - 1))"
    rebalanced_chunks = chunks.drop("_bundle").hint("rebalance")
    return rebalanced_chunks.selectExpr("*", explode_sql).select(
        *(name for name in df.columns if name != count_col)
    )
