"""Declared schemas of the input tables, and readers that validate tables against them.

A data directory stores each table as ``<name>.parquet``, either a single file or a directory of files. Alternatively,
``catalog:<database>`` refers to a database that holds each input as a table or view.
"""

from __future__ import annotations

from collections.abc import Iterable, Sequence

from pyspark.sql import DataFrame, SparkSession

from lotgauge.session import clone_session

CATALOG_PREFIX = "catalog:"

LOT_COLUMNS = {
    "lot_nbr": "bigint",
    "inv_dt": "date",
    "bu_hrchy_levl2": "string",
    "seller_parent_company": "string",
    "lot_type_cd": "string",
    "loss_type_cd": "string",
    "loss_type_desc": "string",
    "cat_id": "int",
    "acv": "decimal(12,2)",
    "repair_cost": "decimal(12,2)",
    "high_bid_amt": "decimal(12,2)",
    "quote_amt_new": "decimal(12,2)",
    "quote_amt": "decimal(12,2)",
    "lot_make_cd": "string",
    "auto_grade_orig": "decimal(3,1)",
    "sales_title_grp_long_desc": "string",
}

SCHEMAS = {
    "lot_fact": LOT_COLUMNS,
    "score_fact": {
        "lot": "bigint",
        "crt_dt": "timestamp_ntz",
        "output_details_json": "string",
        "lids_version": "string",
        "load_ts": "timestamp_ntz",
    },
    "lot_updates": {
        "update_id": "bigint",
        "changed_at": "timestamp_ntz",
        "op": "string",
        **LOT_COLUMNS,
    },
    "run_requests": {
        "request_id": "bigint",
        "run_date": "date",
        "requested_at": "timestamp_ntz",
        "origin": "string",
    },
    "report_files": {
        "file_id": "bigint",
        "job_name": "string",
        "file_name": "string",
        "updated_at": "timestamp_ntz",
        "size_bytes": "bigint",
    },
    "sheet_rows": {
        "file_id": "bigint",
        "sheet_name": "string",
        "row_nbr": "int",
        "cells": "array<string>",
    },
}


class SchemaError(ValueError):
    """Raised when a declared column is missing from an input table or has the wrong type."""


class UnknownTableError(LookupError):
    """Raised when an input table or view does not exist in the catalog."""


def is_catalog(data_dir: str) -> bool:
    """Return whether ``data_dir`` refers to a catalog database rather than a directory."""
    return data_dir.startswith(CATALOG_PREFIX)


def get_catalog_table_name(data_dir: str, name: str) -> str | None:
    """Return the qualified table name, or ``None`` if ``data_dir`` is not a catalog database."""
    return (
        f"{data_dir.removeprefix(CATALOG_PREFIX)}.{name}"
        if is_catalog(data_dir)
        else None
    )


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read a table with its declared schema."""
    if table := get_catalog_table_name(data_dir, name):
        read_validated_table(spark, table, name)
        return select_declared_columns(table_in_splits(spark, table), name)
    path = f"{data_dir}/{name}.parquet"
    return (
        spark.read.schema(_get_validated_schema(spark, path, name))
        .parquet(path)
        .selectExpr(*SCHEMAS[name])
    )


def read_validated_table(spark: SparkSession, table: str, name: str) -> DataFrame:
    """Validate a catalog table or view against the schema of input ``name`` and return it with all its columns."""
    if not spark.catalog.tableExists(table):
        raise UnknownTableError(
            f"The catalog has no table or view named {table} to read {name} from."
        )
    df = spark.table(table)
    validate_columns(df, name, table)
    return df


def validate_columns(df: DataFrame, name: str, source: str) -> None:
    """Raise ``SchemaError`` unless ``df`` has every declared column of input ``name`` with the expected type."""
    actual_types = {column.lower(): dtype for column, dtype in df.dtypes}
    errors = []
    for column, expected_type in SCHEMAS[name].items():
        if column not in actual_types:
            errors.append(f"{column} is missing")
        elif actual_types[column].removesuffix("_ntz") != expected_type.removesuffix(
            "_ntz"
        ):
            errors.append(f"{column} is {actual_types[column]}, not {expected_type}")
    if errors:
        raise SchemaError(
            f"{source} does not match the schema of {name}: {'; '.join(errors)}"
        )


def read_facts(spark: SparkSession, data_dir: str) -> tuple[DataFrame, DataFrame]:
    """Read ``lot_fact`` and ``score_fact``, the two fact tables most queries use."""
    return read_table(spark, data_dir, "lot_fact"), read_table(
        spark, data_dir, "score_fact"
    )


def stream_table(
    spark: SparkSession, data_dir: str, name: str, files_per_batch: int = 10_000
) -> DataFrame:
    """Read a table's existing and newly arriving files as a stream, with its declared schema."""
    if is_catalog(data_dir):
        raise ValueError(
            "A stream follows the files of a data folder, and cannot read a database of the catalog."
        )
    schema = _get_validated_schema(spark, f"{data_dir}/{name}.parquet", name)
    # The streaming file source rejects a single-file path, but accepts a glob that matches a file or a directory.
    glob_pattern = f"{data_dir}/{{{name}.parquet}}"
    return (
        spark.readStream.schema(schema)
        .option("maxFilesPerTrigger", files_per_batch)
        .parquet(glob_pattern)
    )


def select_declared_columns(
    df: DataFrame, name: str, also: Iterable[str] = ()
) -> DataFrame:
    """Select the declared columns plus ``also``. Declared timestamps become UTC ``timestamp_ntz`` in any time zone."""
    ltz_columns = {
        column.lower() for column, dtype in df.dtypes if dtype == "timestamp"
    }
    to_utc = "timestampadd(MICROSECOND, unix_micros({}), timestamp_ntz '1970-01-01 00:00:00')".format
    return df.selectExpr(
        *(
            f"{to_utc(col) if col in ltz_columns else col} AS {col}"
            for col in SCHEMAS[name]
        ),
        *also,
    )


def table_in_splits(
    spark: SparkSession, table: str, also: Sequence[str] = ()
) -> DataFrame:
    """Read a table or view by file split, with bucketed scans disabled. Partition pruning still applies.

    Spark reads each bucket in a single task whenever the plan might benefit, and one hot lot can account for a third
    of a table. A scan uses the config of the session that resolved its table, so the caller's other scans stay
    bucketed, as do temporary views. The union with an empty DataFrame, which the optimiser removes, binds the result
    to the caller's session. ``also`` lists hidden columns to include, such as ``_metadata``.
    """
    caller_df = spark.table(table).select("*", *also)
    if spark.catalog.getTable(table).isTemporary:
        return caller_df
    unbucketed_session = clone_session(spark)
    unbucketed_session.conf.set("spark.sql.sources.bucketing.enabled", "false")
    unbucketed_session.catalog.setCurrentCatalog(spark.catalog.currentCatalog())
    return caller_df.limit(0).union(unbucketed_session.table(table).select("*", *also))


def _get_validated_schema(spark: SparkSession, path: str, name: str) -> str:
    """Return the declared DDL schema. Validate the files first, as Spark would read a missing column as nulls."""
    validate_columns(spark.read.parquet(path), name, path)
    return ", ".join(f"{column} {dtype}" for column, dtype in SCHEMAS[name].items())
