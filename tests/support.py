"""Test helpers for building small input tables and comparing results."""

import importlib
import json
import math
import uuid
from contextlib import contextmanager
from datetime import date, datetime
from decimal import Decimal
from itertools import count
from pathlib import Path
from unittest import mock

import duckdb
import pandas as pd
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrameWriter

from lotgauge.plans.sql import FACT_CTES
from lotgauge.sources.store import Store
from lotgauge.sources.tables import SCHEMAS

# Sentinel for null strings, since pandas drops null keys in groupby.
NULL = "<null>"

# The JVM never JIT-compiles methods above this bytecode size, so they are interpreted for every row.
MAX_JIT_METHOD_BYTES = 8000

_ARROW_TYPES = {
    "bigint": pa.int64(),
    "int": pa.int32(),
    "string": pa.string(),
    "date": pa.date32(),
    "timestamp_ntz": pa.timestamp("us"),
    "decimal(12,2)": pa.decimal128(12, 2),
    "decimal(3,1)": pa.decimal128(3, 1),
    "array<string>": pa.list_(pa.string()),
}
_PARSERS = {
    "date": date.fromisoformat,
    "timestamp_ntz": datetime.fromisoformat,
    "decimal(12,2)": Decimal,
    "decimal(3,1)": Decimal,
}


def lot(lot_nbr, **overrides):
    """Build a lot row, defaulting to a June 2026 Fleet sale that passes all rules for both segments."""
    return {
        "lot_nbr": lot_nbr,
        "inv_dt": "2026-06-10",
        "bu_hrchy_levl2": "Fleet",
        "seller_parent_company": "Seller A",
        "lot_type_cd": "V",
        "loss_type_cd": "C",
        "loss_type_desc": "Collision",
        "cat_id": -1,
        "acv": 3000,
        "repair_cost": 2000,
        "high_bid_amt": 1000,
        "quote_amt_new": 1000,
        "quote_amt": 900,
        "lot_make_cd": "FORD",
        "auto_grade_orig": 3,
        "sales_title_grp_long_desc": "Clean title",
        **overrides,
    }


def answer(estimate, low=None, high=None):
    result = {
        "quote_amount": estimate,
        "quote_amount_low": low,
        "quote_amount_high": high,
    }
    return json.dumps({"quote_results": {"result": result}})


def make_scoring(
    lot_nbr, estimate, at="2026-06-01 12:00", low=None, high=None, **overrides
):
    row = {"lot": lot_nbr, "crt_dt": at, "lids_version": "v1", "load_ts": at}
    return {**row, "output_details_json": answer(estimate, low, high), **overrides}


def make_priced_facts(pairs):
    """Build ``lot_fact`` and ``score_fact`` rows with one lot per (price, estimate) pair."""
    return {
        "lot_fact": [
            lot(nbr, high_bid_amt=price) for nbr, (price, _) in enumerate(pairs)
        ],
        "score_fact": [
            make_scoring(nbr, estimate) for nbr, (_, estimate) in enumerate(pairs)
        ],
    }


def update(update_id, lot_nbr, op="upsert", at="2026-07-01 12:00", **overrides):
    payload = {"lot_nbr": lot_nbr} if op == "delete" else lot(lot_nbr)
    return {"update_id": update_id, "changed_at": at, "op": op, **payload, **overrides}


def make_report_file(
    file_id, file_name="report.xlsx", at="2026-07-20 06:00", job_name="weekly"
):
    return {
        "file_id": file_id,
        "job_name": job_name,
        "file_name": file_name,
        "updated_at": at,
    }


def make_sheet_rows(file_id, sheet_name, rows, first_row=1):
    numbered = enumerate(rows, first_row)
    return [
        {"file_id": file_id, "sheet_name": sheet_name, "row_nbr": nbr, "cells": cells}
        for nbr, cells in numbered
    ]


def append_parquet_file(data_dir, table, rows):
    """Append one Parquet file to a table. Dates, timestamps and decimals may be strings; decimals also accept numbers."""
    columns = {}
    for name, dtype in SCHEMAS[table].items():
        values = [row.get(name) for row in rows]
        if parse := _PARSERS.get(dtype):
            values = [None if value is None else parse(str(value)) for value in values]
        columns[name] = pa.array(values, _ARROW_TYPES[dtype])
    table_dir = Path(data_dir, f"{table}.parquet")
    table_dir.mkdir(parents=True, exist_ok=True)
    pq.write_table(pa.table(columns), table_dir / f"{uuid.uuid4().hex}.parquet")


def write_tables(data_dir, **rows):
    for table in SCHEMAS:
        append_parquet_file(data_dir, table, rows.pop(table, []))
    assert not rows, f"unknown tables: {list(rows)}"
    return str(data_dir)


class Stopped(Exception):
    """Raised to simulate an application crash."""


@contextmanager
def stop_at_commit(allowed):
    """Let ``allowed`` commits succeed, then fail the job with its next output written but not committed."""
    original_commit, attempts = Store.commit, count()

    def commit_or_stop(*args, **kwargs):
        if next(attempts) >= allowed:
            raise Stopped
        original_commit(*args, **kwargs)

    with mock.patch.object(Store, "commit", commit_or_stop):
        yield


def get_reference_sql(query):
    """Return a named query's reference SQL from its sibling ``sql`` module, or None if it has none."""
    try:
        sql_module = importlib.import_module(
            f"{query.__module__.rpartition('.')[0]}.sql"
        )
    except ModuleNotFoundError:
        return None
    return getattr(sql_module, query.__name__.upper(), None)


def run_duckdb_sql(data_dir, statement, tables=tuple(SCHEMAS)):
    """Run DuckDB SQL against a data directory and return the column names and the rows as dicts."""
    with duckdb.connect() as connection:
        for table in tables:
            path = Path(data_dir, f"{table}.parquet")
            connection.execute(
                f"CREATE VIEW {table} AS FROM '{path / '*.parquet' if path.is_dir() else path}'"
            )
        result = connection.sql(statement)
        return result.columns, [
            dict(zip(result.columns, row)) for row in result.fetchall()
        ]


def query_as_pandas(data_dir, statement):
    """Query the shared CTEs and return a pandas DataFrame, with amounts as floats and ``NULL`` for null strings."""
    columns, rows = run_duckdb_sql(data_dir, f"WITH {FACT_CTES} {statement}")
    amount_columns = {"price", "estimate", "value"} & set(columns)
    pdf = pd.DataFrame(rows, columns=columns).astype(
        dict.fromkeys(amount_columns, float)
    )
    return pdf.fillna(
        {name: NULL for name, dtype in SCHEMAS["lot_fact"].items() if dtype == "string"}
    )


def collect_dicts(df):
    return [row.asDict(recursive=True) for row in df.collect()]


def values(df, *columns):
    """Collect the given columns as a sorted list of tuples, or of scalars for a single column."""
    rows = [
        tuple(row) if len(columns) > 1 else row[0]
        for row in df.select(*columns).collect()
    ]
    return sorted(rows, key=_sort_key)


def get_executed_nodes(df):
    """Execute the DataFrame and return the nodes of its final physical plan."""
    df.collect()
    return walk_plan(df._jdf.queryExecution().executedPlan())


@contextmanager
def written_plans():
    """Capture the planned physical operators for each Parquet write inside the ``with`` block."""
    original_parquet = DataFrameWriter.parquet
    plans = []

    def capture_plan_and_write(writer, *args, **kwargs):
        plans.append(walk_plan(writer._df._jdf.queryExecution().executedPlan()))
        original_parquet(writer, *args, **kwargs)

    with mock.patch.object(DataFrameWriter, "parquet", capture_plan_and_write):
        yield plans


def walk_plan(node):
    """Return a physical plan node and its descendants, unwrapping adaptive query execution (AQE) nodes."""
    if node.nodeName() == "AdaptiveSparkPlan":
        return walk_plan(node.executedPlan())
    if node.nodeName().endswith("QueryStage"):
        return walk_plan(node.plan())
    children = node.children()
    return [
        node,
        *(
            descendant
            for i in range(children.size())
            for descendant in walk_plan(children.apply(i))
        ),
    ]


def get_max_method_sizes(df):
    """Execute the DataFrame and return the maximum method bytecode size of each codegen stage that feeds an exchange."""
    exchanges = [
        node for node in get_executed_nodes(df) if "Exchange" in node.nodeName()
    ]
    stages = {
        node.nodeName(): node for exchange in exchanges for node in walk_plan(exchange)
    }
    compiler = (
        df.sparkSession._jvm.org.apache.spark.sql.catalyst.expressions.codegen.CodeGenerator
    )
    sources = [
        stage.doCodeGen()._2()
        for name, stage in stages.items()
        if name.startswith("WholeStageCodegen")
    ]
    return [compiler.compile(source)._2().maxMethodCodeSize() for source in sources]


def count_scanned_partitions(df, dir_name):
    """Return the sorted ``numPartitions`` metrics for scans of tables under the named directory."""
    scans = [
        node
        for node in get_executed_nodes(df)
        if node.nodeName().startswith("Scan parquet")
    ]
    matching_scans = [
        scan
        for scan in scans
        if f"/{dir_name}" in scan.relation().location().rootPaths().toString()
    ]
    return sorted(
        scan.metrics().apply("numPartitions").value() for scan in matching_scans
    )


def assert_same_rows(actual, expected):
    """Assert that rows match in any order, comparing floats with a tolerance and other values exactly."""
    assert len(actual) == len(expected), f"{len(actual)} rows, expected {len(expected)}"
    for got, wanted in zip(
        sorted(actual, key=_sort_key), sorted(expected, key=_sort_key)
    ):
        mismatches = {
            name: (got[name], wanted[name])
            for name in wanted
            if not _same(got[name], wanted[name])
        }
        assert not mismatches, f"{mismatches} in {wanted}"


def assert_matches_sql(df, data_dir, statement):
    columns, expected = run_duckdb_sql(data_dir, statement)
    assert df.columns == columns
    assert_same_rows(collect_dicts(df), expected)


def _same(got, wanted):
    if isinstance(got, float) and isinstance(wanted, float):
        return math.isclose(got, wanted, rel_tol=1e-9, abs_tol=1e-9)
    if isinstance(got, list) and isinstance(wanted, list):
        return len(got) == len(wanted) and all(map(_same, got, wanted))
    return type(got) is type(wanted) and got == wanted


def _sort_key(value):
    if isinstance(value, dict):
        value = list(value.values())
    if isinstance(value, list | tuple):
        return 1, [_sort_key(item) for item in value]
    if isinstance(value, float):
        value = float(f"{value:.7g}")
    return (0, 0) if value is None else (1, value)
