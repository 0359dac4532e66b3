"""Store both facts as catalog tables, laid out so that reports avoid shuffles and full table scans.

All source rows and columns are stored unchanged. Both tables are bucketed and sorted by lot with the same bucket count,
so a lot's sales and scores are co-located in one task. A few derived columns are added:

``inv_month``
    The first day of the sale month. Sales are partitioned by it, so a report scans only the months it needs.
``estimate``, ``low``, ``high``
    The amounts parsed from the answer, so that reports never read the raw answer text.
``load_batch``
    A range of load dates. Scores are partitioned by it, so a refresh rewrites only the batches that have grown.
``busy_lot``
    Flags skewed lots. Each bucket is processed by one task, and one lot may account for a third of a table. Lots with
    more than half a bucket's rows in either fact go to a separate partition in both, which many tasks read without
    bucketing.

A view that passes these columns through unchanged, as ``SELECT *`` does, keeps these optimizations. Any other table or
view with the source columns also works and produces the same reports.
"""

from __future__ import annotations

import math
import uuid
from itertools import accumulate
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from lotgauge.functions.answers import AMOUNT_FIELDS
from lotgauge.functions.numbers import AMOUNT_TYPE
from lotgauge.functions.periods import month_start
from lotgauge.plans.warehouse.load_batches import BATCH_COLUMN, LoadBatches
from lotgauge.sources.files import Folder
from lotgauge.sources.tables import SCHEMAS, validate_columns, read_validated_table

MONTH, BUSY = "inv_month", "busy_lot"

BUCKETED_BY = {"lot_fact": "lot_nbr", "score_fact": "lot"}
PARTITIONED_BY = {"lot_fact": MONTH, "score_fact": BATCH_COLUMN}

# One task fetches and sorts a whole bucket, on write and for every report. A score row takes 400 bytes of task memory.
ROWS_PER_BUCKET = 2**20
TEXT_BYTES_PER_BUCKET = 2**28
MIN_BUCKETS = 4

_SLOTS_PER_BUCKET = 64
# A bucket that exceeds this multiple of its target row count or text size is written by several tasks.
_OVERFULL = 2


class FactTables(NamedTuple):
    """The SQL identifiers of both fact tables, and which derived columns they provide."""

    lots: str
    scores: str
    by_month: bool
    with_amounts: bool
    busy_apart: bool

    @classmethod
    def named(cls, spark: SparkSession, lot_table: str, score_table: str) -> FactTables:
        """Look up any two tables or views. Raises ``UnknownTableError`` or ``SchemaError``."""
        lots_df = read_validated_table(spark, lot_table, "lot_fact")
        scores_df = read_validated_table(spark, score_table, "score_fact")
        # The tables only agree on which lots are skewed if they come from the same load.
        load_comments = {_get_load_comment(lots_df), _get_load_comment(scores_df)}
        return cls(
            _get_qualified_name(spark, lot_table),
            _get_qualified_name(spark, score_table),
            by_month=(MONTH, "date") in lots_df.dtypes,
            with_amounts=all(
                (amount, AMOUNT_TYPE) in scores_df.dtypes for amount in AMOUNT_FIELDS
            ),
            busy_apart=len(load_comments) == 1 and None not in load_comments,
        )


class LoadMetadata(NamedTuple):
    """The layout a full load fixes for all current and future rows of its two tables: bucket count and skewed lots."""

    database: str
    folder: str
    buckets: int

    @staticmethod
    def exists(spark: SparkSession, database: str) -> bool:
        """Return whether both fact tables exist in the database and come from the same load."""
        tables = [quote_identifier(database, fact_name) for fact_name in BUCKETED_BY]
        return (
            all(_is_loaded_table(spark, name) for name in tables)
            and FactTables.named(spark, *tables).busy_apart
        )

    @classmethod
    def of(cls, spark: SparkSession, database: str) -> LoadMetadata:
        if not cls.exists(spark, database):
            raise ValueError(f"The database {database} holds no load of the facts.")
        table_info = dict(
            row[:2]
            for row in spark.sql(
                f"DESCRIBE EXTENDED {quote_identifier(database, 'lot_fact')}"
            ).collect()
        )
        return cls(
            database,
            table_info["Location"].rsplit("/", 2)[0],
            int(table_info["Num Buckets"]),
        )

    @property
    def busy_lots(self) -> str:
        return f"{self.folder}/busy_lots"

    def partitions(self, spark: SparkSession, table: str) -> set[tuple[str, str]]:
        """Return the pair of values of each partition of a table in this database, as formatted by the catalog."""
        partition_rows = spark.sql(
            f"SHOW PARTITIONS {quote_identifier(self.database, table)}"
        ).collect()
        return {
            tuple(level.partition("=")[2] for level in path.split("/"))
            for (path,) in partition_rows
        }

    def write(
        self,
        fact_name: str,
        rows: DataFrame,
        write_id: str,
        unparsed_df: DataFrame | None = None,
    ) -> tuple[str, str]:
        """Write fact rows to a new external table with this layout, and return the table's name and path.

        Bucket sizes are computed first so that no task fetches too many rows. ``unparsed_df`` holds the same rows
        without the parsed amounts. If given, it is used for sizing instead, so that each answer is parsed only once.
        """
        lot_col = BUCKETED_BY[fact_name]
        table = quote_identifier(self.database, f"{fact_name}_{write_id}")
        path = f"{self.folder}/{write_id}/{fact_name}"
        skewed_lots_df = rows.sparkSession.read.parquet(self.busy_lots)
        fill_factors = _compute_bucket_fill_factors(
            _with_skew_flag(
                rows if unparsed_df is None else unparsed_df, lot_col, skewed_lots_df
            ),
            fact_name,
            self.buckets,
        )
        repartitioned_df = _repartition_for_write(
            _with_skew_flag(rows, lot_col, skewed_lots_df),
            lot_col,
            self.buckets,
            fill_factors,
        )
        annotated_df = repartitioned_df.withMetadata(
            BUSY, {"comment": f"As listed in {self.busy_lots}"}
        )
        writer = annotated_df.write.format("parquet").partitionBy(
            BUSY, PARTITIONED_BY[fact_name]
        )
        writer.bucketBy(self.buckets, lot_col).sortBy(lot_col).saveAsTable(
            table, path=path
        )
        return table, path


def quote_identifier(*parts: str) -> str:
    """Quote and escape a multipart catalog identifier for safe use in SQL."""
    return ".".join(f"`{part.replace('`', '``')}`" for part in parts)


def store_facts(
    lot_fact: DataFrame,
    score_fact: DataFrame,
    database: str,
    output_dir: str,
    buckets: int | None = None,
    rows_per_bucket: int = ROWS_PER_BUCKET,
) -> FactTables:
    """Store the facts as a database's ``lot_fact`` and ``score_fact`` tables, replacing any previous load.

    Each load writes to a new directory under ``output_dir`` and swaps in the tables only when both are complete. The
    tables are external, so the previous load's files remain available to running queries. A table of the same name
    that was not created by a load is never replaced. Unless ``buckets`` is given, the bucket count is chosen so that
    the average bucket of either fact has at most ``rows_per_bucket`` rows and ``TEXT_BYTES_PER_BUCKET`` bytes of text.
    """
    spark = lot_fact.sparkSession
    source_dfs = {"lot_fact": lot_fact, "score_fact": score_fact}
    for name, df in source_dfs.items():
        validate_columns(df, name, "The DataFrame")
        _check_replaceable(spark, quote_identifier(database, name))
    sale_count, sale_text_bytes = lot_fact.agg(
        *_row_count_and_text_bytes("lot_fact")
    ).first()
    score_count, score_text_bytes = score_fact.agg(
        *_row_count_and_text_bytes("score_fact")
    ).first()
    required_buckets = max(
        max(sale_count, score_count) / rows_per_bucket,
        max(sale_text_bytes, score_text_bytes) / TEXT_BYTES_PER_BUCKET,
    )
    buckets = buckets or max(MIN_BUCKETS, math.ceil(required_buckets))
    base_uri = Folder(spark, f"{output_dir}/fact_tables").full_uri()
    load_id = uuid.uuid4().hex
    load_metadata = LoadMetadata(database, f"{base_uri}/load-{load_id}", buckets)
    # There are always fewer than four skewed lots per bucket, which bounds the broadcast size.
    skewed_lots_df = _find_skewed_lots(lot_fact, "lot_nbr", sale_count, buckets).union(
        _find_skewed_lots(score_fact, "lot", score_count, buckets)
    )
    skewed_lots_df.distinct().write.parquet(load_metadata.busy_lots)

    output_dfs = {
        "lot_fact": lot_fact.select(
            *SCHEMAS["lot_fact"], month_start("inv_dt").alias(MONTH)
        ),
        "score_fact": LoadBatches().reaching(score_fact).stored_form(score_fact),
    }
    spark.sql(
        f"CREATE DATABASE IF NOT EXISTS {quote_identifier(database)} LOCATION {f'{base_uri}/database'!r}"
    )
    staging_tables = {
        name: load_metadata.write(name, df, load_id, source_dfs[name])[0]
        for name, df in output_dfs.items()
    }
    # Drop both tables before either rename, so an interruption can leave a table missing but never a mismatched pair.
    for name in output_dfs:
        spark.sql(f"DROP TABLE IF EXISTS {quote_identifier(database, name)}")
    for name in output_dfs:
        spark.sql(
            f"ALTER TABLE {staging_tables[name]} RENAME TO {quote_identifier(database, name)}"
        )
    return FactTables.named(
        spark, *(quote_identifier(database, name) for name in output_dfs)
    )


def _row_count_and_text_bytes(fact_name: str) -> tuple[Column, Column]:
    text_byte_sums = (
        F.sum(F.octet_length(column))
        for column, dtype in SCHEMAS[fact_name].items()
        if dtype == "string"
    )
    return F.count("*"), sum(map(F.zeroifnull, text_byte_sums))


def _find_skewed_lots(rows: DataFrame, lot: str, total: int, buckets: int) -> DataFrame:
    """Find lots with more than half a bucket's rows. Only lots in hash slots above that threshold are counted."""
    is_skewed = F.col("count") > max(total / buckets / 2, 1)
    hashed_df = rows.select(
        lot, F.pmod(F.hash(lot), F.lit(buckets * _SLOTS_PER_BUCKET)).alias("slot")
    )
    skewed_slots_df = F.broadcast(hashed_df.groupBy("slot").count().filter(is_skewed))
    return (
        hashed_df.join(skewed_slots_df, "slot", "left_semi")
        .groupBy(lot)
        .count()
        .filter(is_skewed)
        .select(lot)
    )


def _hash_partition_id(key: Column | str, num_partitions: int) -> Column:
    """Return the bucket or partition ID that Spark's hash partitioning assigns to a key."""
    return F.pmod(F.hash(key), F.lit(num_partitions))


def _with_skew_flag(rows: DataFrame, lot: str, skewed_lots_df: DataFrame) -> DataFrame:
    flags_df = F.broadcast(skewed_lots_df.toDF(lot).withColumn(BUSY, F.lit(True)))
    return rows.join(flags_df, lot, "left").select(
        *rows.columns, F.isnotnull(BUSY).alias(BUSY)
    )


def _compute_bucket_fill_factors(
    flagged_df: DataFrame, fact_name: str, buckets: int
) -> dict[int | None, int]:
    """Return each bucket's size as a multiple of its row or text target, rounded up. Skewed lots share key ``None``."""
    bucket_id = F.when(
        ~F.col(BUSY), _hash_partition_id(BUCKETED_BY[fact_name], buckets)
    )
    bucket_sizes = (
        flagged_df.groupBy(bucket_id)
        .agg(*_row_count_and_text_bytes(fact_name))
        .collect()
    )
    return {
        key: math.ceil(
            max(row_count / ROWS_PER_BUCKET, text_bytes / TEXT_BYTES_PER_BUCKET)
        )
        for key, row_count, text_bytes in bucket_sizes
    }


def _repartition_for_write(
    flagged_df: DataFrame, lot: str, buckets: int, fill_factors: dict[int | None, int]
) -> DataFrame:
    """Repartition to one task per bucket, giving an oversized bucket as many tasks as its fill factor.

    A lot with long answers can make its bucket oversized without being flagged as skewed, so such a bucket is split by
    row hash. One input split may hold many buckets' worth of a skewed lot's rows, so those are salted by row hash too.
    Skewed lots may outgrow all buckets without triggering a full reload, so their task count also scales with their
    fill factor.
    """
    tasks_per_bucket = [
        fill_factors[i] if fill_factors.get(i, 0) > _OVERFULL else 1
        for i in range(buckets)
    ]
    task_offsets = list(accumulate(tasks_per_bucket, initial=0))
    skewed_fill_factor = fill_factors.get(None, 0)
    num_tasks = max(sum(tasks_per_bucket), skewed_fill_factor)
    num_salts = max(math.ceil(buckets / MIN_BUCKETS), skewed_fill_factor)
    split_id = F.spark_partition_id().cast("long")
    row_hash = F.xxhash64(*flagged_df.drop(BUSY).columns)
    bucket_id = _hash_partition_id(lot, buckets)
    non_skewed_task_id = F.lit(task_offsets)[bucket_id] + F.pmod(
        F.hash(split_id, row_hash), F.lit(tasks_per_bucket)[bucket_id]
    )
    skewed_task_id = _hash_partition_id(
        split_id * num_salts + F.pmod(row_hash, F.lit(num_salts)), num_tasks
    )
    return flagged_df.repartitionById(
        num_tasks, F.when(F.col(BUSY), skewed_task_id).otherwise(non_skewed_task_id)
    )


def _get_load_comment(table: DataFrame) -> str | None:
    return (
        table.schema[BUSY].metadata.get("comment")
        if (BUSY, "boolean") in table.dtypes
        else None
    )


def _get_qualified_name(spark: SparkSession, name: str) -> str:
    table = spark.catalog.getTable(name)
    catalog = [] if table.isTemporary else [table.catalog]
    return quote_identifier(*catalog, *(table.namespace or []), table.name)


def _is_loaded_table(spark: SparkSession, name: str) -> bool:
    is_external = (
        spark.catalog.tableExists(name)
        and spark.catalog.getTable(name).tableType == "EXTERNAL"
    )
    return is_external and _get_load_comment(spark.table(name)) is not None


def _check_replaceable(spark: SparkSession, name: str) -> None:
    if spark.catalog.tableExists(name) and not _is_loaded_table(spark, name):
        raise ValueError(
            f"{name} exists and was not made by a load. Choose another database."
        )
