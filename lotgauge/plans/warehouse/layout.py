"""Check whether a load's layout still suits the facts, and whether its files conform to it.

A full load fixes the bucket count and the list of skewed lots, and refreshes keep both. Over time the facts grow,
another lot may become skewed, and every score batch adds a file to every bucket. Reports stay correct, but the largest
bucket becomes a straggler. A file containing another bucket's rows is worse: joins silently miss those rows.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from lotgauge.plans.warehouse.fact_tables import (
    BUCKETED_BY,
    BUSY,
    ROWS_PER_BUCKET,
    LoadMetadata,
    quote_identifier,
    store_facts,
)
from lotgauge.plans.warehouse.reports import get_default_database
from lotgauge.sources.scratch import TRIAL_RUN, resolve_output_dir
from lotgauge.sources.tables import (
    CATALOG_PREFIX,
    is_catalog,
    read_facts,
    table_in_splits,
)

# Half a year of weekly refreshes.
MAX_BATCHES = 26

# Spark puts the bucket ID in the file name, between an underscore and the file extensions.
_BUCKET_FILE_NAME_PATTERN = r"_(\d+)(?:\..*)?$"


def get_reload_reasons(
    load_metadata: LoadMetadata,
    lot_fact: DataFrame,
    score_fact: DataFrame,
    rows_per_bucket: int = ROWS_PER_BUCKET,
    most_batches: int = MAX_BATCHES,
) -> list[str]:
    """Return human-readable reasons for a full reload, or an empty list if an incremental refresh is enough.

    A bucket may reach twice ``rows_per_bucket``, so steadily growing facts are reloaded only each time they double.
    A newly skewed lot also pushes its bucket over the limit. Only the lot number column is read, and each task
    shuffles one count per bucket.
    """
    spark, reasons = lot_fact.sparkSession, []
    for (fact_name, lot_col), df in zip(BUCKETED_BY.items(), (lot_fact, score_fact)):
        non_skewed_df = df.select(lot_col).join(
            _get_skewed_lots(spark, load_metadata).toDF(lot_col), lot_col, "left_anti"
        )
        max_bucket_rows = (
            non_skewed_df.groupBy(_bucket_id(lot_col, load_metadata))
            .count()
            .agg(F.max("count"))
            .first()[0]
            or 0
        )
        if max_bucket_rows > 2 * rows_per_bucket:
            reasons.append(f"a bucket of {fact_name} would hold {max_bucket_rows} rows")
    num_batches = len(
        {batch for _, batch in load_metadata.partitions(spark, "score_fact")}
    )
    if num_batches > most_batches:
        reasons.append(f"score_fact lies in {num_batches} batches")
    return reasons


def get_bucket_stats(spark: SparkSession, database: str) -> DataFrame:
    """Return file and row statistics for a loaded database by ``fact``, ``bucket`` and skew flag (``busy``).

    ``largest_lot_rows`` reveals a lot that is about to become skewed. ``misplaced_rows`` counts the rows that reports
    would miss: those in the wrong bucket's file, and those whose skew flag disagrees with the list of skewed lots.
    Only externally written files can contain such rows. Empty buckets are omitted.
    """
    load_metadata = LoadMetadata.of(spark, database)

    def get_fact_stats(fact_name: str) -> DataFrame:
        fact_df = table_in_splits(
            spark, quote_identifier(database, fact_name), also=["_metadata"]
        ).select(
            F.col(BUSY).alias("busy"),
            F.regexp_extract("_metadata.file_name", _BUCKET_FILE_NAME_PATTERN, 1)
            .try_cast("int")
            .alias("bucket"),
            F.col(BUCKETED_BY[fact_name]).alias("lot"),
            "_metadata.file_path",
            "_metadata.file_size",
        )
        skewed_lots_df = (
            _get_skewed_lots(spark, load_metadata)
            .toDF("lot")
            .withColumn("listed", F.lit(True))
        )
        lot_counts_df = (
            fact_df.groupBy("busy", "bucket", "lot")
            .agg(F.count("*").alias("rows"))
            .join(skewed_lots_df, "lot", "left")
        )
        is_correctly_placed = F.col("bucket").eqNullSafe(
            _bucket_id("lot", load_metadata)
        ) & (F.col("busy") == F.isnotnull("listed"))
        files_df = fact_df.select("busy", "bucket", "file_path", "file_size").distinct()
        combined_df = lot_counts_df.withColumn(
            "in_place", is_correctly_placed
        ).unionByName(files_df, allowMissingColumns=True)
        return combined_df.groupBy(
            F.lit(fact_name).alias("fact"), "busy", "bucket"
        ).agg(
            F.count("file_path").alias("files"),
            F.sum("file_size").alias("bytes"),
            F.sum("rows").alias("row_count"),
            F.count("rows").alias("lots"),
            F.max("rows").alias("largest_lot_rows"),
            F.sum(F.when(F.col("in_place"), 0).otherwise(F.col("rows"))).alias(
                "misplaced_rows"
            ),
        )

    return get_fact_stats("lot_fact").union(get_fact_stats("score_fact"))


def catalog_layout_audit(
    spark: SparkSession, data_dir: str, output_dir: str = TRIAL_RUN
) -> DataFrame:
    """Report how evenly the catalog's facts are spread across buckets, and count misplaced rows that joins would miss.

    Given a data directory, first store the facts under ``output_dir``, then audit the resulting layout.
    """
    if is_catalog(data_dir):
        return get_bucket_stats(spark, data_dir.removeprefix(CATALOG_PREFIX))
    output_dir = resolve_output_dir(spark, output_dir)
    database = f"{get_default_database(output_dir)}_layout"
    store_facts(*read_facts(spark, data_dir), database, output_dir)
    return get_bucket_stats(spark, database)


def _bucket_id(lot_col: str, load_metadata: LoadMetadata) -> Column:
    return F.pmod(F.hash(lot_col), F.lit(load_metadata.buckets))


def _get_skewed_lots(spark: SparkSession, load_metadata: LoadMetadata) -> DataFrame:
    """Read a load's skewed lots with a broadcast hint. There are fewer than four per bucket, which bounds the size."""
    return F.broadcast(spark.read.parquet(load_metadata.busy_lots))
