"""Incremental refresh of the catalog's fact tables, without re-bucketing every row.

A refresh compares the stored partitions with the current facts, rewrites only those that differ using the same
bucketing, and points the catalog at the new files. It keeps no state of its own, so it picks up late-arriving rows, is
idempotent, and recovers from an interrupted refresh. Existing files are never modified or deleted.
"""

from __future__ import annotations

import logging
import uuid
from collections.abc import Sequence
from functools import reduce
from operator import or_

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lotgauge.functions.errors import row_count
from lotgauge.functions.periods import month_start
from lotgauge.operators.differences import find_changed_partitions
from lotgauge.operators.updates import apply_updates, get_latest_updates
from lotgauge.plans.warehouse.fact_tables import (
    BUCKETED_BY,
    BUSY,
    MONTH,
    PARTITIONED_BY,
    ROWS_PER_BUCKET,
    LoadMetadata,
    quote_identifier,
)
from lotgauge.plans.warehouse.layout import get_reload_reasons
from lotgauge.plans.warehouse.load_batches import BATCH_COLUMN, LoadBatches
from lotgauge.plans.warehouse.reports import get_default_database, load_warehouse
from lotgauge.sources.scratch import TRIAL_RUN, materialize, resolve_output_dir
from lotgauge.sources.tables import (
    LOT_COLUMNS,
    validate_columns,
    read_facts,
    read_table,
    table_in_splits,
)

_log = logging.getLogger(__name__)


def refresh_facts(
    lot_fact: DataFrame, score_fact: DataFrame, database: str
) -> dict[str, list[str]]:
    """Sync a loaded database with the given facts, and return the months or batches rewritten for each fact table.

    Sales can change arbitrarily, so they are compared by content. Scores are append-only and compared by row count, so
    response payloads are read only for the rows being written. The refresh is not atomic across partitions. The bucket
    count and the list of hot lots stay as of the last full load; a reload recomputes them and compacts the batches.
    """
    spark = lot_fact.sparkSession
    validate_columns(lot_fact, "lot_fact", "The DataFrame")
    validate_columns(score_fact, "score_fact", "The DataFrame")
    metadata = LoadMetadata.of(spark, database)
    lot_table, score_table = (
        quote_identifier(database, fact_name) for fact_name in PARTITIONED_BY
    )

    sales = lot_fact.select(*LOT_COLUMNS, month_start("inv_dt").alias(MONTH))
    changed_months = find_changed_partitions(
        sales, spark.table(lot_table), MONTH, LOT_COLUMNS
    )
    if changed_months:
        _replace(
            metadata,
            "lot_fact",
            sales.filter(F.col(MONTH).cast("string").isin(changed_months)),
            changed_months,
        )

    batches = LoadBatches.named(
        name for _, name in metadata.partitions(spark, "score_fact")
    ).reaching(score_fact)
    changed_batches = find_changed_partitions(
        score_fact.withColumn(BATCH_COLUMN, batches.of_row()),
        spark.table(score_table),
        BATCH_COLUMN,
    )
    if changed_batches:
        changed_scores = score_fact.filter(
            reduce(or_, map(batches.holds, changed_batches))
        )
        _replace(
            metadata,
            "score_fact",
            batches.stored_form(changed_scores),
            changed_batches,
            changed_scores,
        )
    return {"lot_fact": changed_months, "score_fact": changed_batches}


def _replace(
    metadata: LoadMetadata,
    fact_name: str,
    rows: DataFrame,
    partition_values: Sequence[str],
    unparsed: DataFrame | None = None,
) -> None:
    """Replace the given partitions with ``rows``, staging all data on disk before any of it becomes visible."""
    spark = rows.sparkSession
    staging_id = uuid.uuid4().hex
    table = quote_identifier(metadata.database, fact_name)
    partition_col = PARTITIONED_BY[fact_name]
    staging_table, staging_dir = metadata.write(fact_name, rows, staging_id, unparsed)
    existing_partitions = metadata.partitions(spark, fact_name)
    staged_partitions = metadata.partitions(spark, f"{fact_name}_{staging_id}")
    spark.sql(f"DROP TABLE {staging_table}")
    for busy_flag, value in sorted(
        staged_partitions
        | {
            partition
            for partition in existing_partitions
            if partition[1] in partition_values
        }
    ):
        partition = f"PARTITION ({BUSY} = '{busy_flag}', {partition_col} = '{value}')"
        location = (
            f"LOCATION {f'{staging_dir}/{BUSY}={busy_flag}/{partition_col}={value}'!r}"
        )
        if (busy_flag, value) not in staged_partitions:
            spark.sql(f"ALTER TABLE {table} DROP {partition}")
        elif (busy_flag, value) in existing_partitions:
            spark.sql(f"ALTER TABLE {table} {partition} SET {location}")
        else:
            spark.sql(f"ALTER TABLE {table} ADD {partition} {location}")


def catalog_refresh_job(
    spark: SparkSession,
    data_dir: str,
    output_dir: str = TRIAL_RUN,
    database: str | None = None,
    rows_per_bucket: int = ROWS_PER_BUCKET,
) -> DataFrame:
    """Refresh the catalog tables from the facts and their corrections, rewriting only changed partitions.

    Falls back to a full load if the database has not been loaded or the facts have outgrown its layout. Returns row
    and lot counts per ``fact`` and ``part`` (a sales month or a score batch), with a ``refreshed`` flag marking the
    partitions that this run refreshed in place.
    """
    output_dir = resolve_output_dir(spark, output_dir)
    database = database or get_default_database(output_dir)
    lot_fact, score_fact = read_facts(spark, data_dir)
    corrected_lots = apply_updates(
        lot_fact,
        materialize(get_latest_updates(read_table(spark, data_dir, "lot_updates"))),
    )
    reload_reasons, refreshed_partitions = ["it holds no load"], {}
    if LoadMetadata.exists(spark, database):
        reload_reasons = get_reload_reasons(
            LoadMetadata.of(spark, database),
            corrected_lots,
            score_fact,
            rows_per_bucket,
        )
    if reload_reasons:
        _log.info("Loading %s in full: %s", database, "; ".join(reload_reasons))
        load_warehouse(
            corrected_lots, score_fact, database, output_dir, rows_per_bucket
        )
    else:
        refreshed_partitions = refresh_facts(corrected_lots, score_fact, database)

    def summarize_partitions(fact_name: str) -> DataFrame:
        partition_col = F.col(PARTITIONED_BY[fact_name]).cast("string").alias("part")
        by_partition = table_in_splits(
            spark, quote_identifier(database, fact_name)
        ).groupBy(F.lit(fact_name).alias("fact"), partition_col)
        totals = by_partition.agg(
            row_count(), F.count_distinct(BUCKETED_BY[fact_name]).alias("lots")
        )
        return totals.withColumn(
            "refreshed", F.col("part").isin(refreshed_partitions.get(fact_name, []))
        )

    return summarize_partitions("lot_fact").union(summarize_partitions("score_fact"))
