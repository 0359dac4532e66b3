"""Model response payloads, parsed once and stored as variants so that any field can be queried without reparsing.

Spark shreds common fields into separate Parquet columns and stores the rest alongside them in binary form. Fields
added by later model versions require no code change here.
"""

from __future__ import annotations

import uuid

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from lotgauge.functions.answers import AMOUNT_FIELDS, variant_amount_sql
from lotgauge.functions.errors import as_double, error
from lotgauge.operators.differences import find_changed_partitions
from lotgauge.operators.joins import skew_aware_join
from lotgauge.operators.sales import get_priced_sales
from lotgauge.operators.scores import RECENCY_ORDER, newest
from lotgauge.plans.warehouse.load_batches import BATCH_COLUMN, EARLIEST, LoadBatches
from lotgauge.session import with_settings
from lotgauge.sources.scratch import TRIAL_RUN, materialize, resolve_output_dir
from lotgauge.sources.store import StagedParts, StoredTable
from lotgauge.sources.tables import read_facts, read_table

_PASSTHROUGH_COLUMNS = ("lot", "crt_dt", "lids_version", "load_ts")

# Name prefix for table parts that hold a range of load dates.
_BATCH_PREFIX = "loaded_"

_VARIANT_WRITE_CONF = {
    # A payload with duplicate keys is valid JSON. The last value is kept.
    "spark.sql.variant.allowDuplicateKeys": "true",
    "spark.sql.variant.writeShredding.enabled": "true",
    "spark.sql.variant.inferShreddingSchema": "true",
}


def member(path: str, data_type: str = "variant") -> Column:
    """Extract a payload field, such as ``$.images``, as ``data_type``; null if it is missing or cannot be cast."""
    return F.try_variant_get("answer", path, data_type)


class PayloadStore:
    """Table of parsed payloads with one row per score record, including duplicates.

    ``lot``, ``crt_dt``, ``lids_version`` and ``load_ts`` pass through unchanged. ``answer`` holds the full payload as a
    variant. Null, empty or malformed payloads are flagged as ``unparsed`` and keep their text in ``raw_answer``.
    ``estimate``, ``low`` and ``high`` match ``score_estimates``, so the store can replace ``score_fact`` in any report.
    """

    def __init__(self, spark: SparkSession, output_dir: str):
        self._spark = spark
        self._table = StoredTable(spark, output_dir, "answers")

    def load(self, score_fact: DataFrame, batch: str | None = None) -> None:
        """Atomically overwrite the whole table, or add or replace only the named ``batch``."""
        with with_settings(self._spark, _VARIANT_WRITE_CONF):
            if batch:
                self._table.put(_parse_payloads(score_fact), batch)
            else:
                self._table.replace(_parse_payloads(score_fact))

    def refresh(self, score_fact: DataFrame) -> list[str]:
        """Sync the store with ``score_fact``, parsing only the changed ``LoadBatches``, and return their names.

        Change detection compares every column except the payload, so payloads in unchanged batches are never read.
        Late-arriving, undated and duplicate records are ingested, and deleted ones are removed; a payload updated in
        place requires a ``load``. The commit is atomic, so an interrupted run has no visible effect. Any data written
        by ``load`` is replaced.
        """
        existing = self.batches()
        old_batches = LoadBatches.named(existing)
        new_batches = old_batches.reaching(score_fact)
        source = score_fact.withColumn(BATCH_COLUMN, new_batches.of_row())
        target = (
            self._table.read(existing.values()).withColumn(
                BATCH_COLUMN, old_batches.of_row()
            )
            if existing
            else source.limit(0)
        )
        changed_batches = find_changed_partitions(
            source, target, BATCH_COLUMN, _PASSTHROUGH_COLUMNS
        )
        # Write an empty batch if there are no records, so that the table is still readable.
        to_write = changed_batches or ([] if existing else [EARLIEST])
        with with_settings(self._spark, _VARIANT_WRITE_CONF):
            staged = [
                self._table.stage(
                    _parse_payloads(score_fact.filter(new_batches.holds(name))),
                    _BATCH_PREFIX + name,
                )
                for name in to_write
            ]
        non_batch_parts = set(self._table.names()) - set(existing.values())
        if staged or non_batch_parts:
            parts = {
                name: folder
                for staged_batch in staged
                for name, folder in staged_batch.parts.items()
            }
            self._table.commit(
                StagedParts(parts, staged[0].schema if staged else None),
                drop=non_batch_parts,
            )
        return changed_batches

    def batches(self) -> dict[str, str]:
        """Map each batch written by ``refresh`` to its part name."""
        return {
            part.removeprefix(_BATCH_PREFIX): part
            for part in self._table.names()
            if part.startswith(_BATCH_PREFIX)
        }

    def read(self) -> DataFrame:
        return self._table.read()


def _parse_payloads(score_fact: DataFrame) -> DataFrame:
    # Spark's parser ignores trailing content after the first value. To detect it, wrap the payload in an array with a
    # random sentinel: the payload is valid JSON only if the sentinel is parsed as the second element.
    json_col = "output_details_json"
    sentinel = uuid.uuid4().hex
    wrapped = score_fact.withColumn(
        "enclosed",
        F.try_parse_json(F.concat(F.lit("["), json_col, F.lit(f',"{sentinel}"]'))),
    )
    is_valid_json = F.try_variant_get("enclosed", "$[1]", "string") == sentinel
    parsed = wrapped.withColumn(
        "answer", F.when(is_valid_json, F.variant_get("enclosed", "$[0]", "variant"))
    )
    amounts = {
        name: member(f"$.quote_results.result.{name}")
        for name in AMOUNT_FIELDS.values()
    }
    return parsed.withColumns(amounts).selectExpr(
        *_PASSTHROUGH_COLUMNS,
        *(
            f"{variant_amount_sql(name, name, json_col)} AS {alias}"
            for alias, name in AMOUNT_FIELDS.items()
        ),
        "answer",
        "answer IS NULL AS unparsed",
        f"if(answer IS NULL, {json_col}, NULL) AS raw_answer",
    )


def get_latest_panels(payloads: DataFrame, latest_scores: DataFrame) -> DataFrame:
    """Return the distinct ``lot_nbr`` and ``panel`` pairs from each lot's latest score record, including ties.

    A panel is the string field 'panel' of an object in the ``$.damage`` array. The join key is the full score record,
    including its timestamp, which avoids skew from frequently rescored lots.
    """
    raw_panels = member("$.damage", "array<struct<panel: variant>>")["panel"]
    panel_names = F.filter(
        raw_panels, lambda panel: F.schema_of_variant(panel) == "STRING"
    ).cast("array<string>")
    scores = payloads.dropna(subset="estimate").select(
        F.col("lot").alias("lot_nbr"),
        F.struct(*RECENCY_ORDER).alias("latest"),
        panel_names.alias("panels"),
    )
    latest_with_ties = skew_aware_join(
        scores, latest_scores, "lot_nbr", "latest", how="left_semi"
    )
    return latest_with_ties.select(
        "lot_nbr", F.explode("panels").alias("panel")
    ).distinct()


def compute_accuracy_by_panel(lot_fact: DataFrame, payloads: DataFrame) -> DataFrame:
    """Compute the latest estimate's error per segment and damaged ``panel`` (null for lots with no panels).

    Every priced sale of a scored lot counts towards each of that lot's panels. Sales are pre-aggregated per lot to
    limit fan-out in the join with panels.
    """
    by_lot = payloads.dropna(subset="estimate").groupBy(F.col("lot").alias("lot_nbr"))
    latest_scores = materialize(by_lot.agg(newest(*RECENCY_ORDER).alias("latest")))
    sales = skew_aware_join(
        get_priced_sales(lot_fact),
        latest_scores.select("lot_nbr", "latest.*"),
        "lot_nbr",
    )
    lot_totals = sales.groupBy("lot_nbr", "segment").agg(
        F.count("*").alias("sales"),
        F.sum(as_double("estimate")).alias("estimates"),
        F.sum(as_double("price")).alias("prices"),
        F.sum(F.abs(error("estimate"))).alias("errors"),
        F.count_if(F.col("price").between(F.col("low"), F.col("high"))).alias(
            "in_band"
        ),
    )
    lot_panels = skew_aware_join(
        lot_totals, get_latest_panels(payloads, latest_scores), "lot_nbr", how="left"
    )
    return lot_panels.groupBy("segment", "panel").agg(
        F.count("*").alias("lots"),
        F.sum("sales").alias("row_count"),
        (F.sum("estimates") / F.sum("sales")).alias("ai_avg"),
        (F.sum("estimates") / F.sum("prices") - 1).alias("mean_err_pct"),
        (F.sum("errors") / F.sum("sales")).alias("mae"),
        F.sum("in_band").alias("in_band_rows"),
    )


def answer_store_job(
    spark: SparkSession, data_dir: str, output_dir: str = TRIAL_RUN
) -> DataFrame:
    """Parse and store the payloads, then report the AI error per damaged panel from the store."""
    store = PayloadStore(spark, resolve_output_dir(spark, output_dir))
    lot_fact, score_fact = read_facts(spark, data_dir)
    store.load(score_fact)
    return compute_accuracy_by_panel(lot_fact, store.read())


def answer_refresh_job(
    spark: SparkSession, data_dir: str, output_dir: str = TRIAL_RUN
) -> DataFrame:
    """Incrementally refresh the payload store, parsing only the batches that have changed.

    Returns one row per ``load_batch`` and model version with the record count (``scorings``), the number of records
    that are ``unparsed``, the number with ``estimates``, and whether this run ``refreshed`` the batch.
    """
    store = PayloadStore(spark, resolve_output_dir(spark, output_dir))
    refreshed_batches = store.refresh(read_table(spark, data_dir, "score_fact"))
    by_batch = store.read().groupBy(
        LoadBatches.named(store.batches()).of_row().alias(BATCH_COLUMN), "lids_version"
    )
    counts = by_batch.agg(
        F.count("*").alias("scorings"),
        F.count_if("unparsed").alias("unparsed"),
        F.count("estimate").alias("estimates"),
    )
    return counts.withColumn("refreshed", F.col(BATCH_COLUMN).isin(refreshed_batches))
