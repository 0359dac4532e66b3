"""Archive inactive lots so that the weekly jobs scan only lots that can affect their results.

All of a lot's sales and scorings go to the same tier. An active lot's old sales affect its flags, and its old
scorings affect its mean estimate, so splitting the fact tables by date alone would change the reports.
"""

from __future__ import annotations

from datetime import date

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from lotgauge.functions.errors import row_count
from lotgauge.functions.periods import DEFAULT_RUN_DATE, lookback_window, month_start
from lotgauge.operators.joins import skew_aware_join
from lotgauge.sources.scratch import TRIAL_RUN, materialize, resolve_output_dir
from lotgauge.sources.store import StagedParts, Store
from lotgauge.sources.tables import read_facts, read_table

ACTIVE, ARCHIVE = "active", "archive"

# Lot key and event time columns for each fact table.
_FACT_KEY_AND_TIME_COLUMNS = {
    "lot_fact": ("lot_nbr", "inv_dt"),
    "score_fact": ("lot", "crt_dt"),
}


class RowCountMismatchError(RuntimeError):
    """Raised when the combined row count of both tiers differs from that of the source fact table."""


class FactTiers(Store):
    """Active and archive tiers for both fact tables, committed atomically after row count validation."""

    def __init__(self, spark: SparkSession, output_dir: str):
        super().__init__(spark, output_dir, "fact_tiers")

    def split(
        self,
        lot_fact: DataFrame,
        score_fact: DataFrame,
        lot_updates: DataFrame,
        run_date: date,
    ) -> None:
        """Write each row to its lot's tier, replacing any previous split. The inputs are not modified.

        A lot is active if it was sold or scored since the start of the lookback window, or appears in the correction
        log. Raises ``RowCountMismatchError`` without committing if the written and source row counts differ.
        """
        facts = dict(zip(_FACT_KEY_AND_TIME_COLUMNS, (lot_fact, score_fact)))
        cutoff = lookback_window(run_date).start
        retained_lots_df = materialize(
            _find_active_lots_with_old_rows(facts, lot_updates, cutoff)
        )
        folder = self._new_folder(str(run_date))
        for fact_name, df in facts.items():
            tiered_df = _with_tier(df, fact_name, retained_lots_df, cutoff)
            path = self._root.path(f"{folder}/{fact_name}")
            tiered_df.write.partitionBy("tier").parquet(path)
            source_count = df.count()
            written_count = (
                self._spark.read.schema(tiered_df.schema).parquet(path).count()
            )
            if source_count != written_count:
                raise RowCountMismatchError(
                    f"{fact_name} has {source_count} rows, but its two tiers in {path} have {written_count}."
                )
        schemas = {fact_name: df.schema.jsonValue() for fact_name, df in facts.items()}
        self.commit(
            StagedParts({fact_name: f"{folder}/{fact_name}" for fact_name in facts}),
            notes=schemas,
        )

    def read(self, fact_name: str) -> DataFrame:
        """Read all rows of 'lot_fact' or 'score_fact', including the ``tier`` column."""
        location = self.location(fact_name)
        return self._spark.read.schema(
            StructType.fromJson(self.notes()[fact_name]).add("tier", "string")
        ).parquet(location)

    def facts(self, tier: str = ACTIVE) -> tuple[DataFrame, DataFrame]:
        """Read one tier of both fact tables as report inputs. Partition pruning skips the other tier."""
        lots_df, scorings_df = (
            self.read(name).filter(F.col("tier") == tier).drop("tier")
            for name in _FACT_KEY_AND_TIME_COLUMNS
        )
        return lots_df, scorings_df

    def outline(self) -> DataFrame:
        """Return totals by ``fact``, ``tier`` and month for reconciliation against the source tables."""
        sales_df = self.read("lot_fact").selectExpr(
            "'lot_fact' AS fact", "tier", "lot_nbr AS lot", "inv_dt", "high_bid_amt"
        )
        scorings_df = self.read("score_fact").selectExpr(
            "'score_fact' AS fact",
            "tier",
            "lot",
            "date(crt_dt) AS inv_dt",
            "octet_length(output_details_json) AS size",
        )
        combined_df = sales_df.unionByName(scorings_df, allowMissingColumns=True)
        return combined_df.groupBy(
            "fact", "tier", month_start("inv_dt").alias("month_start")
        ).agg(
            row_count(),
            F.count_distinct("lot").alias("lots"),
            F.sum(F.col("high_bid_amt").cast("decimal(28,2)")).alias("price_total"),
            F.sum("size").alias("answer_bytes"),
        )


def _is_recent(df: DataFrame, fact_name: str, cutoff: Column) -> Column:
    _, time_column = _FACT_KEY_AND_TIME_COLUMNS[fact_name]
    return F.col(time_column) >= cutoff.cast(df.schema[time_column].dataType)


def _find_active_lots_with_old_rows(
    facts: dict[str, DataFrame], lot_updates: DataFrame, cutoff: Column
) -> DataFrame:
    """Return active lots that have rows before the cutoff.

    Only these lots cannot be tiered by event time alone. They are usually a small fraction of all lots.
    """
    flags_df = lot_updates.selectExpr("lot_nbr", "true AS recent", "false AS old")
    for fact_name, df in facts.items():
        is_recent = _is_recent(df, fact_name, cutoff)
        flags_df = flags_df.union(
            df.select(_FACT_KEY_AND_TIME_COLUMNS[fact_name][0], is_recent, ~is_recent)
        )
    lots_df = flags_df.groupBy("lot_nbr").agg(
        (F.bool_or("recent") & F.bool_or("old")).alias("both")
    )
    return lots_df.filter(F.col("both")).select("lot_nbr")


def _with_tier(
    df: DataFrame, fact_name: str, retained_lots_df: DataFrame, cutoff: Column
) -> DataFrame:
    """Add the ``tier`` column.

    Recent rows are always active, so only old rows are joined. Spark broadcasts the retained lots if there are few.
    """
    join_key = _FACT_KEY_AND_TIME_COLUMNS[fact_name][0]
    is_recent = _is_recent(df, fact_name, cutoff)
    active_lots_df = retained_lots_df.select(
        F.col("lot_nbr").alias(join_key), F.lit(ACTIVE).alias("tier")
    )
    old_df = skew_aware_join(
        df.filter(~is_recent), active_lots_df, join_key, how="left"
    ).fillna({"tier": ARCHIVE})
    return df.filter(is_recent).withColumn("tier", F.lit(ACTIVE)).unionByName(old_df)


def fact_archive_job(
    spark: SparkSession,
    data_dir: str,
    run_date: date = DEFAULT_RUN_DATE,
    output_dir: str = TRIAL_RUN,
) -> DataFrame:
    """Archive lots that were inactive for the entire lookback window and return monthly totals per tier."""
    tiers = FactTiers(spark, resolve_output_dir(spark, output_dir))
    tiers.split(
        *read_facts(spark, data_dir),
        read_table(spark, data_dir, "lot_updates"),
        run_date,
    )
    return tiers.outline()
