"""Load the lot fact into a table partitioned by sale month, quarantining rows that fail validation."""

from __future__ import annotations

from datetime import date

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from lotgauge.functions.errors import row_count
from lotgauge.functions.periods import DEFAULT_RUN_DATE, month_start
from lotgauge.sources.scratch import TRIAL_RUN, resolve_output_dir
from lotgauge.sources.store import StoredTable
from lotgauge.sources.tables import read_table


def fault(run_date: date) -> Column:
    """Return the first validation rule that a lot row fails, or null if it is valid. Null values pass validation."""
    return (
        F.when(F.col("inv_dt") > run_date, "future_sale")
        .when(F.expr("least(acv, repair_cost, high_bid_amt) < 0"), "negative_amount")
        .when(F.expr("auto_grade_orig NOT BETWEEN 0 AND 5"), "grade_out_of_range")
    )


def load_lots(lot_fact: DataFrame, output_dir: str, run_date: date) -> DataFrame:
    """Overwrite ``loaded_lots`` and ``quarantined_lots``, and return the stored rows of both with their ``outcome``."""
    lots_table = StoredTable(lot_fact.sparkSession, output_dir, "loaded_lots")
    quarantine_table = StoredTable(
        lot_fact.sparkSession, output_dir, "quarantined_lots"
    )
    staged_lots = lots_table.stage_by_date(
        lot_fact.filter(fault(run_date).isNull()), month_start("inv_dt")
    )
    quarantine_table.replace(
        lot_fact.withColumn("outcome", fault(run_date)).dropna(subset="outcome")
    )
    lots_table.commit(staged_lots, drop=lots_table.names())
    return (
        lots_table.read()
        .withColumn("outcome", F.lit("loaded"))
        .unionByName(quarantine_table.read())
    )


def lot_fact_load(
    spark: SparkSession,
    data_dir: str,
    run_date: date = DEFAULT_RUN_DATE,
    output_dir: str = TRIAL_RUN,
) -> DataFrame:
    """Load the lot fact by sale month and return reconciliation totals for the loaded and quarantined rows."""
    stored_lots = load_lots(
        read_table(spark, data_dir, "lot_fact"),
        resolve_output_dir(spark, output_dir),
        run_date,
    )
    return stored_lots.groupBy(
        month_start("inv_dt").alias("sale_month"), "outcome"
    ).agg(
        row_count(),
        F.count_distinct("lot_nbr").alias("lots"),
        F.sum(F.col("high_bid_amt").cast("decimal(28,2)")).alias("price_total"),
    )
