"""Read the facts for analysis, using a loaded database's layout and precomputed columns where available.

Reading from a data directory parses every answer and shuffles both facts by lot. Reading from ``catalog:<database>``
uses the stored amounts and prunes month partitions. Per-lot operations then run in two branches: a shuffle-free
bucketed scan for non-skewed lots, and a file-split scan for skewed lots. Both sources produce the same rows.
"""

from __future__ import annotations

from collections.abc import Callable
from functools import partial, reduce
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lotgauge.functions.answers import AMOUNT_FIELDS
from lotgauge.functions.periods import DateRange, month_start
from lotgauge.operators.sales import (
    get_priced_sales,
    unpivot_estimators,
    join_latest_estimate,
)
from lotgauge.operators.scores import get_latest_estimates, parse_scorings
from lotgauge.plans.warehouse.fact_tables import BUSY, MONTH, FactTables
from lotgauge.sources.tables import (
    select_declared_columns,
    get_catalog_table_name,
    is_catalog,
    read_facts,
    read_table,
    table_in_splits,
)


class _FactSplit(NamedTuple):
    """The sales and scores for a subset of lots, and whether they are read with a bucketed scan."""

    lot_fact: DataFrame
    score_fact: DataFrame
    in_buckets: bool = False


def scan_facts(spark: SparkSession, source: str) -> tuple[DataFrame, DataFrame]:
    """Read both facts like ``read_facts``, also including the parsed score amounts if the source stores them."""
    (split,) = _split_facts(spark, source, by_bucket=False)
    return split.lot_fact, split.score_fact


def scan_scorings(
    spark: SparkSession,
    source: str,
    per_lot_transform: Callable[[DataFrame], DataFrame] | None = None,
) -> DataFrame:
    """Return the ``parse_scorings`` rows, optionally applying a transform that treats each ``lot_nbr`` separately."""
    if is_catalog(source) and spark.catalog.tableExists(
        get_catalog_table_name(source, "lot_fact")
    ):
        score_dfs = [
            split.score_fact
            for split in _split_facts(
                spark, source, by_bucket=per_lot_transform is not None
            )
        ]
    else:
        score_dfs = [read_table(spark, source, "score_fact")]
    parsed_dfs = map(parse_scorings, score_dfs)
    return reduce(
        DataFrame.union,
        map(per_lot_transform, parsed_dfs) if per_lot_transform else parsed_dfs,
    )


def scan_scored_sales(
    spark: SparkSession,
    source: str,
    *,
    any_unit: bool = False,
    within: DateRange | None = None,
) -> DataFrame:
    """Read ``source`` and return the same rows as ``get_scored_sales``."""
    return _join_sales_with_estimates(spark, source, any_unit, within, "inner")


def scan_estimator_values(
    spark: SparkSession, source: str, *, within: DateRange | None = None
) -> DataFrame:
    """Read ``source`` and return the same rows as ``get_estimator_values``."""
    return unpivot_estimators(
        _join_sales_with_estimates(spark, source, False, within, "left")
    )


def _join_sales_with_estimates(
    spark: SparkSession, source: str, any_unit: bool, within: DateRange | None, how: str
) -> DataFrame:
    def join_split(split: _FactSplit) -> DataFrame:
        sales_df = get_priced_sales(split.lot_fact, any_unit=any_unit)
        if not split.in_buckets:
            return join_latest_estimate(sales_df, split.score_fact, within, how)
        sales_df = sales_df.filter(within.holds()) if within else sales_df
        return sales_df.join(
            get_latest_estimates(parse_scorings(split.score_fact)), "lot_nbr", how
        )

    return reduce(
        DataFrame.unionByName,
        map(join_split, _split_facts(spark, source, by_bucket=True, months_of=within)),
    )


def _split_facts(
    spark: SparkSession,
    source: str,
    by_bucket: bool,
    months_of: DateRange | None = None,
) -> list[_FactSplit]:
    """Return non-skewed and skewed splits if ``by_bucket`` is set and both facts share a load, otherwise one split."""
    if not is_catalog(source):
        return [_FactSplit(*read_facts(spark, source))]
    facts = FactTables.named(
        spark,
        get_catalog_table_name(source, "lot_fact"),
        get_catalog_table_name(source, "score_fact"),
    )

    def read_split(predicate: str, in_buckets: bool) -> _FactSplit:
        read = spark.table if in_buckets else partial(table_in_splits, spark)
        sales_df = read(facts.lots).filter(predicate)
        scores_df = read(facts.scores).filter(predicate)
        if months_of and facts.by_month:
            sales_df = sales_df.filter(
                F.col(MONTH).between(month_start(months_of.start), months_of.end)
            )
        amount_cols = AMOUNT_FIELDS if facts.with_amounts else ()
        return _FactSplit(
            select_declared_columns(sales_df, "lot_fact"),
            select_declared_columns(scores_df, "score_fact", also=amount_cols),
            in_buckets,
        )

    if by_bucket and facts.busy_apart:
        return [
            read_split(f"NOT {BUSY}", in_buckets=True),
            read_split(BUSY, in_buckets=False),
        ]
    return [read_split("true", in_buckets=False)]
