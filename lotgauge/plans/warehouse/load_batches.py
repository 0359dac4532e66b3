"""Partition stored scores into a few load date ranges, so that new scores affect only the latest partition."""

from __future__ import annotations

from collections.abc import Iterable
from datetime import date
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lotgauge.operators.scores import parse_scorings
from lotgauge.sources.tables import SCHEMAS

BATCH_COLUMN = "load_batch"
EARLIEST, UNDATED = "earliest", "undated"


class LoadBatches(NamedTuple):
    """Each date in ``first_days`` names a batch that runs until the next. Two more hold earlier and undated scores."""

    first_days: tuple[date, ...] = ()

    @classmethod
    def named(cls, batch_names: Iterable[str]) -> LoadBatches:
        return cls(
            tuple(
                sorted(map(date.fromisoformat, set(batch_names) - {EARLIEST, UNDATED}))
            )
        )

    def reaching(self, score_fact: DataFrame) -> LoadBatches:
        """Add a batch from the latest load date, if newer. That day may be incomplete; its batch is cheap to redo."""
        max_load_date = score_fact.agg(F.max("load_ts").cast("date")).first()[0]
        is_new = max_load_date and all(
            max_load_date > start_date for start_date in self.first_days
        )
        return LoadBatches((*self.first_days, max_load_date)) if is_new else self

    def of_row(self) -> Column:
        """Return an expression for the batch name of each score row."""
        batch_name = F.when(F.isnull("load_ts"), UNDATED)
        for start_date in reversed(self.first_days):
            batch_name = batch_name.when(
                F.col("load_ts") >= start_date, str(start_date)
            )
        return batch_name.otherwise(EARLIEST)

    def holds(self, batch_name: str) -> Column:
        """Return a filter for a batch's rows, expressed as ``load_ts`` bounds to allow predicate pushdown."""
        if batch_name == UNDATED:
            return F.isnull("load_ts")
        index = [EARLIEST, *map(str, self.first_days)].index(batch_name)
        lower_bound = (
            F.col("load_ts") >= self.first_days[index - 1]
            if index
            else F.isnotnull("load_ts")
        )
        return (
            lower_bound & (F.col("load_ts") < self.first_days[index])
            if index < len(self.first_days)
            else lower_bound
        )

    def stored_form(self, score_fact: DataFrame) -> DataFrame:
        """Return the scores with their three parsed amounts and ``BATCH_COLUMN``."""
        parsed_df = parse_scorings(score_fact.select(*SCHEMAS["score_fact"]))
        return parsed_df.withColumnRenamed("lot_nbr", "lot").withColumn(
            BATCH_COLUMN, self.of_row()
        )
