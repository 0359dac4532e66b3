"""Error analysis: find the data slices where the AI estimate underperforms.

A *slice* is a set of up to three conditions on attributes known before the sale, such as "loss_type = F AND
title = Parts only". All slices are evaluated in one aggregation. A slice is reported if it is large enough to be a
report bucket and significantly worse than every parent slice (the same slice with one condition removed), so no
condition is redundant. Findings are then validated on a test set of later sales that is not used for selection.
"""

from __future__ import annotations

from datetime import date
from itertools import combinations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from lotgauge.functions import buckets
from lotgauge.functions.errors import relative_error
from lotgauge.functions.periods import DEFAULT_CUTOFF
from lotgauge.plans.warehouse.scans import scan_scored_sales
from lotgauge.sources.scratch import materialize

MAX_CONDITIONS = 3
MIN_SALES = 30
MIN_SHARE = 0.002

# A slice's error must exceed that of every parent slice by both this factor and this many standard errors.
MIN_LIFT = 1.15
MIN_Z = 3.0

# A slice is confirmed if its test error exceeds the overall test error by this many standard errors (one-sided, 95%).
MIN_HOLDOUT_Z = 1.645


def _slice_attributes() -> dict[str, Column]:
    return {
        "segment": F.col("segment"),
        "lot_type": F.col("lot_type_cd"),
        "loss_type": F.col("loss_type_cd"),
        "title": F.col("sales_title_grp_long_desc"),
        "make_group": buckets.make_bucket(),
        "value_band": buckets.acv_bucket(),
        "grade_band": buckets.grade_bucket(),
    }


def compute_slice_metrics(sales: DataFrame, cutoff: date) -> DataFrame:
    """Return each slice's ``conditions`` with its row count, mean error and standard error on the train and test splits.

    The metric is absolute relative error, capped at 100% so that a single outlier cannot flag a slice.
    """
    attributes = _slice_attributes()
    capped_error = F.least(F.abs(relative_error("estimate")), F.lit(1.0))
    split_errors = {
        "train": F.when(F.col("inv_dt") < cutoff, capped_error),
        "test": F.when(F.col("inv_dt") >= cutoff, capped_error),
    }
    partial_aggs = sales.groupBy(
        *(column.alias(name) for name, column in attributes.items())
    ).agg(
        *(
            F.count(error).alias(f"{split}_rows")
            for split, error in split_errors.items()
        ),
        *(F.sum(error).alias(f"{split}_sum") for split, error in split_errors.items()),
        *(
            F.sum(error * error).alias(f"{split}_squares")
            for split, error in split_errors.items()
        ),
    )

    bits = {name: 1 << position for position, name in enumerate(attributes)}
    subset_masks = [
        sum(subset)
        for size in range(MAX_CONDITIONS + 1)
        for subset in combinations(bits.values(), size)
    ]
    slices = (
        partial_aggs.selectExpr(
            "*", f"explode(array({', '.join(map(str, subset_masks))})) AS subset"
        )
        .groupBy(
            "subset",
            *(
                F.expr(f"if((subset & {bit}) > 0, {name}, NULL) AS {name}")
                for name, bit in bits.items()
            ),
        )
        .agg(
            *(F.expr(f"sum({split}_rows) AS {split}_rows") for split in split_errors),
            *(
                F.expr(
                    f"try_divide(sum({split}_sum), sum({split}_rows)) AS {split}_error"
                )
                for split in split_errors
            ),
            *(
                F.expr(
                    f"try_divide(sum({split}_squares), sum({split}_rows)) AS {split}_square"
                )
                for split in split_errors
            ),
        )
    )
    conditions = (
        f"""if((subset & {bit}) > 0, coalesce('{name} = "' || {name} || '"', '{name} is missing'), NULL)"""
        for name, bit in bits.items()
    )
    return slices.selectExpr(
        f"array_compact(array({', '.join(conditions)})) AS conditions",
        *(
            f"{split}_{metric}"
            for split in split_errors
            for metric in ("rows", "error")
        ),
        *(
            f"sqrt(try_divide(greatest({split}_square - {split}_error * {split}_error, 0), {split}_rows - 1)) AS {split}_se"
            for split in split_errors
        ),
    )


def find_weak_slices(sales: DataFrame, cutoff: date) -> DataFrame:
    """Return the slices of ``get_scored_sales`` that warrant their own report bucket, by descending excess error."""
    slices = materialize(compute_slice_metrics(sales, cutoff))
    overall = (
        slices.filter("size(conditions) = 0")
        .agg(
            *(
                F.max(name).alias(name)
                for name in ("train_rows", "train_error", "test_error")
            )
        )
        .first()
    )
    # Slices over the same attributes are disjoint, so at most 1 / MIN_SHARE per attribute set pass this filter.
    large_slices = slices.filter(
        F.col("train_rows") >= max(MIN_SALES, MIN_SHARE * (overall.train_rows or 0))
    )
    parent_slices = large_slices.selectExpr(
        "conditions AS wider", "train_error AS wider_error"
    )
    with_parent_error = (
        large_slices.selectExpr(
            "*",
            "explode(transform(conditions, dropped -> array_remove(conditions, dropped))) AS wider",
        )
        .join(F.broadcast(parent_slices), "wider")
        .groupBy(*large_slices.columns)
        .agg(F.max("wider_error").alias("wider_error"))
    )
    weak_slices = with_parent_error.filter(
        f"train_error > greatest({MIN_LIFT} * wider_error, wider_error + {MIN_Z} * train_se)"
    )

    train_baseline = F.lit(overall.train_error).cast("double")
    test_baseline = F.lit(overall.test_error).cast("double")
    return weak_slices.select(
        F.array_join("conditions", " AND ").alias("slice"),
        F.size("conditions").alias("conditions"),
        "train_rows",
        "train_error",
        (F.col("train_error") / train_baseline).alias("train_lift"),
        (
            F.col("train_rows")
            * (F.col("train_error") / train_baseline - 1)
            / F.lit(overall.train_rows)
        ).alias("excess_share"),
        "test_rows",
        "test_error",
        F.try_divide("test_error", test_baseline).alias("test_lift"),
        (F.col("test_error") > test_baseline + MIN_HOLDOUT_Z * F.col("test_se"))
        .eqNullSafe(True)
        .alias("confirmed"),
    ).orderBy(F.desc("excess_share"), "slice")


def learned_error_slices(
    spark: SparkSession, data_dir: str, cutoff: date = DEFAULT_CUTOFF
) -> DataFrame:
    """Find interpretable combinations of lot attributes where the AI estimate's error is well above average."""
    return find_weak_slices(scan_scored_sales(spark, data_dir, any_unit=True), cutoff)
