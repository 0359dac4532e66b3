"""Audits of how the cleansing rules trade coverage for accuracy."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lotgauge.functions import gates
from lotgauge.functions.errors import mae, mean_err_pct
from lotgauge.functions.periods import DEFAULT_RUN_DATE, lookback_window
from lotgauge.operators.reshape import explode_mappings
from lotgauge.operators.sales import (
    get_priced_sales,
    get_segment_sales,
    with_scored_flag,
)
from lotgauge.plans.warehouse.scans import scan_facts
from lotgauge.sources.tables import read_table

HAS_ESTIMATE = gates.CleansingRule(11, "scored")

SCENARIOS = {
    "none": (),
    "loose": gates.LOOSE_QUOTE_RULES,
    "strict_no_floor": (*gates.LOOSE_QUOTE_RULES, *gates.APPRAISAL_RULES),
    "strict": gates.STRICT_QUOTE_RULES,
}


def compute_cleansing_funnel(
    lot_fact: DataFrame, score_fact: DataFrame, run_date: date
) -> DataFrame:
    """Count the sales that remain after each rule, fail it first, or fail only that rule, per segment and estimator.

    Sales are aggregated once by a bitmask of the rules they fail. All funnel steps are then derived from those
    few thousand counts.
    """
    funnels = {
        (segment, estimator): (*rules, HAS_ESTIMATE) if estimator == gates.AI else rules
        for (segment, estimator), rules in gates.ELIGIBILITY_RULES.items()
    }
    all_rules = sorted({rule for rules in funnels.values() for rule in rules})
    failed_mask = F.expr(
        " + ".join(f"if({rule.condition}, 0, {1 << rule.nbr})" for rule in all_rules)
    )
    sales = with_scored_flag(
        get_segment_sales(lot_fact).filter(lookback_window(run_date).holds()),
        score_fact,
    )
    mask_counts = sales.groupBy("segment", failed_mask.alias("failed")).agg(
        F.count("*").alias("sales")
    )

    funnel_steps = explode_mappings(
        {
            "owner": segment,
            "estimator": estimator,
            "rule_nbr": rule.nbr,
            "applied": sum(1 << r.nbr for r in rules),
        }
        for (segment, estimator), rules in funnels.items()
        for rule in rules
    )
    step_masks = (
        mask_counts.select("*", funnel_steps)
        .filter("owner = segment")
        .selectExpr(
            "*",
            "shiftleft(1, rule_nbr) AS this_rule",
            "shiftleft(2, rule_nbr) - 1 AS so_far",
        )
    )
    return step_masks.groupBy("segment", "estimator", "rule_nbr").agg(
        F.expr("sum(if((failed & applied & so_far) = 0, sales, 0)) AS remaining"),
        F.expr("sum(if((failed & applied & so_far) = this_rule, sales, 0)) AS dropped"),
        F.expr("sum(if((failed & applied) = this_rule, sales, 0)) AS sole_cause"),
    )


def evaluate_scenarios(lot_fact: DataFrame, run_date: date) -> DataFrame:
    """Compute the retained quoted sales and their quote error per segment and scenario over the lookback window."""
    sales = get_priced_sales(lot_fact).filter(
        lookback_window(run_date).holds() & F.isnotnull("quote")
    )
    outcomes = explode_mappings(
        {"scenario": name, "kept": gates.passes(rules)}
        for name, rules in SCENARIOS.items()
    )
    masked_sales = sales.select("segment", "price", "quote", outcomes).withColumns(
        {name: F.when(F.col("kept"), F.col(name)) for name in ("price", "quote")}
    )
    return masked_sales.groupBy("segment", "scenario").agg(
        F.count_if("kept").alias("row_count"),
        (F.count_if("kept") / F.count("*")).alias("kept_share"),
        mean_err_pct("quote"),
        mae("quote"),
    )


def cleansing_funnel(
    spark: SparkSession, data_dir: str, run_date: date = DEFAULT_RUN_DATE
) -> DataFrame:
    """Report how many sales each cleansing rule removes, per segment and estimator, to explain coverage."""
    return compute_cleansing_funnel(*scan_facts(spark, data_dir), run_date)


def gate_what_if(
    spark: SparkSession, data_dir: str, run_date: date = DEFAULT_RUN_DATE
) -> DataFrame:
    """Report quote coverage and error under no, loose and strict cleansing, regardless of a segment's actual rules."""
    return evaluate_scenarios(read_table(spark, data_dir, "lot_fact"), run_date)
