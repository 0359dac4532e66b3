"""Rules for a sale's segment, its effective quote, and its eligibility for evaluating an estimator.

The expressions reference ``lot_fact`` columns. Those used by the catalog's SQL functions also have SQL string versions.
"""

from __future__ import annotations

from collections.abc import Iterable, Mapping
from typing import NamedTuple

from pyspark.sql import Column
from pyspark.sql import functions as F

FLEET, INSURANCE = SEGMENTS = ("Fleet", "Insurance")
QUOTE, AI = ESTIMATORS = ("quote", "ai")

# ZQFS is a lender whose sales are reported under Insurance, regardless of business unit.
_INSURANCE_SALE = "bu_hrchy_levl2 = 'Insurance' OR seller_parent_company = 'ZQFS'"
_FLEET_SALE = "bu_hrchy_levl2 = 'Fleet' AND seller_parent_company <> 'ZQFS'"
_SEGMENT_CONDITIONS = {FLEET: _FLEET_SALE, INSURANCE: _INSURANCE_SALE}


class CleansingRule(NamedTuple):
    """A cleansing rule. ``nbr`` is its position in the cleansing funnel. A null condition counts as a failure."""

    nbr: int
    condition: str


STANDARD_VEHICLE = CleansingRule(1, "lot_type_cd = 'V'")
NO_CATASTROPHE = CleansingRule(2, "cat_id = -1")
VALUE_BELOW_CAP = CleansingRule(3, "acv < 100000")
VALUE_ABOVE_MIN = CleansingRule(4, "acv >= 1000.01")
REPAIR_COST_ABOVE_MIN = CleansingRule(5, "repair_cost >= 1000.01")
REPAIR_DIFFERS_FROM_VALUE = CleansingRule(6, "acv <> repair_cost")
PRICE_ABOVE_FLOOR = CleansingRule(7, "2 * high_bid_amt > acv - repair_cost")
REPAIR_BELOW_TWICE_VALUE = CleansingRule(8, "repair_cost < 2 * acv")
HAS_NEW_QUOTE = CleansingRule(9, "quote_amt_new IS NOT NULL")
COLLISION = CleansingRule(10, "loss_type_cd = 'C'")

BASIC_RULES = (STANDARD_VEHICLE, NO_CATASTROPHE, VALUE_BELOW_CAP)
LOOSE_QUOTE_RULES = (*BASIC_RULES, HAS_NEW_QUOTE)
APPRAISAL_RULES = (
    VALUE_ABOVE_MIN,
    REPAIR_COST_ABOVE_MIN,
    REPAIR_DIFFERS_FROM_VALUE,
    REPAIR_BELOW_TWICE_VALUE,
)
STRICT_QUOTE_RULES = (*LOOSE_QUOTE_RULES, *APPRAISAL_RULES, PRICE_ABOVE_FLOOR)

# Row-level rules that a sale must pass. AI eligibility also requires an estimate for the lot, which needs a join.
ELIGIBILITY_RULES = {
    (FLEET, QUOTE): LOOSE_QUOTE_RULES,
    (FLEET, AI): BASIC_RULES,
    (INSURANCE, QUOTE): STRICT_QUOTE_RULES,
    (INSURANCE, AI): (*BASIC_RULES, COLLISION),
}

SEGMENT_SQL = f"CASE WHEN {_INSURANCE_SALE} THEN '{INSURANCE}' WHEN {_FLEET_SALE} THEN '{FLEET}' END"
EFFECTIVE_QUOTE_SQL = "CASE WHEN quote_amt_new > 0 THEN quote_amt_new WHEN quote_amt > 0 THEN quote_amt END"


def in_segment_sql(segments: Iterable[str] = SEGMENTS) -> str:
    return f"({' OR '.join(f'({_SEGMENT_CONDITIONS[name]})' for name in segments)})"


def passes_rules_sql(rules: Iterable[CleansingRule]) -> str:
    conditions = " AND ".join(rule.condition for rule in rules)
    return f"coalesce({conditions or 'true'}, false)"


def is_eligible_sql(estimator: str, segments: Iterable[str] = SEGMENTS) -> str:
    """Return SQL for ``is_eligible``; false for sales outside the given segments."""
    branches = (
        f"WHEN {in_segment_sql([name])} THEN {passes_rules_sql(ELIGIBILITY_RULES[name, estimator])}"
        for name in segments
    )
    return f"CASE {' '.join(branches)} ELSE false END"


def in_segment(segments: Iterable[str] = SEGMENTS) -> Column:
    """Return whether the sale is in one of the segments, in a form that supports Parquet predicate pushdown."""
    return F.expr(in_segment_sql(segments))


def segment() -> Column:
    """Return the sale's segment; null for other business units and for Fleet sales with a null seller."""
    return F.expr(SEGMENT_SQL)


def select_by_segment(exprs_by_segment: Mapping[str, Column]) -> Column:
    """Select the expression that matches the row's ``segment`` column."""
    return F.coalesce(
        *(
            F.when(F.col("segment") == name, expr)
            for name, expr in exprs_by_segment.items()
        )
    )


def effective_quote() -> Column:
    """Return the new quote if positive, else the old quote if positive, else null."""
    return F.expr(EFFECTIVE_QUOTE_SQL)


def passes(rules: Iterable[CleansingRule]) -> Column:
    """Return whether the sale passes all the rules; never null."""
    return F.expr(passes_rules_sql(rules))


def is_eligible(estimator: str) -> Column:
    """Return whether the sale passes its segment's row-level rules for the estimator; false if it has no segment."""
    return F.expr(is_eligible_sql(estimator))
