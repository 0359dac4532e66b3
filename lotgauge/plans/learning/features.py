"""Feature engineering for the per-lot models. The sale price is never used as a feature."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lotgauge.functions.buckets import make_bucket
from lotgauge.operators.joins import skew_aware_join
from lotgauge.operators.sales import get_priced_sales
from lotgauge.operators.scores import lot_scores, parse_scorings

CATEGORICAL_FEATURES = (
    "seller_parent_company",
    "lot_type_cd",
    "loss_type_cd",
    "sales_title_grp_long_desc",
    "make_group",
    "lids_version",
)

# Name -> (SQL expression, lower bound, upper bound). Clipping limits the influence of placeholder values and outliers.
_BASE_FEATURES = {
    "size": ("ln(estimate) - ln(5000)", -4, 4),
    "quote_gap": ("ln(quote) - ln(estimate)", -3, 3),
    "old_quote_gap": ("ln(quote_amt) - ln(estimate)", -1, 1),
    "mean_gap": ("ln(ai) - ln(estimate)", -1, 1),
    "value_gap": ("ln(acv) - ln(estimate)", -1, 3),
    "repair_share": ("try_divide(double(repair_cost), acv)", 0, 2),
    "band_width": ("abs(ln(high) - ln(low))", 0, 2),
    "grade": ("double(auto_grade_orig) - 3", -3, 2),
}

_DERIVED_FEATURES = {
    # Model large gaps separately from small ones: a large gap means that either the quote or the estimate is wrong.
    "quote_distance": "least(abs(quote_gap), 1)",
    "quote_far_above": "greatest(quote_gap - 1, 0)",
    "quote_far_below": "least(quote_gap + 1, 0)",
    # Auction prices are seasonal, which vehicle images do not capture.
    "season_sine": "sin(2 * pi() * dayofyear(inv_dt) / 365.25)",
    "season_cosine": "cos(2 * pi() * dayofyear(inv_dt) / 365.25)",
}

NUMERIC_FEATURES = (
    *_BASE_FEATURES,
    *(f"no_{name}" for name in _BASE_FEATURES),
    *_DERIVED_FEATURES,
)
SALE_COLUMNS = ("lot_nbr", "inv_dt", "price", "estimate")


def with_features(sales: DataFrame, score_fact: DataFrame) -> DataFrame:
    """Compute features for the labelled lots that have a positive latest estimate.

    Returns ``SALE_COLUMNS``, ``CATEGORICAL_FEATURES`` and ``NUMERIC_FEATURES``. The lots need not have a price yet.
    Null base features are imputed with 0 and flagged in a missing-value indicator column.
    """
    scorings = parse_scorings(score_fact).dropna(subset="estimate")
    lot_estimates = (
        lot_scores(scorings).select("lot_nbr", "ai", "latest.*").filter("estimate > 0")
    )
    raw_features = skew_aware_join(sales, lot_estimates, "lot_nbr").withColumns(
        {
            "make_group": make_bucket(),
            **{name: F.expr(expr) for name, (expr, _, _) in _BASE_FEATURES.items()},
        }
    )
    clipped_exprs = (
        f"least(greatest(nvl({name}, 0), {low}), {high}) AS {name}"
        for name, (_, low, high) in _BASE_FEATURES.items()
    )
    features = raw_features.selectExpr(
        *SALE_COLUMNS,
        *CATEGORICAL_FEATURES,
        *clipped_exprs,
        *(f"{name} IS NULL AS no_{name}" for name in _BASE_FEATURES),
    )
    # Single precision is sufficient and halves the size of the training data.
    numeric_exprs = (
        f"float({_DERIVED_FEATURES.get(name, name)}) AS {name}"
        for name in NUMERIC_FEATURES
    )
    return features.selectExpr(*SALE_COLUMNS, *CATEGORICAL_FEATURES, *numeric_exprs)


def build_examples(lot_fact: DataFrame, score_fact: DataFrame) -> DataFrame:
    """Compute features for sales with a positive price, across all business units."""
    return with_features(get_priced_sales(lot_fact, any_unit=True), score_fact)
