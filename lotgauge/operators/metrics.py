"""The volume, coverage and error metrics shared by all accuracy reports.

They are defined once, in SQL, for both DataFrames and the catalog's SQL functions. Money is computed in cents and
ratios in basis points, each as a ``SplitNumber``, so every metric is rounded only once, from full precision.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame

from lotgauge.functions.gates import AI, ESTIMATORS, QUOTE
from lotgauge.functions.numbers import SplitNumber, total_in_cents
from lotgauge.operators.scores import AI_VALUES

# Maps each value that is compared with the price to the estimator whose eligibility filter selects its sales.
_ESTIMATOR_BY_VALUE = {"quote": QUOTE, **dict.fromkeys(AI_VALUES, AI)}

# Maps each distinct lot count to its row filter.
_UNIT_CONDITIONS = {
    "units_sold": "true",
    "quote_units": "quote_flag",
    "ai_units": "ai_flag",
}

_MONEY_SUFFIXES = ("_asp", "_avg", "_mae")
_CENTS, _BASIS_POINTS = "100", "1e4"


def _estimator_metric_names(estimator: str) -> list[str]:
    values = [
        value
        for value, value_estimator in _ESTIMATOR_BY_VALUE.items()
        if value_estimator == estimator
    ]
    value_metrics = [
        f"{value}_{metric}"
        for value in values
        for metric in ("avg", "mean_err_pct", "mae", "mape")
    ]
    return [f"{estimator}_asp", *value_metrics]


METRICS = (
    *_UNIT_CONDITIONS,
    "quote_coverage",
    "ai_coverage",
    *_estimator_metric_names(QUOTE),
    *_estimator_metric_names(AI),
)
PUBLISHED_METRICS = tuple(
    name for name in METRICS if name not in ("quote_units", "ai_units")
)


def accuracy_metrics(
    df: DataFrame, keys: Sequence[str], rounded: bool = True
) -> DataFrame:
    """Compute the accuracy metrics per group. Each mean skips nulls independently, and division by zero returns null.

    ``df`` must contain the keys, ``lot_nbr``, ``repeated`` (false only if the lot has no second row in any group),
    ``weight``, ``quote_flag``, ``ai_flag``, ``price`` and ``quote`` in whole cents, and the ``EXACT_VALUES``.
    If ``rounded`` is true, money is rounded to two decimals and ratios to four, half away from zero.

    A distinct count would normally shuffle one row per lot and group. Here only repeated lots are grouped by lot
    number. The rest, the vast majority, are counted by row and pre-aggregated to one row per group before the shuffle.
    """
    return df.sparkSession.sql(metrics_sql("TABLE {rows}", keys, rounded), rows=df)


def metrics_by_calendar(
    df: DataFrame,
    calendar: DataFrame,
    keys: Sequence[str],
    where: str = "true",
    lot_columns: Sequence[str] = (),
) -> DataFrame:
    """Compute ``accuracy_metrics`` for ``df`` joined to a ``calendar`` of possibly overlapping periods.

    The calendar is broadcast. It has one row per period and ``inv_dt``, with the period's keys and ``start_dt``.
    ``where`` filters the join on the period's keys and the ``lot_columns`` of ``df``. After filtering, all rows for a
    given lot and period must have the same values in those columns.

    Each row's terms are computed once and pre-aggregated by day, so only daily totals fan out to the periods. A
    repeated lot is counted only on its first day in a period, i.e. when it has no earlier day on or after ``start_dt``.
    """
    daily_keys = ", ".join(
        [*(key for key in keys if key not in calendar.columns), *lot_columns]
    )
    query, partial_totals = _partial_totals_sql("TABLE {rows}", f"{daily_keys}, inv_dt")
    # Each window partition has one row per day, either for one repeated lot or for all non-repeated lots combined.
    window_spec = f"PARTITION BY {daily_keys}, repeated_lot ORDER BY inv_dt ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING"
    previous_dates_sql = ", ".join(
        f"max(if({name} > 0, inv_dt, NULL)) OVER ({window_spec}) AS {name}_before"
        for name in _UNIT_CONDITIONS
    )
    query = f"SELECT * FROM (SELECT *, {previous_dates_sql} FROM ({query})) JOIN {{calendar}} USING (inv_dt) WHERE {where}"
    dedup_counts = {
        name: f"if({name}_before >= start_dt, 0, least({name}, 1))"
        for name in _UNIT_CONDITIONS
    }
    statement = _final_metrics_sql(
        query, partial_totals, ", ".join(keys), dedup_counts, rounded=True
    )
    return df.sparkSession.sql(statement, rows=df, calendar=calendar.hint("broadcast"))


def metrics_sql(source_query: str, keys: Sequence[str], rounded: bool = True) -> str:
    """Build the SQL for ``accuracy_metrics`` over any query that provides the required columns."""
    group_by = ", ".join(keys)
    return _final_metrics_sql(
        *_partial_totals_sql(source_query, group_by),
        group_by,
        {name: f"least({name}, 1)" for name in _UNIT_CONDITIONS},
        rounded,
    )


def _partial_totals_sql(
    source_query: str, group_by: str
) -> tuple[str, dict[str, SplitNumber]]:
    """Return a query that sums the terms per group and ``repeated_lot``, and column references to those totals."""
    query, terms = _mean_terms_sql(source_query, group_by)
    weights_sql = _sum_weights_sql(terms)
    sums_sql, partial_totals = _project_split_numbers(
        {name: term.total(f"{name}_weight") for name, term in terms.items()}, "sum"
    )
    counts_sql = ", ".join(
        f"count_if({condition}) AS {name}"
        for name, condition in _UNIT_CONDITIONS.items()
    )
    query = f"SELECT {group_by}, repeated_lot, {counts_sql}, {sums_sql}, {weights_sql} FROM ({query}) GROUP BY {group_by}, repeated_lot"
    return query, partial_totals


def _final_metrics_sql(
    query: str,
    partial_totals: Mapping[str, SplitNumber],
    group_by: str,
    dedup_counts: Mapping[str, str],
    rounded: bool,
) -> str:
    """Build the final metrics query from the output of ``_partial_totals_sql``.

    ``dedup_counts`` maps each lot count to the SQL expression that a repeated lot's row contributes to it.
    """
    weights_sql = _sum_weights_sql(partial_totals)
    sums = {
        name: SplitNumber(*(part and f"sum({part})" for part in number))
        for name, number in partial_totals.items()
    }
    sums_sql, totals = _project_split_numbers(sums, "total")
    counts_sql = ", ".join(
        f"sum(if(repeated_lot IS NULL, {name}, {dedup_counts[name]})) AS {name}"
        for name in _UNIT_CONDITIONS
    )
    query = f"SELECT {group_by}, {counts_sql}, {sums_sql}, {weights_sql} FROM ({query}) GROUP BY {group_by}"

    ratios_sql, ratios = _project_split_numbers(_metric_ratios(totals), "quotient")
    metric_exprs = {name: name for name in _UNIT_CONDITIONS}
    for name, ratio in ratios.items():
        scale = _CENTS if name.endswith(_MONEY_SUFFIXES) else _BASIS_POINTS
        metric_exprs[name] = (
            f"{ratio.rounded() if rounded else ratio.value()} / {scale} AS {name}"
        )
    query = (
        f"SELECT {group_by}, {', '.join(_UNIT_CONDITIONS)}, {ratios_sql} FROM ({query})"
    )
    return f"SELECT {group_by}, {', '.join(metric_exprs[name] for name in METRICS)} FROM ({query})"


def _sum_weights_sql(terms: Mapping[str, SplitNumber]) -> str:
    return ", ".join(f"sum({name}_weight) AS {name}_weight" for name in terms)


def _project_split_numbers(
    numbers: Mapping[str, SplitNumber], suffix: str
) -> tuple[str, dict[str, SplitNumber]]:
    """Return a select list that computes ``numbers``, and references to the resulting columns for outer queries."""
    column_refs = {
        name: SplitNumber(f"{name}_{suffix}", number.rest and f"{name}_{suffix}_rest")
        for name, number in numbers.items()
    }
    select_exprs = (
        f"{sql} AS {column}"
        for name in numbers
        for sql, column in zip(numbers[name], column_refs[name])
        if sql
    )
    return ", ".join(select_exprs), column_refs


def _mean_terms_sql(
    source_query: str, group_by: str
) -> tuple[str, dict[str, SplitNumber]]:
    """Build a query that computes the per-row terms and weights of each mean. Excluded terms have a null weight."""
    base_exprs = [
        group_by,
        "quote_flag",
        "ai_flag",
        "if(repeated, lot_nbr, NULL) AS repeated_lot",
    ]
    base_exprs += [
        f"if({estimator}_flag, double(weight), NULL) AS {estimator}_weight"
        for estimator in ESTIMATORS
    ]
    base_exprs += [
        f"rint(double({name}) * {_CENTS}) AS {name}_cents"
        for name in ("price", "quote")
    ]
    base_exprs += [f"{name}_exact.count AS {name}_count" for name in AI_VALUES]
    sums_sql, sums = _project_split_numbers(
        {name: total_in_cents(f"{name}_exact") for name in AI_VALUES}, "cents"
    )
    means_sql, means = _project_split_numbers(
        {name: total.over(f"{name}_count") for name, total in sums.items()}, "mean"
    )
    estimates = {"quote": SplitNumber("quote_cents"), **means}
    abs_errors_sql, abs_errors = _project_split_numbers(
        {
            name: estimate.plus("-price_cents").magnitude()
            for name, estimate in estimates.items()
        },
        "gap",
    )
    rel_error_exprs = {
        name: error.times(_BASIS_POINTS).over("abs(price_cents)")
        for name, error in abs_errors.items()
    }
    rel_errors_sql, rel_errors = _project_split_numbers(rel_error_exprs, "share")

    terms, weight_exprs = {}, []
    for value, estimator in _ESTIMATOR_BY_VALUE.items():
        value_terms = {
            f"{value}_avg": estimates[value],
            f"{value}_mae": abs_errors[value],
            f"{value}_mape": rel_errors[value],
        }
        if value == estimator:
            value_terms[f"{estimator}_asp"] = SplitNumber("price_cents")
        weight_exprs += [
            f"if({term.whole} IS NULL, NULL, {estimator}_weight) {name}_weight"
            for name, term in value_terms.items()
        ]
        terms |= value_terms
    query = f"SELECT {', '.join(base_exprs)}, {sums_sql} FROM ({source_query})"
    for select_list in (
        means_sql,
        abs_errors_sql,
        rel_errors_sql,
        ", ".join(weight_exprs),
    ):
        query = f"SELECT *, {select_list} FROM ({query})"
    return query, terms


def _metric_ratios(totals: Mapping[str, SplitNumber]) -> dict[str, SplitNumber]:
    """Express every metric except the counts as a single division."""
    ratios = {name: total.over(f"{name}_weight") for name, total in totals.items()}
    for estimator in ESTIMATORS:
        ratios[f"{estimator}_coverage"] = (
            SplitNumber(f"{estimator}_units").times(_BASIS_POINTS).over("units_sold")
        )
    for value, estimator in _ESTIMATOR_BY_VALUE.items():
        denominator = totals[f"{estimator}_asp"].times(f"{value}_avg_weight").whole
        numerator = (
            totals[f"{value}_avg"]
            .times(f"{estimator}_asp_weight")
            .plus(f"-{denominator}")
        )
        ratios[f"{value}_mean_err_pct"] = numerator.times(_BASIS_POINTS).over(
            denominator
        )
    return ratios
