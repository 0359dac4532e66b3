"""Spark SQL report queries over the two catalog fact tables, used by jobs and as SQL function bodies.

The eligibility, bucket, amount and metric expressions are shared with the DataFrame reports. Only the query plan
differs: it relies on the tables' physical layout, whereas the DataFrame reports must shuffle the facts by lot.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from datetime import date

from pyspark.sql import DataFrame, SparkSession

from lotgauge.functions import answers, gates
from lotgauge.functions.buckets import Breakdown
from lotgauge.functions.gates import AI, ESTIMATORS, QUOTE
from lotgauge.functions.periods import PERIOD_NAMES, period_bounds_sql
from lotgauge.operators.metrics import METRICS, metrics_sql
from lotgauge.operators.scores import (
    EXACT_VALUES,
    RECENCY_ORDER,
    amount_totals_sql,
    exact_latest_sql,
    exact_means_sql,
    latest_scoring_sql,
)
from lotgauge.plans.reports.definitions import (
    DETAILS,
    DETAILS_START_DATE,
    REPORT_KEYS,
    SUMMARY,
    Report,
    summary_counts_sql,
)
from lotgauge.plans.warehouse.fact_tables import BUSY, MONTH, FactTables
from lotgauge.sources.tables import LOT_COLUMNS, get_catalog_table_name

_NON_SKEWED_FILTER = f"NOT {BUSY}"
_DIMENSION_COLUMNS = [
    column
    for column in LOT_COLUMNS
    if any(column in report.dimension.sql for report in DETAILS)
]


def query_catalog_reports(
    spark: SparkSession, source: str, reports: Sequence[Report], run_date: date
) -> DataFrame:
    """Run ``reports_sql`` against the fact tables in ``source``, given as ``catalog:<database>``."""
    facts = FactTables.named(
        spark,
        get_catalog_table_name(source, "lot_fact"),
        get_catalog_table_name(source, "score_fact"),
    )
    return spark.sql(reports_sql(facts, reports, f"DATE '{run_date}'"))


def reports_sql(facts: FactTables, reports: Sequence[Report], run_date: str) -> str:
    """Build an unordered query returning ``REPORT_KEYS`` and the metric columns for any of the thirteen reports.

    ``run_date`` is a SQL expression: either a literal or a SQL function parameter.
    """
    bounds = period_bounds_sql(run_date)
    lines_query = ReportLinesQuery(facts, reports, *bounds[PERIOD_NAMES[-1]])
    period_structs = (
        f"struct('{name}' AS period, {start} AS start_dt, {end} AS end_dt)"
        for name, (start, end) in bounds.items()
    )
    period_rows_sql = f"""SELECT * FROM ({lines_query.sql()}) LATERAL VIEW inline(array({", ".join(period_structs)})) periods
        WHERE inv_dt BETWEEN start_dt AND end_dt"""
    columns = {name: name for name in (*REPORT_KEYS, *METRICS)}
    columns |= {
        name: lines_query.either(summary_expr, name)
        for name, summary_expr in summary_counts_sql().items()
    }
    return f"SELECT {_select_list_sql(columns)} FROM ({metrics_sql(period_rows_sql, REPORT_KEYS)})"


def joined_sales_sql(
    facts: FactTables, reports: Sequence[Report], run_date: str
) -> dict[bool, str]:
    """Return the ``reports_sql`` subqueries that scan the fact tables, keyed by whether the scan is bucketed.

    All detail reports for a segment share the same subqueries.
    """
    return ReportLinesQuery(
        facts, reports, *period_bounds_sql(run_date)[PERIOD_NAMES[-1]]
    ).joined_sales()


class ReportLinesQuery:
    """Builds one query for the sales in a set of reports between two dates, both given as SQL expressions.

    Scorings are scanned once regardless of the number of reports. Sales are scanned twice: once for the reported rows,
    and once, reading only the eligibility columns, for lot-level aggregates. ``days`` further filters the sales using
    a view of distinct ``inv_dt`` values and their months, which has at most one row per date and is broadcast. Spark
    keeps the bucketed scan below that join, so ``split_lots`` then names a sales view that is read in file splits.
    """

    def __init__(
        self,
        facts: FactTables,
        reports: Sequence[Report],
        first_day: str,
        last_day: str,
        days: str | None = None,
        split_lots: str | None = None,
    ):
        self._facts = facts
        self._split_lots = split_lots or facts.lots
        self._reports = reports
        self._first_day = first_day
        self._last_day = last_day
        self._days = days
        self._segments = [
            name
            for name in gates.SEGMENTS
            if any(name in report.segments for report in reports)
        ]
        self._has_summary = SUMMARY in reports
        self._has_details = any(report != SUMMARY for report in reports)

    def sql(self) -> str:
        """Build a query with one row per sale and report, including its ``bucket`` and the ``metrics_sql`` inputs."""
        breakdown = Breakdown.of(
            {
                name: [
                    report.dimension
                    for report in self._reports
                    if name in report.segments
                ]
                for name in self._segments
            }
        )
        return f"""SELECT segment, dimension, {breakdown.bucket} AS bucket, inv_dt, lot_nbr, repeated, price, quote,
                {_select_list_sql(self._readings())}
            FROM (SELECT *, {_select_list_sql(breakdown.buckets)} FROM ({self._sales_with_their_lots()}))
            LATERAL VIEW {breakdown.tables} reports
            WHERE {self.either("true", f"inv_dt >= DATE '{DETAILS_START_DATE}'")}"""

    def either(self, summary_expr: str, detail_expr: str) -> str:
        """Return SQL that selects the summary or detail expression based on the row's report."""
        if self._has_summary and self._has_details:
            return f"if(dimension = '{SUMMARY.dimension.name}', {summary_expr}, {detail_expr})"
        return summary_expr if self._has_summary else detail_expr

    def joined_sales(self) -> dict[bool, str]:
        """Build queries joining reported sales to lot counts and scores, keyed by whether the join is bucketed."""
        predicates = (
            {True: _NON_SKEWED_FILTER, False: BUSY}
            if self._facts.busy_apart
            else {False: "true"}
        )
        return {
            bucketed: self._joined(predicate, bucketed)
            for bucketed, predicate in predicates.items()
        }

    def _readings(self) -> dict[str, str]:
        """Return the eligibility flag, weight and score expressions.

        The summary uses row-level eligibility and mean scores. Detail reports use lot-level flags and weights, and
        the latest score.
        """
        quote_rows, ai_eligible_rows = (
            _segment_case_sql(
                {segment: f"{segment}_{name}_rows" for segment in self._segments}
            )
            for name in ESTIMATORS
        )
        ai_rows = f"if(scored, {ai_eligible_rows}, 0)"
        return {
            "quote_flag": self.either(f"{QUOTE}_gate", f"{quote_rows} > 0"),
            "ai_flag": self.either(f"{AI}_gate AND scored IS TRUE", f"{ai_rows} > 0"),
            "weight": self.either(
                "1D", f"greatest({quote_rows}, 1D) * greatest({ai_rows}, 1D)"
            ),
            **{
                name: self.either(f"mean_{name}", f"latest_{name}")
                for name in EXACT_VALUES
            },
        }

    def _sales_with_their_lots(self) -> str:
        return " UNION ALL ".join(self.joined_sales().values())

    def _joined(self, predicate: str, bucketed: bool) -> str:
        """Build a query joining the reported sales that match ``predicate`` to their lot counts and scores.

        The non-bucketed path groups and joins on two keys derived from the lot number, which match the same rows.
        This lets Spark read the files in splits and also split a skewed lot's join partition.
        """
        key_prefix, join_condition = (
            ("", "lot_nbr = lot_key")
            if bucketed
            else ("~", "lot_nbr ^ 1 = ~lot_key ^ 1")
        )
        return f"""SELECT * FROM ({self._lot_counts(predicate, f"{key_prefix}lot_nbr")})
            LEFT JOIN ({self._lot_scores(predicate, f"{key_prefix}lot")}) USING (lot_key)
            JOIN ({self._shown_sales(predicate)}) ON {join_condition}"""

    def _shown_sales(self, predicate: str) -> str:
        columns = {
            "price": "high_bid_amt",
            "quote": gates.EFFECTIVE_QUOTE_SQL,
            **{
                f"{estimator}_gate": gates.is_eligible_sql(estimator)
                for estimator in ESTIMATORS
                if self._has_summary
            },
        }
        return f"""SELECT lot_nbr, inv_dt, {", ".join(_DIMENSION_COLUMNS)}, {gates.SEGMENT_SQL} AS segment,
                {_select_list_sql(columns)}
            {self._sales(predicate, self._first_day, self._last_day, self._days)}"""

    def _lot_counts(self, predicate: str, key_expr: str) -> str:
        """Build a query for each reported lot's ``repeated`` flag and, for detail reports, its eligible row counts."""
        conditions = {"shown": f"inv_dt BETWEEN {self._first_day} AND {self._last_day}"}
        sales_sql = self._sales(predicate, self._first_day, self._last_day, self._days)
        if self._has_details:
            details_start = f"DATE '{DETAILS_START_DATE}'"
            sales_sql = self._sales(
                predicate,
                (
                    f"least({self._first_day}, {details_start})"
                    if self._has_summary
                    else details_start
                ),
            )
            for segment in self._segments:
                for estimator in ESTIMATORS:
                    conditions[f"{segment}_{estimator}"] = (
                        f"inv_dt >= {details_start} AND {gates.is_eligible_sql(estimator, [segment])}"
                    )
        counts = {
            "repeated": "count_if(shown) > 1",
            **{f"{name}_rows": f"count_if({name})" for name in conditions},
        }
        return f"""SELECT lot_key, {_select_list_sql(counts)} FROM (SELECT {key_expr} AS lot_key, {_select_list_sql(conditions)} {sales_sql})
            GROUP BY lot_key HAVING shown_rows > 0"""

    def _lot_scores(self, predicate: str, key_expr: str) -> str:
        aggregates = {"estimates": "count(estimate)"}
        columns = {"scored": "estimates > 0"}
        if self._has_summary:
            aggregates |= amount_totals_sql()
            columns |= {
                f"mean_{name}": expr for name, expr in exact_means_sql().items()
            }
        if self._has_details:
            aggregates["latest"] = latest_scoring_sql(*RECENCY_ORDER)
            columns |= {
                f"latest_{name}": expr for name, expr in exact_latest_sql().items()
            }
        source_columns = (
            ", ".join(answers.AMOUNT_FIELDS)
            if self._facts.with_amounts
            else "output_details_json"
        )
        scorings_sql = f"SELECT {key_expr} AS lot_key, crt_dt, lids_version, {source_columns} FROM {self._facts.scores} WHERE {predicate}"
        for step in (
            []
            if self._facts.with_amounts
            else answers.response_parsing_steps(source_columns)
        ):
            scorings_sql = f"SELECT *, {_select_list_sql(step)} FROM ({scorings_sql})"
        return f"""SELECT lot_key, {_select_list_sql(columns)}
            FROM (SELECT lot_key, {_select_list_sql(aggregates)} FROM ({scorings_sql}) GROUP BY lot_key)"""

    def _sales(
        self,
        predicate: str,
        first_day: str,
        last_day: str | None = None,
        days: str | None = None,
    ) -> str:
        """Build the FROM and WHERE clauses for the segments' sales in a date range, with month partition pruning."""
        conditions = [
            predicate,
            gates.in_segment_sql(self._segments),
            f"inv_dt >= {first_day}",
        ]
        conditions += [f"inv_dt <= {last_day}"] if last_day else []
        if self._facts.by_month:
            conditions += [f"{MONTH} >= trunc({first_day}, 'month')"]
            conditions += [f"{MONTH} <= {last_day}"] if last_day else []
        join_keys = f"{MONTH}, inv_dt" if self._facts.by_month else "inv_dt"
        days_join = (
            f"LEFT SEMI JOIN (SELECT /*+ BROADCAST({days}) */ * FROM {days}) USING ({join_keys})"
            if days
            else ""
        )
        lots_table = (
            self._facts.lots if predicate == _NON_SKEWED_FILTER else self._split_lots
        )
        return f"FROM {lots_table} {days_join} WHERE {' AND '.join(conditions)}"


def _segment_case_sql(exprs_by_segment: Mapping[str, str]) -> str:
    branches = (
        f"WHEN '{segment}' THEN {expr}" for segment, expr in exprs_by_segment.items()
    )
    return f"CASE segment {' '.join(branches)} END"


def _select_list_sql(columns: Mapping[str, str]) -> str:
    return ", ".join(f"{expr} AS {name}" for name, expr in columns.items())
