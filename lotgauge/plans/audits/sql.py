"""The audits in plain DuckDB SQL."""

from lotgauge.plans.reports.sql import (
    REPORT_CTES,
    metrics,
    run_date_sql,
    periods_sql,
    summaries_sql,
)
from lotgauge.plans.sql import (
    FACT_CTES,
    IN_HORIZON,
    MERGE_CTES,
    SALES_CTE,
    SCORING_CTES,
    ascii_lower_sql,
    enriched_sales_sql,
    make_group,
)

CLEANSING_FUNNEL = f"""WITH {FACT_CTES},
checked AS (
    SELECT segment, [lot_type_cd = 'V', cat_id = -1, acv < 100000, acv >= 1000.01, repair_cost >= 1000.01,
                     acv <> repair_cost, price > 0.5 * (acv - repair_cost), repair_cost < 2 * acv,
                     quote_amt_new IS NOT NULL, loss_type_cd = 'C', lot_nbr IN (SELECT lot FROM latest)] AS passed
    FROM sales WHERE {IN_HORIZON}
),
steps AS (
    SELECT segment, estimator, unnest(applied) AS rule_nbr, [r FOR r IN applied IF passed[r] IS NOT TRUE] AS failed
    FROM checked
    JOIN (VALUES ('Insurance', 'quote', [1, 2, 3, 4, 5, 6, 7, 8, 9]), ('Fleet', 'quote', [1, 2, 3, 9]),
                 ('Insurance', 'ai', [1, 2, 3, 10, 11]), ('Fleet', 'ai', [1, 2, 3, 11]))
        AS funnels(segment, estimator, applied) USING (segment)
)
SELECT segment, estimator, rule_nbr, count(*) FILTER (len(failed) = 0 OR failed[1] > rule_nbr) AS remaining,
       count(*) FILTER (failed[1] = rule_nbr) AS dropped, count(*) FILTER (failed = [rule_nbr]) AS sole_cause
FROM steps GROUP BY ALL"""

GATE_WHAT_IF = f"""WITH {SALES_CTE},
taken AS (
    SELECT *, basic AND quote_amt_new IS NOT NULL AS loose,
           loose AND acv >= 1000.01 AND repair_cost >= 1000.01 AND acv <> repair_cost
               AND repair_cost < 2 * acv AS no_floor
    FROM sales WHERE segment IS NOT NULL AND {IN_HORIZON} AND quote IS NOT NULL AND price > 0
)
SELECT segment, scenario, count(*) FILTER (kept) AS row_count, count(*) FILTER (kept) / count(*) AS kept_share,
       sum(quote) FILTER (kept) / sum(price) FILTER (kept) - 1 AS mean_err_pct,
       avg(abs(quote - price)) FILTER (kept) AS mae
FROM (SELECT *, unnest(['none', 'loose', 'strict_no_floor', 'strict']) AS scenario,
             unnest([true, loose, no_floor, no_floor AND price > 0.5 * (acv - repair_cost)]) AS kept FROM taken)
GROUP BY ALL"""

DUPLICATE_LOT_AUDIT = f"""WITH {SALES_CTE}
SELECT lot_nbr, sum(copies)::BIGINT AS row_count, count(*) AS distinct_rows, count(DISTINCT inv_dt) AS sale_dates,
       min(inv_dt) AS first_dt, max(inv_dt) AS last_dt, count(DISTINCT segment) AS segments,
       max(price) - min(price) AS price_spread,
       CASE WHEN distinct_rows = 1 THEN 'repeat' WHEN distinct_rows > sale_dates THEN 'conflict' ELSE 'resale'
           END AS kind
FROM (SELECT *, count(*) AS copies FROM sales GROUP BY ALL) GROUP BY lot_nbr HAVING sum(copies) > 1"""

LOT_COLUMN_PROFILE = """
SELECT sale_month, column_name, count(*) AS row_count, count(*) - count(value) AS null_rows,
       count(DISTINCT value) AS distinct_values, coalesce(list_max(map_values(histogram(value))), 0)::BIGINT AS top_rows
FROM (SELECT date_trunc('month', inv_dt)::DATE AS sale_month, COLUMNS(*)::VARCHAR FROM lot_fact)
UNPIVOT INCLUDE NULLS (value FOR column_name IN (COLUMNS(* EXCLUDE (sale_month))))
GROUP BY sale_month, column_name"""

INPUT_DRIFT = f"""WITH {SALES_CTE},
counted AS (
    SELECT segment, feature, level, count(*) FILTER (sale_month = DATE '2026-06-01') AS now,
           count(*) FILTER (sale_month < DATE '2026-06-01') AS earlier
    FROM sales UNPIVOT INCLUDE NULLS (level FOR feature IN (seller_parent_company, lot_type_cd, loss_type_cd,
        lot_make_cd,
                                                            sales_title_grp_long_desc))
    WHERE segment IS NOT NULL AND inv_dt BETWEEN DATE '2025-06-01' AND DATE '2026-06-30' GROUP BY ALL
),
shares AS (
    SELECT *, (now + 0.5) / (sum(now) OVER f + 0.5 * count(*) OVER f) AS c,
           (earlier + 0.5) / (sum(earlier) OVER f + 0.5 * count(*) OVER f) AS b
    FROM counted WINDOW f AS (PARTITION BY segment, feature)
)
SELECT segment, feature, count(*) AS levels, count(*) FILTER (earlier = 0) AS new_levels,
       sum((c - b) * ln(c / b)) AS psi
FROM shares GROUP BY segment, feature HAVING sum(now) > 0 AND sum(earlier) > 0"""

MAKE_CODE_GROUPS = f"""
SELECT *, lots / sum(lots) OVER (PARTITION BY make_group) AS group_share
FROM (SELECT lot_make_cd, {make_group('lot_make_cd')} AS make_group,
             {make_group(ascii_lower_sql("trim(lot_make_cd, ' ')"), fold_case=True)} AS loose_group,
             count(DISTINCT lot_nbr) AS lots
      FROM lot_fact GROUP BY lot_make_cd)"""

PAYLOAD_QUALITY_AUDIT = f"""WITH {SCORING_CTES}
SELECT lids_version,
       CASE WHEN coalesce(output_details_json, '') = '' THEN 'empty'
            WHEN json_type(answer) IS DISTINCT FROM 'OBJECT' THEN 'malformed' WHEN estimate IS NULL THEN 'no_estimate'
            WHEN estimate <= 0 THEN 'not_positive' WHEN low IS NULL OR high IS NULL THEN 'no_band'
            WHEN estimate < low OR estimate > high THEN 'outside_band' ELSE 'ok' END AS outcome,
       count(*) AS scorings, count(DISTINCT lot) AS lots,
       count(*) / sum(count(*)) OVER (PARTITION BY lids_version) AS share
FROM scorings GROUP BY lids_version, outcome"""

SCORE_COVERAGE_GAPS = f"""WITH {SCORING_CTES}
SELECT lot_nbr,
       CASE WHEN last_inv_dt IS NULL THEN 'unsold' WHEN n IS NULL THEN 'unscored'
           WHEN first_at IS NULL THEN 'no_estimate'
            WHEN first_at::DATE > last_inv_dt THEN 'after_sale' END AS gap,
       coalesce(n, 0) AS scorings, last_inv_dt
FROM (SELECT lot_nbr, max(inv_dt) AS last_inv_dt FROM lot_fact GROUP BY ALL)
FULL JOIN (SELECT lot AS lot_nbr, count(*) AS n, min(crt_dt) FILTER (estimate IS NOT NULL) AS first_at
           FROM scorings GROUP BY ALL) USING (lot_nbr)
WHERE gap IS NOT NULL"""

SCORE_REVISIONS = f"""WITH {SCORING_CTES}
SELECT lot, count(*) AS entries, first(estimate ORDER BY crt_dt, estimate) AS first_estimate,
       last(estimate ORDER BY crt_dt, estimate) AS last_estimate, count(*) FILTER (step > 0) AS raises,
       count(*) FILTER (step < 0) AS cuts, max(abs(step))::DOUBLE AS largest_step
FROM (SELECT *, estimate - lag(estimate) OVER (PARTITION BY lot ORDER BY crt_dt, estimate) AS step
      FROM (SELECT DISTINCT lot, crt_dt, estimate FROM scorings WHERE estimate IS NOT NULL))
GROUP BY lot HAVING count(*) > 1"""

LATE_SCORE_IMPACT = f"""WITH {SCORING_CTES},
lot_weeks AS (
    SELECT week_start, lot_nbr, last(estimate ORDER BY crt_dt, estimate) AS in_the_end,
           last(estimate ORDER BY crt_dt, estimate) FILTER (load_ts < week_start + 7) AS early
    FROM (SELECT DISTINCT date_trunc('week', inv_dt)::DATE AS week_start, lot_nbr FROM lot_fact)
    LEFT JOIN (SELECT * FROM scorings WHERE estimate IS NOT NULL) ON lot = lot_nbr GROUP BY week_start, lot_nbr
)
SELECT week_start, count(*) AS lots, count(*) - count(in_the_end) AS never_scored,
       count(in_the_end) - count(early) AS arrived_late, count(*) FILTER (early <> in_the_end) AS changed,
       count(*) FILTER (early = in_the_end) AS stable
FROM lot_weeks GROUP BY week_start"""

SUMMARY_DETAIL_RECONCILIATION = f"""WITH {REPORT_CTES}
SELECT segment, period, dimension, any_value(s.units_sold) AS summary_units, sum(d.units_sold)::BIGINT AS detail_units,
       detail_units - summary_units AS units_gap,
       (sum(d.quote_units) - coalesce(any_value(s.quote_units), 0))::BIGINT AS quote_gap,
       (sum(d.ai_units) - coalesce(any_value(s.ai_units), 0))::BIGINT AS ai_gap,
       units_gap = 0 AND quote_gap = 0 AND ai_gap = 0 AS reconciled
FROM details d JOIN summary s USING (segment, period) GROUP BY segment, period, dimension"""


def _diff_metrics_sql(before_sql: str, after_sql: str) -> str:
    def unpivot(query: str, value_col: str) -> str:
        wide = f"SELECT segment, period, COLUMNS('units_sold|_(coverage|asp|avg|pct|mae|mape)$')::DOUBLE FROM ({query})"
        return f'FROM ({wide}) UNPIVOT ("{value_col}" FOR metric IN (COLUMNS(* EXCLUDE (segment, period))))'

    return f"""
SELECT *, round("after" - "before", 4) AS change
FROM ({unpivot(before_sql, 'before')}) FULL JOIN ({unpivot(after_sql, 'after')}) USING (segment, period, metric)
WHERE "before" IS DISTINCT FROM "after"
"""


RESTATEMENT_IMPACT = f"""WITH {REPORT_CTES}, {MERGE_CTES}, corrected AS ({enriched_sales_sql('merged')})
{_diff_metrics_sql('FROM summary', summaries_sql(run_date_sql('2026-07-20'), sales='corrected'))}"""

REPEAT_WEIGHT_IMPACT = f"""WITH {REPORT_CTES},
weighted AS (FROM base JOIN ({periods_sql(run_date_sql('2026-07-20'))}) ON inv_dt BETWEEN start_dt AND end_dt),
each_once AS (SELECT segment, period, {metrics('0')} FROM (SELECT DISTINCT * FROM weighted) GROUP BY ALL),
as_weighted AS (SELECT segment, period, {metrics('0')} FROM weighted GROUP BY ALL)
{_diff_metrics_sql('FROM each_once', 'FROM as_weighted')}"""
