"""Reference DuckDB SQL for the warehouse jobs, computed directly from the fact tables."""

from lotgauge.plans.reports.sql import (
    REQUESTED_DATES,
    SHEET_TABLES_CTE,
    run_date_sql,
    periods_sql,
    reports,
    summaries_sql,
)
from lotgauge.plans.sql import (
    ACV_BUCKET,
    FACT_CTES,
    GRADE_BUCKET,
    PRICE_BUCKET,
    make_group,
)


def all_reports(run_date: str) -> str:
    return f"""WITH {reports(run_date)}
SELECT DATE '{run_date}' AS run_date, * EXCLUDE (dimension_rank, period_rank, bucket_rank) FROM details
UNION ALL BY NAME
SELECT *, 'Summary' AS dimension FROM summary"""


CATALOG_REPORT_JOB = (
    f"({all_reports('2026-07-20')}) UNION ALL ({all_reports('2025-02-28')})"
)

ALERT_DRILL_JOB = f"""WITH {FACT_CTES},
figures AS (
    SELECT run_date, segment, estimator, mean_err_pct
    FROM ({summaries_sql(f"{run_date_sql('2025-07-21')} UNION ALL {run_date_sql('2026-07-20')}")}),
         LATERAL (VALUES ('quote', quote_mean_err_pct), ('ai', ai_mean_err_pct)) AS watched(estimator, mean_err_pct)
    WHERE period = 'Past Month'
)
SELECT run_date, segment, estimator, mean_err_pct, lot_nbr, inv_dt, price, value
FROM figures JOIN cleansed USING (segment, estimator)
WHERE abs(mean_err_pct) > 0.03 AND sale_month = date_trunc('month', run_date) - INTERVAL 1 MONTH"""

ANSWER_STORE_JOB = f"""WITH {FACT_CTES},
damage AS (
    SELECT s.lot, unnest(json_extract(answer, '$.damage[*]')) AS entry
    FROM scorings s JOIN latest l
      ON s.lot = l.lot AND s.crt_dt = l.crt_dt AND s.estimate = l.estimate AND s.low IS NOT DISTINCT FROM l.low
     AND s.high IS NOT DISTINCT FROM l.high AND s.lids_version IS NOT DISTINCT FROM l.lids_version
),
panels AS (SELECT DISTINCT lot, entry ->> '$.panel' AS panel FROM damage WHERE json_type(entry, '$.panel') = 'VARCHAR')
SELECT segment, panel, count(DISTINCT lot) AS lots, count(*) AS row_count, avg(estimate::DOUBLE) AS ai_avg,
       sum(estimate::DOUBLE) / sum(price::DOUBLE) - 1 AS mean_err_pct, avg(abs(estimate::DOUBLE - price)) AS mae,
       count(*) FILTER (low <= price AND price <= high) AS in_band_rows
FROM scored LEFT JOIN panels USING (lot) GROUP BY ALL"""

UNITS_LEDGER_JOB = f"""WITH {FACT_CTES},
ranges AS (
    SELECT run_date, period, start_dt, end_dt FROM ({periods_sql(REQUESTED_DATES)})
    UNION ALL
    SELECT run_date, 'Horizon', (run_date - INTERVAL 13 MONTH)::DATE, run_date FROM ({REQUESTED_DATES})
),
lots AS (
    SELECT run_date, period, segment, lot_nbr, bool_or(quote_gate) AS quote_ok,
           bool_or(ai_gate AND lot IS NOT NULL) AS ai_ok
    FROM sales JOIN ranges ON inv_dt BETWEEN start_dt AND end_dt LEFT JOIN latest ON lot = lot_nbr
    WHERE segment IS NOT NULL GROUP BY ALL
)
SELECT run_date, period, segment, count(*) AS units_sold, count(*) FILTER (quote_ok) AS quote_units,
       count(*) FILTER (ai_ok) AS ai_units, count(*) FILTER (quote_ok AND ai_ok) AS both_units
FROM lots GROUP BY ALL"""

BUCKET_LEDGER_JOB = f"""WITH {FACT_CTES}, {SHEET_TABLES_CTE},
ranges AS (
    SELECT run_date, period, start_dt, end_dt FROM ({periods_sql(run_date_sql('2026-07-20'))})
    UNION ALL
    SELECT DATE '2026-07-20', 'Horizon', DATE '2025-06-20', DATE '2026-07-20'
),
flagged AS (
    SELECT sales.*, bool_or(quote_gate) OVER own AS quote_flag, bool_or(ai_gate AND lot IS NOT NULL) OVER own AS ai_flag
    FROM sales LEFT JOIN latest ON lot = lot_nbr WHERE inv_dt >= DATE '2025-01-01'
    WINDOW own AS (PARTITION BY lot_nbr, segment)
)
SELECT run_date, period, segment, dimension,
       CASE ending WHEN 'acv' THEN {ACV_BUCKET} WHEN 'price' THEN {PRICE_BUCKET}
                   WHEN 'title' THEN sales_title_grp_long_desc WHEN 'grade' THEN {GRADE_BUCKET}
                   WHEN 'make' THEN {make_group('lot_make_cd')} WHEN 'loss' THEN loss_type_desc
                   ELSE lot_type_cd END AS bucket,
       count(DISTINCT lot_nbr) AS units_sold, count(DISTINCT lot_nbr) FILTER (quote_flag) AS quote_units,
       count(DISTINCT lot_nbr) FILTER (ai_flag) AS ai_units
FROM flagged JOIN sheet_tables USING (segment) JOIN ranges ON inv_dt BETWEEN start_dt AND end_dt GROUP BY ALL"""

FACT_ARCHIVE_JOB = """WITH
facts AS (
    SELECT 'lot_fact' AS fact, lot_nbr, inv_dt AS day, high_bid_amt AS price, NULL AS answer FROM lot_fact
    UNION ALL
    SELECT 'score_fact', lot, crt_dt::DATE, NULL, output_details_json FROM score_fact
),
active AS (SELECT lot_nbr FROM facts WHERE day >= DATE '2025-06-20' UNION SELECT lot_nbr FROM lot_updates)
SELECT fact, if(active.lot_nbr IS NULL, 'archive', 'active') AS tier, date_trunc('month', day)::DATE AS month_start,
       count(*) AS row_count, count(DISTINCT facts.lot_nbr) AS lots, sum(price) AS price_total,
       sum(strlen(answer))::BIGINT AS answer_bytes
FROM facts LEFT JOIN active ON active.lot_nbr = facts.lot_nbr GROUP BY ALL"""
