"""DuckDB reference queries for each streaming job's expected output after all input is processed."""

from lotgauge.plans.sql import (
    FACT_CTES,
    SCORING_CTES,
    UPDATE_CTES,
    enriched_sales_sql,
    rounded,
)

STREAM_SCORE_INGEST = f"""WITH {SCORING_CTES}
SELECT lot, crt_dt, lids_version, estimate, low, high FROM (SELECT DISTINCT * EXCLUDE (load_ts) FROM scorings)
WHERE estimate IS NOT NULL"""

STREAM_LOT_SCORE_STATE = f"""WITH {SCORING_CTES}
SELECT lot, scorings, estimates, ai AS mean_estimate, crt_dt AS latest_at, estimate AS latest_estimate
FROM means LEFT JOIN latest USING (lot)"""

STREAM_SCORING_HEALTH = f"""WITH {SCORING_CTES}
SELECT date_trunc('hour', crt_dt) AS hour_start, lids_version, count(*) AS scorings,
       count(*) - count(estimate) AS failed,
       count(*) FILTER (load_ts > crt_dt + INTERVAL 24 HOUR) AS late, avg(estimate) AS mean_estimate
FROM scorings GROUP BY ALL"""

STREAM_RESCORING_SESSIONS = f"""WITH {SCORING_CTES},
marked AS (
    SELECT *, crt_dt > lag(crt_dt) OVER (PARTITION BY lot ORDER BY crt_dt) + INTERVAL 30 MINUTE AS after_gap
    FROM scorings
)
SELECT lot, min(crt_dt) AS first_at, max(crt_dt) AS last_at, count(*) AS scorings, count(*) - count(estimate) AS failed
FROM (SELECT *, count(*) FILTER (after_gap) OVER (PARTITION BY lot ORDER BY crt_dt) AS burst FROM marked)
GROUP BY lot, burst HAVING count(*) > 1"""

STREAM_SALE_SCORE_JOIN = f"""WITH {FACT_CTES}
SELECT lot_nbr, inv_dt, crt_dt, (inv_dt - crt_dt::DATE)::INT AS lead_days, price, estimate,
       (estimate - price)::DOUBLE AS error
FROM sales JOIN scorings ON lot = lot_nbr WHERE price > 0 AND estimate IS NOT NULL AND lead_days BETWEEN 1 AND 30"""

STREAM_MONTHLY_ERROR_ALERTS = f"""WITH {FACT_CTES}
SELECT segment, estimator, sale_month, count(*) AS row_count,
       {rounded('avg(value) / nullif(avg(price), 0) - 1', 4)} AS mean_err_pct,
       coalesce(abs(mean_err_pct) > 0.03, false) AS breached
FROM cleansed GROUP BY segment, estimator, sale_month"""

STREAM_LOT_UPDATES = f"""WITH {UPDATE_CTES}
SELECT lot_nbr, update_id, changed_at, op = 'delete' AS deleted, if(deleted, NULL, inv_dt) AS inv_dt,
       if(deleted, NULL, price) AS price, if(deleted, NULL, quote) AS quote,
       (SELECT count(DISTINCT update_id) FROM valid_updates v WHERE v.lot_nbr = d.lot_nbr) AS updates
FROM ({enriched_sales_sql('deciding')}) d"""
