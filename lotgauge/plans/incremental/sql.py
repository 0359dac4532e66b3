"""Expected contents of the incrementally maintained tables, computed from scratch in plain DuckDB SQL."""

from lotgauge.plans.sql import MERGE_CTES, SCORING_CTES, UPDATE_CTES, enriched_sales_sql

LOT_UPDATES_MERGE = f"WITH {MERGE_CTES} SELECT * FROM merged"

DAILY_TOTALS_REFRESH = f"""WITH {MERGE_CTES},
touched AS (
    SELECT inv_dt FROM lot_fact WHERE lot_nbr IN (SELECT lot_nbr FROM deciding)
    UNION SELECT inv_dt FROM deciding WHERE op = 'upsert'
)
SELECT inv_dt, segment, count(*) AS row_count, count(quote - price) AS paired_rows,
       coalesce(sum(price) FILTER (quote IS NOT NULL), 0) AS price_sum,
       coalesce(sum(quote) FILTER (price IS NOT NULL), 0) AS quote_sum,
       coalesce(sum(abs(quote - price)), 0) AS abs_error_sum, inv_dt IN (SELECT * FROM touched) AS refreshed
FROM ({enriched_sales_sql('merged')}) WHERE segment IS NOT NULL GROUP BY inv_dt, segment"""

LOT_VERSION_HISTORY = f"""WITH {UPDATE_CTES},
changes AS (SELECT * FROM valid_updates QUALIFY update_id = max(update_id) OVER (PARTITION BY lot_nbr, changed_at)),
marked AS (
    SELECT *, op = 'upsert' AND NOT (lag(op) OVER w IS NOT DISTINCT FROM 'upsert' AND lag(inv_dt) OVER w = inv_dt
                                     AND lag(high_bid_amt) OVER w IS NOT DISTINCT FROM high_bid_amt) AS opens
    FROM changes WINDOW w AS (PARTITION BY lot_nbr ORDER BY changed_at)
)
SELECT lot_nbr, row_number() OVER (PARTITION BY lot_nbr ORDER BY changed_at)::INT AS version_nbr,
       changed_at AS valid_from,
       (SELECT min(changed_at) FROM marked later
        WHERE later.lot_nbr = m.lot_nbr AND later.changed_at > m.changed_at AND (later.opens OR later.op = 'delete'))
            AS valid_to,
       inv_dt, high_bid_amt AS price
FROM marked m WHERE opens"""

LATEST_SCORE_UPSERT = f"""WITH {SCORING_CTES}
SELECT l.*, min(CASE WHEN load_ts < DATE '2026-06-01' THEN 1 WHEN load_ts < DATE '2026-07-01' THEN 2 ELSE 3 END)
           AS batch_nbr
FROM latest l JOIN scorings s ON s.lot = l.lot AND s.crt_dt = l.crt_dt AND s.estimate = l.estimate
     AND s.low IS NOT DISTINCT FROM l.low AND s.high IS NOT DISTINCT FROM l.high
     AND s.lids_version IS NOT DISTINCT FROM l.lids_version
GROUP BY ALL"""
