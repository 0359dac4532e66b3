"""DuckDB SQL implementations of the accuracy analyses."""

from lotgauge.plans.sql import FACT_CTES, IN_HORIZON, rounded

_ERROR_METRICS = """count(*) AS row_count, sum(value) / sum(price) - 1 AS mean_err_pct, avg(abs(value - price)) AS mae,
       avg(abs(value - price) / price) AS mape"""

_BY_VERSION_CTE = """by_version AS (
    SELECT lot, lids_version, last(estimate ORDER BY crt_dt, estimate) AS value
    FROM scorings WHERE estimate IS NOT NULL GROUP BY lot, lids_version
)"""

WEEKLY_ACCURACY_TREND = f"""WITH {FACT_CTES},
weeks AS (SELECT segment, estimator, date_trunc('week', inv_dt)::DATE AS week_start, {_ERROR_METRICS} FROM valued GROUP BY ALL)
SELECT w.*, w.mae - b.mae AS mae_change
FROM weeks w LEFT JOIN weeks b ON b.segment = w.segment AND b.estimator = w.estimator
    AND b.week_start = w.week_start - 7"""

ROLLING_ACCURACY = f"""WITH {FACT_CTES}
SELECT d.segment, d.inv_dt, count(DISTINCT lot_nbr) AS lots, count(*) AS row_count,
       sum(estimate) / sum(price) - 1 AS mean_err_pct, avg(abs(estimate - price)) AS mae
FROM (SELECT DISTINCT segment, inv_dt FROM scored) d
JOIN scored s ON s.segment = d.segment AND s.inv_dt BETWEEN d.inv_dt - 27 AND d.inv_dt GROUP BY ALL"""

MONTHLY_BREACH_STREAKS = f"""WITH {FACT_CTES},
monthly AS (
    SELECT segment, estimator, sale_month, {rounded('sum(value) / sum(price) - 1', 4)} AS bias,
           CASE WHEN bias > 0.03 THEN 'over' WHEN bias < -0.03 THEN 'under' END AS direction
    FROM valued WHERE inv_dt < DATE '2026-07-01' GROUP BY segment, estimator, sale_month
),
marked AS (
    SELECT *, (direction = lag(direction) OVER w
               AND sale_month = lag(sale_month) OVER w + INTERVAL 1 MONTH) IS NOT TRUE AS opens
    FROM monthly WINDOW w AS (PARTITION BY segment, estimator ORDER BY sale_month)
)
SELECT segment, estimator, min(sale_month) AS first_month, max(sale_month) AS last_month, direction,
       count(*)::INT AS "months", if(direction = 'over', max(bias), min(bias)) AS peak_error
FROM (SELECT *, sum(opens::INT) OVER (PARTITION BY segment, estimator ORDER BY sale_month) AS streak FROM marked)
WHERE direction IS NOT NULL GROUP BY segment, estimator, direction, streak"""

ERROR_MIX_SHIFT = f"""WITH {FACT_CTES},
monthly AS (SELECT segment, sale_month, count(*) AS n, avg(abs(estimate - price)) AS mae FROM scored GROUP BY ALL),
cells AS (
    SELECT segment, sale_month, [loss_type_cd] AS loss, count(*) / any_value(n) AS s, avg(abs(estimate - price)) AS m
    FROM scored JOIN monthly USING (segment, sale_month) GROUP BY ALL
),
paired AS (
    SELECT segment, sale_month, coalesce(a.s, 0) AS s0, coalesce(b.s, 0) AS s1,
           coalesce(a.m, b.m) AS m0, coalesce(b.m, a.m) AS m1
    FROM (SELECT * REPLACE ((sale_month + INTERVAL 1 MONTH)::DATE AS sale_month) FROM cells) a
    FULL JOIN cells b USING (segment, sale_month, loss)
)
SELECT p.segment, p.sale_month, b.mae, a.mae AS previous_mae,
       sum((s1 - s0) * (m0 + m1) / 2) AS mix_effect, sum((m1 - m0) * (s0 + s1) / 2) AS rate_effect
FROM paired p JOIN monthly b ON b.segment = p.segment AND b.sale_month = p.sale_month
JOIN monthly a ON a.segment = p.segment AND a.sale_month = p.sale_month - INTERVAL 1 MONTH GROUP BY ALL"""

SELLER_ACCURACY = f"""WITH {FACT_CTES}
SELECT seller_parent_company, estimator, count(DISTINCT lot_nbr) AS units_sold,
       rank() OVER (PARTITION BY estimator ORDER BY count(DISTINCT lot_nbr) DESC) AS volume_rank,
       count(DISTINCT lot_nbr) FILTER (kept) / count(DISTINCT lot_nbr) AS coverage,
       avg(value) FILTER (kept) / nullif(avg(price) FILTER (kept), 0) - 1 AS mean_err_pct,
       avg(abs(value - price)) FILTER (kept) AS mae,
       avg(abs(value - price) / nullif(abs(price), 0)) FILTER (kept) AS mape
FROM (SELECT *, unnest(['quote', 'ai']) AS estimator, unnest([quote, estimate]) AS value,
             unnest([basic AND quote_amt_new IS NOT NULL, basic AND estimate IS NOT NULL]) AS kept
      FROM sales LEFT JOIN latest ON lot = lot_nbr WHERE {IN_HORIZON})
GROUP BY seller_parent_company, estimator"""

ACCURACY_CUBE = f"""WITH {FACT_CTES}
SELECT grouping(segment, loss_type_cd, lot_type_cd, sales_title_grp_long_desc)::INT AS rolled_up,
       segment, loss_type_cd, lot_type_cd, sales_title_grp_long_desc, count(DISTINCT lot_nbr) AS lots,
       count(*) AS row_count,
       sum(estimate) / sum(price) - 1 AS mean_err_pct, avg(abs(estimate - price)) AS mae
FROM scored_any_unit GROUP BY CUBE (segment, loss_type_cd, lot_type_cd, sales_title_grp_long_desc)
HAVING count(*) > 0"""

BREACH_DRIVERS = f"""WITH {FACT_CTES}
SELECT segment, estimator, feature, level, count(*) AS row_count,
       sum(value - price) / sum(sum(price)) OVER (PARTITION BY segment, estimator, feature) AS contribution,
       rank() OVER (PARTITION BY segment, estimator, feature ORDER BY abs(sum(value - price)) DESC) AS driver_rank
FROM valued UNPIVOT INCLUDE NULLS (level FOR feature IN (seller_parent_company, lot_make_cd, loss_type_cd))
WHERE sale_month = DATE '2026-06-01' GROUP BY segment, estimator, feature, level"""

WORST_MISSES = f"""WITH {FACT_CTES},
per_lot AS (
    SELECT * FROM scored QUALIFY row_number() OVER (PARTITION BY segment, sale_month, lot_nbr
                                                    ORDER BY abs(estimate - price) DESC, price DESC) = 1
)
SELECT segment, sale_month,
       row_number() OVER (PARTITION BY segment, sale_month ORDER BY abs(estimate - price) DESC, lot_nbr)::INT
           AS miss_rank,
       lot_nbr, price, estimate, abs(estimate - price)::DOUBLE AS abs_error
FROM per_lot QUALIFY miss_rank <= 20"""

MODEL_VERSION_ACCURACY = f"""WITH {FACT_CTES}, {_BY_VERSION_CTE}
SELECT lids_version, count(DISTINCT lot) AS lots, {_ERROR_METRICS}
FROM by_version JOIN sales ON lot = lot_nbr WHERE price > 0 GROUP BY ALL"""

MODEL_VERSION_PAIRS = f"""WITH {FACT_CTES}, {_BY_VERSION_CTE}
SELECT version_a, version_b, count(*) AS row_count, avg(miss_a) AS mae_a, avg(miss_b) AS mae_b,
       count(*) FILTER (miss_a < miss_b) AS wins_a, count(*) FILTER (miss_b < miss_a) AS wins_b,
       count(*) FILTER (miss_a = miss_b) AS "ties"
FROM (SELECT a.lids_version AS version_a, b.lids_version AS version_b,
             abs(a.value - price) AS miss_a, abs(b.value - price) AS miss_b
      FROM sales JOIN by_version a ON a.lot = lot_nbr JOIN by_version b ON b.lot = lot_nbr
      WHERE price > 0 AND a.lids_version < b.lids_version)
GROUP BY ALL"""

ESTIMATOR_HEAD_TO_HEAD = f"""WITH {FACT_CTES}
SELECT segment, sale_month, count(*) AS row_count, count(*) FILTER (gain > 0) AS ai_wins,
       count(*) FILTER (gain < 0) AS quote_wins, count(*) FILTER (gain = 0) AS "ties",
       avg(gain) AS mean_gain, stddev_samp(gain) / sqrt(count(*)) AS gain_se
FROM (SELECT *, abs(quote - price) - abs(estimate - price) AS gain FROM scored WHERE quote IS NOT NULL) GROUP BY ALL"""

PRE_SALE_ACCURACY = f"""WITH {FACT_CTES},
known AS (
    SELECT lot_nbr, inv_dt, last(estimate ORDER BY crt_dt, estimate) AS pre_sale
    FROM (SELECT DISTINCT lot_nbr, inv_dt FROM sales) JOIN scorings ON lot = lot_nbr
    WHERE estimate IS NOT NULL AND crt_dt < inv_dt GROUP BY lot_nbr, inv_dt
)
SELECT segment, choice, {_ERROR_METRICS}
FROM (SELECT segment, price, unnest(['pre_sale', 'latest', 'mean']) AS choice, unnest([pre_sale, estimate, ai]) AS value
      FROM scored JOIN known USING (lot_nbr, inv_dt) JOIN means USING (lot))
GROUP BY ALL"""

BAND_COVERAGE = f"""WITH {FACT_CTES}
SELECT segment, lids_version, count(*) FILTER (low IS NULL OR high IS NULL) AS no_band,
       count(*) FILTER (low > high) AS inverted, count(*) FILTER (low <= high AND price < low) AS below,
       count(*) FILTER (low <= high AND price > high) AS above, count(*) FILTER (price BETWEEN low AND high) AS inside,
       inside / nullif(below + above + inside, 0) AS hit_rate,
       avg((high - low) / price) FILTER (low <= high) AS mean_width
FROM scored GROUP BY segment, lids_version"""

CALIBRATION_DECILES = f"""WITH {FACT_CTES}
SELECT segment, decile, count(*) AS row_count, min(estimate) AS min_estimate, max(estimate) AS max_estimate,
       avg(estimate) AS mean_estimate, avg(price) AS mean_price, avg(estimate) / avg(price) - 1 AS mean_err_pct
FROM (SELECT *, (1 + 10 * (rank() OVER (PARTITION BY segment ORDER BY estimate) - 1)
                   // count(*) OVER (PARTITION BY segment))::INT AS decile FROM scored)
GROUP BY segment, decile"""

ERROR_PERCENTILES = f"""WITH {FACT_CTES}
SELECT segment, estimator, count(*) AS row_count, quantile_cont(e, 0.05) AS p05, quantile_cont(e, 0.25) AS p25,
       quantile_cont(e, 0.5) AS p50, quantile_cont(e, 0.75) AS p75, quantile_cont(e, 0.95) AS p95
FROM (SELECT *, (value - price)::DOUBLE / price::DOUBLE AS e FROM valued) GROUP BY ALL"""
