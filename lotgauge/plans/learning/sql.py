"""DuckDB SQL equivalents of the models that have a closed-form solution."""

from lotgauge.plans.sql import FACT_CTES

LEARNED_ESTIMATOR_BLEND = f"""WITH {FACT_CTES},
taken AS (
    SELECT segment, inv_dt >= DATE '2026-04-20' AS tests, price::DOUBLE AS p, quote::DOUBLE AS q, estimate::DOUBLE AS e
    FROM scored WHERE quote IS NOT NULL AND estimate > 0
),
weights AS (
    SELECT segment, count(*) AS train_rows,
           CASE WHEN bool_and(e = q) THEN 0.5
                ELSE least(greatest(sum((ln(e) - ln(q)) * (ln(p) - ln(q))) / sum((ln(e) - ln(q)) ^ 2), 0), 1)
                    END AS ai_weight
    FROM taken WHERE NOT tests GROUP BY segment
)
SELECT segment, train_rows, count(*) FILTER (tests) AS test_rows, ai_weight,
       avg(abs(q - p)) FILTER (tests) AS quote_mae, avg(abs(e - p)) FILTER (tests) AS ai_mae,
       avg(abs(e ^ ai_weight * q ^ (1 - ai_weight) - p)) FILTER (tests) AS blend_mae
FROM taken JOIN weights USING (segment) GROUP BY segment, train_rows, ai_weight"""

COMPARABLE_SALES_BASELINE = f"""WITH {FACT_CTES},
sold AS (
    SELECT DISTINCT lot_nbr, inv_dt, lot_make_cd, loss_type_cd, acv, price, sale_month
    FROM sales WHERE lot_type_cd = 'V' AND acv > 0 AND price > 0
),
compared AS (
    SELECT s.*, c.lot_nbr AS other, c.price::DOUBLE / c.acv::DOUBLE AS ratio,
           row_number() OVER (PARTITION BY s.lot_nbr, s.inv_dt, s.lot_make_cd, s.loss_type_cd, s.acv, s.price
                              ORDER BY abs(c.acv - s.acv), c.inv_dt DESC, c.lot_nbr, c.acv, c.price) AS place
    FROM sold s LEFT JOIN sold c ON c.lot_make_cd = s.lot_make_cd AND c.loss_type_cd = s.loss_type_cd
        AND c.sale_month < s.sale_month AND c.sale_month >= s.sale_month - INTERVAL 3 MONTH
    QUALIFY place <= 10
)
SELECT lot_nbr, inv_dt, lot_make_cd, loss_type_cd, acv, price,
       coalesce(list(other ORDER BY place) FILTER (other IS NOT NULL), []) AS comparable_lots,
       acv * median(ratio) AS baseline, estimate
FROM compared LEFT JOIN latest ON lot = lot_nbr
GROUP BY lot_nbr, inv_dt, lot_make_cd, loss_type_cd, acv, price, estimate"""
