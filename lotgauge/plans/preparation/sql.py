"""Reference DuckDB SQL for the preparation steps."""

from lotgauge.plans.reports.sql import REPORT_CTES
from lotgauge.plans.sql import (
    ACV_BUCKET,
    FACT_CTES,
    GRADE_BUCKET,
    IN_HORIZON,
    PRICE_BUCKET,
    SALES_CTE,
    SCORING_CTES,
    make_group,
)

SCORE_ESTIMATES = f"WITH {SCORING_CTES} SELECT lot, crt_dt, lids_version, estimate, low, high FROM scorings"

SCORE_MEAN_PER_LOT = f"WITH {SCORING_CTES} SELECT * FROM means"

SCORE_LATEST_PER_LOT = f"WITH {SCORING_CTES} SELECT * FROM latest"

LOT_GATES = f"""WITH {FACT_CTES}
SELECT lot_nbr, inv_dt, price, segment, quote, quote_gate AS quote_ok,
       ai_gate AND lot_nbr IN (SELECT lot FROM latest) AS ai_ok
FROM sales"""

LOT_BUCKETS = f"""WITH {SALES_CTE}
SELECT lot_nbr, inv_dt, {ACV_BUCKET} AS acv_bucket, {PRICE_BUCKET} AS price_bucket, {GRADE_BUCKET} AS grade_bucket,
       {make_group('lot_make_cd')} AS make_bucket
FROM sales"""

CLEANSED_LOTS = f"""WITH {FACT_CTES}
SELECT lot_nbr, inv_dt, segment, estimator, seller_parent_company, loss_type_cd, lot_make_cd, price, value,
       value - price AS error, abs(value - price) / nullif(abs(price), 0) AS ape
FROM cleansed WHERE {IN_HORIZON}"""

DETAIL_BASE = f"""WITH {REPORT_CTES}
SELECT lot_nbr, inv_dt, segment, price, quote, ai AS estimate, ai_low AS low, ai_high AS high, quote_flag, ai_flag
FROM base"""

LOT_FACT_LOAD = f"""WITH {SALES_CTE}
SELECT sale_month,
       CASE WHEN inv_dt > DATE '2026-07-20' THEN 'future_sale'
            WHEN acv < 0 OR repair_cost < 0 OR price < 0 THEN 'negative_amount'
            WHEN auto_grade_orig < 0 OR auto_grade_orig > 5 THEN 'grade_out_of_range' ELSE 'loaded' END AS outcome,
       count(*) AS row_count, count(DISTINCT lot_nbr) AS lots, sum(price) AS price_total
FROM sales GROUP BY ALL"""
