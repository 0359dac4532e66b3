"""DuckDB CTEs and expressions shared by each topic's ``sql`` module.

These form a reference implementation for validating the Spark results. They favour direct definitions over
scalability, and share only the list of make codes with the Spark code.
"""

from lotgauge.functions.buckets import MAKE_GROUPS


def _parse_amount_sql(field: str) -> str:
    path = f"'$.quote_results.result.{field}'"
    return rf"""CASE WHEN json_type(answer, {path}) IN ('BIGINT', 'UBIGINT', 'DOUBLE')
                  OR regexp_full_match(answer ->> {path}, '-?[0-9]+(\.[0-9]+)?')
                THEN try_cast(answer ->> {path} AS DECIMAL(38, 9)) END"""


def rounded(value: str, decimals: int) -> str:
    """Round half away from zero, using 15 significant digits to ignore floating-point error in DuckDB's averages."""
    decimal_expr = f"try_cast(printf('%.15g', ({value})::DOUBLE) AS DECIMAL(38, {2 * decimals + 6}))"
    return f"coalesce(round({decimal_expr}, {decimals})::DOUBLE, {value})"


def make_group(code: str, fold_case: bool = False) -> str:
    branches = (
        f"WHEN list_contains({(codes.lower() if fold_case else codes).split()}, {code}) THEN '{group}'"
        for group, codes in MAKE_GROUPS.items()
    )
    return f"CASE {' '.join(branches)} ELSE 'Other' END"


def ascii_lower_sql(text: str) -> str:
    return (
        f"translate({text}, 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz')"
    )


def enriched_sales_sql(table: str) -> str:
    """Return SQL that adds segment, month, price, quote and both gates' row-level checks to a lot table."""
    return f"""
    SELECT *,
           CASE WHEN bu_hrchy_levl2 = 'Insurance' OR seller_parent_company = 'ZQFS' THEN 'Insurance'
                WHEN bu_hrchy_levl2 = 'Fleet' AND seller_parent_company IS NOT NULL THEN 'Fleet' END AS segment,
           date_trunc('month', inv_dt)::DATE AS sale_month,
           high_bid_amt AS price,
           CASE WHEN quote_amt_new > 0 THEN quote_amt_new WHEN quote_amt > 0 THEN quote_amt END AS quote,
           coalesce(lot_type_cd = 'V' AND cat_id = -1 AND acv < 100000, false) AS basic,
           coalesce(basic AND segment IS NOT NULL AND quote_amt_new IS NOT NULL
                    AND (segment = 'Fleet' OR (acv >= 1000.01 AND repair_cost >= 1000.01 AND acv <> repair_cost
                         AND repair_cost < 2 * acv AND price > 0.5 * (acv - repair_cost))), false) AS quote_gate,
           coalesce(basic AND segment IS NOT NULL AND (segment = 'Fleet' OR loss_type_cd = 'C'), false) AS ai_gate
    FROM {table}"""


SALES_CTE = f"sales AS ({enriched_sales_sql('lot_fact')})"

SCORING_CTES = f"""
scorings AS (
    SELECT *, {_parse_amount_sql('quote_amount')} AS estimate, {_parse_amount_sql('quote_amount_low')} AS low,
           {_parse_amount_sql('quote_amount_high')} AS high
    FROM (SELECT *, CASE WHEN json_valid(output_details_json) THEN output_details_json END AS answer FROM score_fact)
),
latest AS (
    SELECT lot, crt_dt, lids_version, estimate, low, high FROM scorings WHERE estimate IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY lot ORDER BY crt_dt DESC, estimate DESC, low DESC NULLS LAST,
                               high DESC NULLS LAST, lids_version DESC NULLS LAST) = 1
),
means AS (
    SELECT lot, count(*) AS scorings, count(estimate) AS estimates,
           avg(estimate) AS ai, avg(low) AS ai_low, avg(high) AS ai_high
    FROM scorings GROUP BY lot
)"""

FACT_CTES = f"""{SALES_CTE}, {SCORING_CTES},
scored_any_unit AS (SELECT * FROM sales JOIN latest ON lot = lot_nbr WHERE price > 0),
scored AS (SELECT * FROM scored_any_unit WHERE segment IS NOT NULL),
valued AS (
    SELECT *, 'ai' AS estimator, estimate AS value FROM scored
    UNION ALL BY NAME
    SELECT *, 'quote' AS estimator, quote AS value FROM sales
    WHERE segment IS NOT NULL AND price > 0 AND quote IS NOT NULL
),
cleansed AS (
    SELECT *, 'quote' AS estimator, quote::DOUBLE AS value FROM sales WHERE quote_gate
    UNION ALL BY NAME
    SELECT sales.*, 'ai' AS estimator, ai AS value FROM sales JOIN means ON lot = lot_nbr
    WHERE ai_gate AND ai IS NOT NULL
)"""

UPDATE_CTES = """
valid_updates AS (SELECT DISTINCT * FROM lot_updates WHERE op = 'delete' OR (op = 'upsert' AND inv_dt IS NOT NULL)),
deciding AS (
    SELECT * FROM valid_updates
    QUALIFY row_number() OVER (PARTITION BY lot_nbr ORDER BY changed_at DESC, update_id DESC) = 1
)"""

MERGE_CTES = f"""{UPDATE_CTES},
merged AS (
    SELECT * FROM lot_fact WHERE lot_nbr NOT IN (SELECT lot_nbr FROM deciding)
    UNION ALL BY NAME
    SELECT * EXCLUDE (changed_at, op) FROM deciding WHERE op = 'upsert'
)"""

IN_HORIZON = "inv_dt BETWEEN DATE '2025-06-20' AND DATE '2026-07-20'"

ACV_BUCKET = """CASE WHEN acv < 5000 THEN 'a. Less than 5k' WHEN acv < 10000 THEN 'b. 5-10k'
    WHEN acv < 15000 THEN 'c. 10-15k' WHEN acv < 20000 THEN 'd. 15-20k' WHEN acv < 30000 THEN 'e. 20-30k'
    WHEN acv < 40000 THEN 'f. 30-40k' WHEN acv < 50000 THEN 'g. 40-50k' ELSE 'h. 50k+' END"""

PRICE_BUCKET = """CASE WHEN price < 500 THEN 'a. 0-500' WHEN price < 1000 THEN 'b. 500-1000'
    WHEN price < 2500 THEN 'c. 1000-2500' WHEN price < 5000 THEN 'd. 2500-5000' WHEN price < 10000 THEN 'e. 5000-10000'
    WHEN price < 20000 THEN 'f. 10000-20000' ELSE 'g. 20000+' END"""

GRADE_BUCKET = """CASE WHEN auto_grade_orig IS NULL THEN 'Blank' WHEN auto_grade_orig < 1 THEN '0 - 0.9'
    WHEN auto_grade_orig < 2 THEN '1 - 1.9' WHEN auto_grade_orig < 3 THEN '2 - 2.9'
    WHEN auto_grade_orig < 4 THEN '3 - 3.9' ELSE '4 - 5' END"""
