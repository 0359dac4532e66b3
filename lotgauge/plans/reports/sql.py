"""The reports in plain DuckDB SQL. The detail reports really join the passing rows back, as their weights stand for."""

from lotgauge.plans.sql import (
    ACV_BUCKET,
    FACT_CTES,
    GRADE_BUCKET,
    PRICE_BUCKET,
    make_group,
    rounded,
)


def periods_sql(run_dates: str) -> str:
    """The periods of each ``run_date`` that a query gives."""
    return f"""
    SELECT run_date, period, period_rank, start_dt::DATE AS start_dt, end_dt::DATE AS end_dt
    FROM (SELECT run_date, date_trunc('week', run_date) AS monday, date_trunc('month', run_date) AS first_day
          FROM ({run_dates})),
         LATERAL (VALUES ('Past Week', 1, monday - INTERVAL 7 DAY, monday - INTERVAL 1 DAY),
                         ('Past Month', 2, first_day - INTERVAL 1 MONTH, first_day - INTERVAL 1 DAY),
                         ('Trailing 3 Months', 3, monday - INTERVAL 3 MONTH, run_date))
             AS spans(period, period_rank, start_dt, end_dt)"""


def run_date_sql(run_date: str) -> str:
    return f"SELECT DATE '{run_date}' AS run_date"


def metrics(no_units: str) -> str:
    """The metric block, with ``no_units`` as the count of an estimator that has no sales."""
    lots = "count(DISTINCT lot_nbr)"
    units = {
        name: f"coalesce(nullif({lots} FILTER ({name}_flag), 0), {no_units})"
        for name in ("quote", "ai")
    }
    columns = [f"{lots} AS units_sold"]
    columns += [f"{count} AS {name}_units" for name, count in units.items()]
    columns += [
        f"{rounded(f'{count} / {lots}', 4)} AS {name}_coverage"
        for name, count in units.items()
    ]
    for name, values in (("quote", ["quote"]), ("ai", ["ai", "ai_low", "ai_high"])):
        own = f"FILTER ({name}_flag)"
        columns.append(f"{rounded(f'avg(price) {own}', 2)} AS {name}_asp")
        for value in values:
            columns += [
                f"{rounded(f'avg({value}) {own}', 2)} AS {value}_avg",
                f"{rounded(f'avg({value}) {own} / nullif(avg(price) {own}, 0) - 1', 4)} AS {value}_mean_err_pct",
                f"{rounded(f'avg(abs({value} - price)) {own}', 2)} AS {value}_mae",
                f"{rounded(f'avg(abs({value} - price) / nullif(abs(price), 0)) {own}', 4)} AS {value}_mape",
            ]
    return ",\n".join(columns)


def summaries_sql(
    run_dates: str, sales: str = "sales", scoring_counts: str = "true"
) -> str:
    """The summary of each run date, from the scorings that meet a condition."""
    return f"""
    SELECT run_date, segment, period, {metrics('NULL')}
    FROM (
        SELECT *, quote_gate AS quote_flag, ai_gate AND ai IS NOT NULL AS ai_flag
        FROM {sales}
        JOIN ({periods_sql(run_dates)}) ON inv_dt BETWEEN start_dt AND end_dt
        LEFT JOIN (
            SELECT run_date, lot AS lot_nbr, avg(estimate) AS ai, avg(low) AS ai_low, avg(high) AS ai_high
            FROM scorings JOIN ({run_dates}) ON {scoring_counts} GROUP BY ALL
        ) USING (run_date, lot_nbr)
        WHERE segment IS NOT NULL
    )
    GROUP BY run_date, segment, period"""


REQUESTED_DATES = (
    "SELECT DISTINCT run_date FROM run_requests WHERE run_date IS NOT NULL"
)

SHEET_TABLES_CTE = """
sheet_tables AS (
    SELECT unnest(segments) AS segment, dimension, dimension_rank, ending
    FROM (VALUES (['Fleet', 'Insurance'], 'ACV_Bucket', 1, 'acv'),
                 (['Fleet', 'Insurance'], 'Sale_Price_Bucket', 2, 'price'),
                 (['Fleet', 'Insurance'], 'Title_Type_Bucket', 3, 'title'),
                 (['Fleet'], 'AutoGrade_Bucket', 4, 'grade'),
                 (['Insurance'], 'Make_Bucket', 4, 'make'),
                 (['Fleet', 'Insurance'], 'Loss_Type_Bucket', 5, 'loss'),
                 (['Fleet', 'Insurance'], 'Lot_Type_Bucket', 6, 'lot_type'))
                     AS t(segments, dimension, dimension_rank, ending)
)"""


def reports(run_date: str) -> str:
    """The shared terms, and a run date's ``summary`` and ``details``."""
    return f"""{FACT_CTES}, {SHEET_TABLES_CTE},
summary AS ({summaries_sql(run_date_sql(run_date))}),
taken AS (
    SELECT *, row_number() OVER () AS sale_id FROM sales WHERE segment IS NOT NULL AND inv_dt >= DATE '2025-01-01'
),
base AS (
    SELECT taken.*, estimate AS ai, low AS ai_low, high AS ai_high,
           q.lot_nbr IS NOT NULL AS quote_flag, a.lot_nbr IS NOT NULL AS ai_flag
    FROM taken
    LEFT JOIN latest ON lot = taken.lot_nbr
    LEFT JOIN (SELECT lot_nbr, segment FROM taken WHERE quote_gate) q
           ON q.lot_nbr = taken.lot_nbr AND q.segment = taken.segment
    LEFT JOIN (SELECT lot_nbr, segment FROM taken JOIN latest ON lot = lot_nbr WHERE ai_gate) a
           ON a.lot_nbr = taken.lot_nbr AND a.segment = taken.segment
),
details AS (
    SELECT segment, dimension, dimension_rank, period, period_rank, bucket,
           row_number() OVER (PARTITION BY segment, dimension, period ORDER BY bucket NULLS FIRST)::INT AS bucket_rank,
           {metrics('0')}
    FROM (
        SELECT *, CASE ending WHEN 'acv' THEN {ACV_BUCKET} WHEN 'price' THEN {PRICE_BUCKET}
                              WHEN 'title' THEN sales_title_grp_long_desc WHEN 'grade' THEN {GRADE_BUCKET}
                              WHEN 'make' THEN {make_group('lot_make_cd')} WHEN 'loss' THEN loss_type_desc
                              ELSE lot_type_cd END AS bucket
        FROM base JOIN sheet_tables USING (segment) JOIN ({periods_sql(run_date_sql(run_date))}) ON inv_dt BETWEEN start_dt AND end_dt
    )
    GROUP BY segment, dimension, dimension_rank, period, period_rank, bucket
)"""


REPORT_CTES = reports("2026-07-20")


def _detail_report_sql(segment: str, dimension: str) -> str:
    return f"""WITH {REPORT_CTES}
SELECT * EXCLUDE (segment, dimension, dimension_rank, period_rank, bucket_rank) FROM details
WHERE segment = '{segment}' AND dimension = '{dimension}'"""


REPORT_PERIODS = f"SELECT *, (run_date - INTERVAL 13 MONTH)::DATE AS horizon_start FROM ({periods_sql(REQUESTED_DATES)})"
SUMMARY_REPORT = f"WITH {REPORT_CTES} SELECT * EXCLUDE (run_date) FROM summary"
ALL_DETAIL_REPORTS = f"WITH {REPORT_CTES} SELECT * FROM details"

DETAIL_FLEET_ACV = _detail_report_sql("Fleet", "ACV_Bucket")
DETAIL_FLEET_PRICE = _detail_report_sql("Fleet", "Sale_Price_Bucket")
DETAIL_FLEET_TITLE = _detail_report_sql("Fleet", "Title_Type_Bucket")
DETAIL_FLEET_GRADE = _detail_report_sql("Fleet", "AutoGrade_Bucket")
DETAIL_FLEET_LOSS = _detail_report_sql("Fleet", "Loss_Type_Bucket")
DETAIL_FLEET_LOT_TYPE = _detail_report_sql("Fleet", "Lot_Type_Bucket")
DETAIL_INSURANCE_ACV = _detail_report_sql("Insurance", "ACV_Bucket")
DETAIL_INSURANCE_PRICE = _detail_report_sql("Insurance", "Sale_Price_Bucket")
DETAIL_INSURANCE_TITLE = _detail_report_sql("Insurance", "Title_Type_Bucket")
DETAIL_INSURANCE_MAKE = _detail_report_sql("Insurance", "Make_Bucket")
DETAIL_INSURANCE_LOSS = _detail_report_sql("Insurance", "Loss_Type_Bucket")
DETAIL_INSURANCE_LOT_TYPE = _detail_report_sql("Insurance", "Lot_Type_Bucket")

REPORT_SHEET_LAYOUT = f"""WITH {REPORT_CTES},
lines AS (
    SELECT segment, dimension, dimension_rank, period, period_rank, bucket_rank, bucket, units_sold, 'data' AS kind
    FROM details
    UNION ALL BY NAME
    SELECT DISTINCT segment, dimension, dimension_rank, period, period_rank, 0 AS bucket_rank, 'period' AS kind
    FROM details
    UNION ALL BY NAME
    SELECT segment, dimension, dimension_rank, 0 AS period_rank, 'header' AS kind FROM sheet_tables
    UNION ALL BY NAME
    SELECT segment, dimension, dimension_rank, 4 AS period_rank, 'blank' AS kind FROM sheet_tables
)
SELECT segment || ' Detail' AS sheet_name,
       (2 + row_number() OVER (PARTITION BY segment ORDER BY dimension_rank, period_rank, bucket_rank))::INT AS row_nbr,
       kind, dimension, period, bucket, units_sold
FROM lines QUALIFY kind <> 'blank'"""
