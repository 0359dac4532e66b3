"""DuckDB SQL implementations of the archive queries."""

from lotgauge.plans.sql import ascii_lower_sql


def _is_numeric_sql(text: str) -> str:
    return rf"regexp_full_match({text}, '-?[0-9]+(\.[0-9]+)?')"


def _parse_number_sql(text: str) -> str:
    return f"CASE WHEN {_is_numeric_sql(text)} THEN try_cast({text} AS DOUBLE) END"


def _abs_decimal_sql(text: str) -> str:
    return f"abs(try_cast({text} AS DECIMAL(30, 14)))"


def _round_half_even_sql(value: str) -> str:
    return f"(round({value}) - ({value} % 2 = 0.5)::INT)::BIGINT"


def _sign_prefix_sql(text: str) -> str:
    return f"if(starts_with({text}, '-'), '-', '')"


def format_percent_sql(text: str, factor: int = 100) -> str:
    tenths = _round_half_even_sql(f"({_abs_decimal_sql(text)} * {factor * 10})")
    return (
        f"{_sign_prefix_sql(text)} || ({tenths} // 10) || '.' || ({tenths} % 10) || '%'"
    )


def _newest(predicate: str) -> str:
    return f"""
    SELECT job_name, coalesce(workbooks, 0) AS workbooks, file_id, file_name, updated_at
    FROM (SELECT DISTINCT job_name FROM report_files)
    LEFT JOIN (
        SELECT *, count(*) OVER (PARTITION BY job_name) AS workbooks FROM report_files WHERE {predicate}
        QUALIFY row_number() OVER (PARTITION BY job_name ORDER BY updated_at DESC, file_name, file_id) = 1
    ) USING (job_name)"""


def _header_position_sql(substring: str) -> str:
    return f"list_position([contains({ascii_lower_sql('h')}, {substring}) FOR h IN headers], true)"


def _key_matches_sql(position: str, expected: str) -> str:
    normalized_cell = ascii_lower_sql(f"trim(cells[{position}], ' ')")
    return f"({position} IS NULL OR {normalized_cell} = lower({expected}))"


_METRIC_CELL_POSITIONS = {
    "units": 3,
    "quote_asp": 6,
    "quote_mean_err_pct": 8,
    "quote_mape": 10,
    "ai_asp": 11,
    "ai_mean_err_pct": 13,
    "ai_mape": 15,
}
_PERIODS = "['Past Week', 'Past Month', 'Trailing 3 Months']"

_SUMMARY_SHEET_CTES = """
summary_sheets AS (
    SELECT file_id, top_row, top_row[:list_position([c IS NULL FOR c IN top_row] || [true], true) - 1] AS headers
    FROM (SELECT file_id, any_value(cells) FILTER (row_nbr = 1) AS top_row
          FROM sheet_rows WHERE sheet_name = 'Summary' GROUP BY file_id)
),
later_rows AS (SELECT * FROM sheet_rows JOIN summary_sheets USING (file_id)
    WHERE sheet_name = 'Summary' AND row_nbr > 1),
data_rows AS (SELECT * FROM later_rows WHERE list_count(cells[:len(headers)]) > 0)"""

_KPI_CARD_CTES = f"""{_SUMMARY_SHEET_CTES},
views AS (SELECT * FROM unnest(['Fleet', 'Insurance']) s(segment), unnest({_PERIODS}) p(period)),
card_specs AS (
    SELECT * FROM (VALUES (1, 'Units Sold', NULL), (2, 'ASP - Quote', 'quote'), (3, 'ASP - AI', 'ai'),
                          (4, 'Quote Mean Error Pct', 'quote'), (5, 'AI Mean Error Pct', 'ai'),
                          (6, 'Quote MAE', 'quote'), (7, 'AI MAE', 'ai'),
                          (8, 'Quote MAPE', 'quote'), (9, 'AI MAPE', 'ai')) AS specs(card_nbr, label, family)
),
matched AS (
    SELECT file_id, segment, period, cells
    FROM (SELECT *, coalesce({_header_position_sql("'breakout'")}, {_header_position_sql("'segment'")}) AS segment_at,
                 {_header_position_sql("'period'")} AS period_at FROM data_rows), views
    WHERE {_key_matches_sql('segment_at', 'segment')} AND {_key_matches_sql('period_at', 'period')}
    QUALIFY row_number() OVER (PARTITION BY file_id, segment, period ORDER BY row_nbr) = 1
),
cards AS (
    SELECT file_id, segment, period, card_nbr, label, family,
           CASE WHEN shown IS NULL THEN chr(8212)
                WHEN NOT {_is_numeric_sql('shown')} THEN shown
                WHEN card_nbr IN (4, 5, 8, 9) AND {_abs_decimal_sql('shown')} <= 1.5 THEN {format_percent_sql('shown')}
                WHEN card_nbr IN (4, 5, 8, 9) THEN {format_percent_sql('shown', 1)}
                ELSE if(card_nbr = 1, '', '$') || {_sign_prefix_sql('shown')} || format('{{:,}}',
                    {_round_half_even_sql(_abs_decimal_sql('shown'))})
           END AS display
    FROM (SELECT *, cells[{_header_position_sql('lower(label)')}] AS shown
          FROM (SELECT * FROM summary_sheets, views, card_specs) LEFT JOIN matched USING (file_id, segment, period))
)"""

_DETAIL_SHEET_CTES = f"""
marked AS (
    SELECT file_id, split_part(sheet_name, ' ', 1) AS segment, row_nbr, cells,
           coalesce(cells[1] IS NULL AND trim(cells[2], ' ') IN ('ACV_Bucket', 'Sale_Price_Bucket', 'Title_Type_Bucket',
                    'AutoGrade_Bucket', 'Make_Bucket', 'Loss_Type_Bucket', 'Lot_Type_Bucket'), false) AS is_header,
           cells[1] IS NOT NULL AND cells[2] IS NULL AS is_period
    FROM sheet_rows WHERE sheet_name IN ('Fleet Detail', 'Insurance Detail') AND row_nbr >= 3
),
last_tables AS (
    SELECT file_id, segment, trim(cells[2], ' ') AS dimension, max(row_nbr) AS header_row
    FROM marked WHERE is_header GROUP BY ALL
),
in_tables AS (
    SELECT *, last_value(CASE WHEN is_period THEN cells[1] END IGNORE NULLS)
                  OVER (PARTITION BY file_id, segment, header_row ORDER BY row_nbr) AS period
    FROM (SELECT *, max(row_nbr) FILTER (is_header) OVER (PARTITION BY file_id, segment ORDER BY row_nbr) AS header_row
          FROM marked)
    JOIN last_tables USING (file_id, segment, header_row)
),
table_data AS (SELECT * FROM in_tables WHERE period IS NOT NULL AND cells[2] IS NOT NULL),
detail_rows AS (
    SELECT file_id, segment, row_nbr, dimension, period, cells[2] AS bucket,
           {', '.join(f"{_parse_number_sql(f'cells[{position}]')} AS {name}" for name, position in _METRIC_CELL_POSITIONS.items())}
    FROM table_data
),
charts AS (
    SELECT file_id, segment, dimension, period, list(bucket ORDER BY row_nbr) AS labels,
           list(quote_mean_err_pct * 100 ORDER BY row_nbr) AS quote_mean_err_pct,
           list(ai_mean_err_pct * 100 ORDER BY row_nbr) AS ai_mean_err_pct,
           list(quote_mape * 100 ORDER BY row_nbr) AS quote_mape, list(ai_mape * 100 ORDER BY row_nbr) AS ai_mape,
           list(units ORDER BY row_nbr) AS units, list(quote_asp ORDER BY row_nbr) AS quote_asp,
           list(ai_asp ORDER BY row_nbr) AS ai_asp
    FROM detail_rows WHERE list_contains({_PERIODS}, period) GROUP BY file_id, segment, dimension, period
)"""

LATEST_REPORT_FILE = _newest("ends_with(file_name, '.xlsx')")

LATEST_OPENABLE_WORKBOOK = _newest(
    "file_name ILIKE '%.xlsx' AND file_name NOT LIKE '~$%' AND file_name NOT LIKE '%/%'"
)

REPORT_RETENTION = """
SELECT file_id, job_name, age_rank,
       CASE WHEN age_rank IS NULL THEN 'ignore' WHEN age_rank <= 30 THEN 'keep' ELSE 'delete' END AS action,
       CASE WHEN age_rank > 30 THEN 0 ELSE (SELECT count(*) FROM sheet_rows s WHERE s.file_id = f.file_id)
           END AS rows_left
FROM report_files f
LEFT JOIN (
    SELECT file_id,
           row_number() OVER (PARTITION BY job_name ORDER BY updated_at DESC, file_name, file_id)::INT AS age_rank
    FROM report_files WHERE ends_with(file_name, 'xlsx')
) USING (file_id)"""

ARCHIVE_SUMMARY_VALUES = f"""WITH {_SUMMARY_SHEET_CTES}
SELECT file_id, row_nbr, col_nbr::INT AS col_nbr, headers[col_nbr] AS header, cells[col_nbr] AS cell_text,
       {_parse_number_sql('cells[col_nbr]')} AS cell_number
FROM (SELECT *, generate_subscripts(headers, 1) AS col_nbr FROM data_rows)"""

ARCHIVE_ALERT_DIGEST = f"""WITH {_SUMMARY_SHEET_CTES},
watched AS (
    SELECT *, cells[list_position(top_row, metric)] AS shown
    FROM later_rows,
        (VALUES (1, 'Quote Mean Error Pct - Cleansed'), (2, 'AI Mean Error Pct - Cleansed')) AS m(place, metric)
    WHERE cells[list_position(top_row, 'period')] = 'Past Month'
),
breaches AS (
    SELECT file_id, list(coalesce(cells[list_position(top_row, 'breakout')], 'None') || ' | ' || metric || ': '
                         || {format_percent_sql('shown')} ORDER BY row_nbr, place) AS found
    FROM watched WHERE {_is_numeric_sql('shown')} AND {_abs_decimal_sql('shown')} > 0.03 GROUP BY file_id
)
SELECT file_id, found IS NOT NULL AS breached, coalesce(len(found), 0) AS breach_count, coalesce(found, []) AS lines
FROM summary_sheets LEFT JOIN breaches USING (file_id)"""

ARCHIVE_RUN_OVER_RUN = f"""WITH {_SUMMARY_SHEET_CTES},
monthly AS (
    SELECT file_id, cells[list_position(top_row, 'breakout')] AS segment,
           {_parse_number_sql("cells[list_position(top_row, 'AI Mean Error Pct - Cleansed')]")} AS value
    FROM later_rows WHERE cells[list_position(top_row, 'period')] = 'Past Month' AND segment IN ('Fleet', 'Insurance')
    QUALIFY row_number() OVER (PARTITION BY file_id, segment ORDER BY row_nbr) = 1
)
SELECT job_name, file_id, segment, value, lag(file_id) OVER runs AS previous_file_id,
       lag(value) OVER runs AS previous_value, value - lag(value) OVER runs AS change
FROM monthly JOIN report_files USING (file_id) WHERE value IS NOT NULL AND ends_with(file_name, '.xlsx')
WINDOW runs AS (PARTITION BY job_name, segment ORDER BY updated_at, file_name, file_id)"""

ARCHIVE_DETAIL_ROWS = f"WITH {_DETAIL_SHEET_CTES} SELECT * FROM detail_rows"

CHART_SERIES = f"WITH {_DETAIL_SHEET_CTES} SELECT * FROM charts"

DRILLDOWN_CATALOG = f"""WITH {_DETAIL_SHEET_CTES},
listed AS (
    SELECT *, unnest({_PERIODS}) AS period, unnest([-3, -2, -1]) AS place FROM last_tables
    UNION ALL
    SELECT file_id, segment, dimension, header_row, period, min(row_nbr)
    FROM in_tables WHERE is_period AND NOT list_contains({_PERIODS}, period) GROUP BY ALL
)
SELECT file_id, segment, dimension, header_row, list(period ORDER BY place) AS periods,
       list(coalesce(row_count, 0) ORDER BY place) AS row_counts
FROM listed
LEFT JOIN (SELECT file_id, segment, dimension, period, count(*) AS row_count FROM detail_rows GROUP BY ALL)
    USING (file_id, segment, dimension, period)
GROUP BY file_id, segment, dimension, header_row"""

DRILLDOWN_ROWS = f"""WITH {_DETAIL_SHEET_CTES}
SELECT file_id, segment, dimension, period, row_nbr, cells[2] AS bucket,
       {', '.join(f'cells[{position}] AS {name}' for name, position in _METRIC_CELL_POSITIONS.items())},
       list_where({list(_METRIC_CELL_POSITIONS)},
                  [{_is_numeric_sql('cells[p]')} IS FALSE FOR p IN {list(_METRIC_CELL_POSITIONS.values())}]) AS unreadable
FROM table_data"""

KPI_CARDS = f"WITH {_KPI_CARD_CTES} SELECT * FROM cards"

DASHBOARD_REFRESH_JOB = f"""WITH {_KPI_CARD_CTES}, {_DETAIL_SHEET_CTES}
SELECT job_name, segment, period, file_name, coalesce(kpis, [chr(8212) FOR i IN range(9)]) AS kpis,
       coalesce(dimensions, []) AS dimensions, coalesce(points, 0)::BIGINT AS points
FROM (SELECT * FROM ({LATEST_REPORT_FILE}), views WHERE workbooks > 0)
LEFT JOIN (SELECT file_id, segment, period, list(display ORDER BY card_nbr) AS kpis FROM cards GROUP BY ALL)
    USING (file_id, segment, period)
LEFT JOIN (SELECT file_id, segment, period, list(dimension ORDER BY dimension) AS dimensions, sum(len(labels)) AS points
           FROM charts GROUP BY ALL) USING (file_id, segment, period)"""
