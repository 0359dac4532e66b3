"""DuckDB SQL equivalents of the job outputs."""

from lotgauge.plans.archive.sql import format_percent_sql
from lotgauge.plans.reports.sql import (
    REPORT_CTES,
    REQUESTED_DATES,
    run_date_sql,
    reports,
    summaries_sql,
)
from lotgauge.plans.sql import FACT_CTES, MERGE_CTES, enriched_sales_sql


def published_rows_sql(run_date: str) -> str:
    return f"""WITH {reports(run_date)}
SELECT DATE '{run_date}' AS run_date, * EXCLUDE (dimension_rank, period_rank, bucket_rank, quote_units, ai_units)
FROM details
UNION ALL BY NAME
SELECT * EXCLUDE (quote_units, ai_units), 'Summary' AS dimension FROM summary"""


WEEKLY_REPORT_JOB = published_rows_sql("2026-07-20")

PUBLISH_TO_STORE_JOB = f"""WITH {REPORT_CTES}
SELECT DATE '2026-07-20' AS run_date, 'detail_' || lower(segment) || '_' || ending AS report,
       count(units_sold) AS report_rows
FROM sheet_tables LEFT JOIN details USING (segment, dimension) GROUP BY ALL
UNION ALL
SELECT DATE '2026-07-20', 'summary_report', count(*) FROM summary"""

REPORT_CSV_EXPORT = f"SELECT * EXCLUDE (run_date) FROM ({WEEKLY_REPORT_JOB})"

ON_DEMAND_REPORT_JOB = f"""WITH {reports('2026-03-01')}
SELECT 'adhoc_2026-03-01' AS snapshot, 'detail_' || lower(segment) || '_' || ending AS report,
       count(units_sold) AS row_count, coalesce(sum(units_sold), 0)::BIGINT AS units_total
FROM sheet_tables LEFT JOIN details USING (segment, dimension) GROUP BY ALL
UNION ALL
SELECT 'adhoc_2026-03-01', 'summary_report', count(*), coalesce(sum(units_sold), 0)::BIGINT FROM summary"""

THRESHOLD_ALERT_JOB = f"""WITH {REPORT_CTES}
SELECT run_date, segment, metric, value,
       segment || ' | ' || metric || ': ' || {format_percent_sql('value::DECIMAL(38, 4)::VARCHAR')} AS message,
       count(*) OVER () AS breach_count
FROM summary, LATERAL (VALUES ('Quote Mean Error Pct - Cleansed', quote_mean_err_pct),
                              ('AI Mean Error Pct - Cleansed', ai_mean_err_pct)) AS watched(metric, value)
WHERE period = 'Past Month' AND abs(value::DECIMAL(38, 4)) > 0.03"""

REPORT_RERUN_JOB = f"""WITH {FACT_CTES}, {MERGE_CTES}, corrected AS ({enriched_sales_sql('merged')})
SELECT * EXCLUDE (quote_units, ai_units)
FROM (({summaries_sql(run_date_sql('2026-07-13'))}) UNION ALL ({summaries_sql(run_date_sql('2026-07-20'), sales='corrected')}))"""

SUMMARY_BACKFILL_JOB = f"WITH {FACT_CTES} {summaries_sql(REQUESTED_DATES, scoring_counts='crt_dt::DATE <= run_date')}"

CORRECTED_SUMMARY_JOB = f"""WITH {FACT_CTES}, {MERGE_CTES}, corrected AS ({enriched_sales_sql('merged')})
{summaries_sql(run_date_sql('2026-07-20'), sales='corrected')}"""
