"""Sheet names and column labels used in workbooks."""

from lotgauge.functions.gates import SEGMENTS

SUMMARY_SHEET = "Summary"
DETAIL_SHEETS = {segment: f"{segment} Detail" for segment in SEGMENTS}

# A detail sheet starts with two title rows.
FIRST_TABLE_ROW = 3

SEGMENT_LABEL, PERIOD_LABEL = "breakout", "period"

# Published metrics in sheet order. They follow two key columns on both the summary and detail sheets.
METRIC_LABELS = {
    "units_sold": "Units Sold",
    "quote_coverage": "% Sold with Quote Cleansed",
    "ai_coverage": "% Sold with AI Cleansed",
    "quote_asp": "ASP - Quote Cleansed",
    "quote_avg": "Avg Quote - Cleansed",
    "quote_mean_err_pct": "Quote Mean Error Pct - Cleansed",
    "quote_mae": "Quote MAE - Cleansed",
    "quote_mape": "Quote MAPE - Cleansed",
    "ai_asp": "ASP - AI Cleansed",
    "ai_avg": "Avg AI - Cleansed",
    "ai_mean_err_pct": "AI Mean Error Pct - Cleansed",
    "ai_mae": "AI MAE - Cleansed",
    "ai_mape": "AI MAPE - Cleansed",
    "ai_low_avg": "Avg AI Low - Cleansed",
    "ai_low_mean_err_pct": "AI Low Mean Error Pct - Cleansed",
    "ai_low_mae": "AI Low MAE - Cleansed",
    "ai_low_mape": "AI Low MAPE - Cleansed",
    "ai_high_avg": "Avg AI High - Cleansed",
    "ai_high_mean_err_pct": "AI High Mean Error Pct - Cleansed",
    "ai_high_mae": "AI High MAE - Cleansed",
    "ai_high_mape": "AI High MAPE - Cleansed",
}
METRIC_POSITIONS = {
    metric: position for position, metric in enumerate(METRIC_LABELS, start=3)
}

# Metrics monitored by the threshold alert, in the order they appear in the alert.
MONITORED_METRICS = ("quote_mean_err_pct", "ai_mean_err_pct")
