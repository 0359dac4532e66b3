"""Parsing of the 'Summary' sheets. Their schema has changed over time, so each is parsed using its own header row."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from lotgauge.functions import labels
from lotgauge.functions.cells import (
    format_alert_line,
    cell,
    exceeds_threshold,
    is_numeric,
    number,
)
from lotgauge.functions.errors import ALERT_THRESHOLD
from lotgauge.functions.gates import SEGMENTS
from lotgauge.functions.periods import PAST_MONTH
from lotgauge.operators import ordered
from lotgauge.operators.joins import skew_aware_join
from lotgauge.plans.archive.listing import is_workbook
from lotgauge.sources.tables import read_table


def headers() -> Column:
    """Return the cells before the first null, which on row 1 are the sheet's headers."""
    cells = F.coalesce("cells", F.array())
    first_null_pos = F.array_position(
        F.array_append(F.transform(cells, lambda text: text.isNull()), True), True
    )
    return F.slice(cells, 1, (first_null_pos - 1).cast("int"))


def is_data_row(header_count: Column) -> Column:
    """Match rows below the header row with a non-null value in the first ``header_count`` cells."""
    return (F.col("row_nbr") > 1) & F.array_max(
        F.slice("cells", 1, header_count)
    ).isNotNull()


def get_summary_rows(sheet_rows: DataFrame, **header_exprs: Column) -> DataFrame:
    """Return all summary rows with ``header_exprs`` evaluated once on each sheet's row 1 (null if it is missing)."""
    rows = sheet_rows.filter(F.col("sheet_name") == labels.SUMMARY_SHEET).drop(
        "sheet_name"
    )
    header_columns = [expr.alias(name) for name, expr in header_exprs.items()]
    return skew_aware_join(
        rows,
        rows.filter("row_nbr = 1").select("file_id", *header_columns),
        "file_id",
        how="left",
    )


def extract_cells_by_label(sheet_rows: DataFrame, **header_labels: str) -> DataFrame:
    """Extract the cell under each label's first exact header match for every summary row (null on row 1)."""
    positions = {
        name: F.array_position("cells", label).cast("int")
        for name, label in header_labels.items()
    }
    cell_columns = [
        F.when(F.col("row_nbr") > 1, cell(F.col(name))).alias(name)
        for name in header_labels
    ]
    return get_summary_rows(sheet_rows, **positions).select(
        "file_id", "row_nbr", *cell_columns
    )


def unpivot_summary_cells(sheet_rows: DataFrame) -> DataFrame:
    """Unpivot summary sheets to one row per data row and header, with the cell's text and numeric value, if any."""
    data_rows = get_summary_rows(sheet_rows, headers=headers()).filter(
        is_data_row(F.array_size("headers"))
    )
    exploded = data_rows.select(
        "file_id", "row_nbr", "cells", F.posexplode("headers").alias("index", "header")
    )
    col_nbr = F.col("index") + 1
    return exploded.select(
        "file_id",
        "row_nbr",
        col_nbr.alias("col_nbr"),
        "header",
        cell(col_nbr).alias("cell_text"),
        number(cell(col_nbr)).alias("cell_number"),
    )


def build_alert_digest(sheet_rows: DataFrame) -> DataFrame:
    """Collect each summary sheet's 'Past Month' alert lines in row order, with a breach flag and count."""
    metric_labels = {
        metric: labels.METRIC_LABELS[metric] for metric in labels.MONITORED_METRICS
    }
    rows = extract_cells_by_label(
        sheet_rows,
        segment=labels.SEGMENT_LABEL,
        period=labels.PERIOD_LABEL,
        **metric_labels,
    )

    def build_alert(text: Column, label: str) -> Column:
        is_breach = (
            (F.col("period") == PAST_MONTH)
            & is_numeric(text)
            & exceeds_threshold(text, ALERT_THRESHOLD)
        )
        return F.when(
            is_breach,
            format_alert_line(F.coalesce("segment", F.lit("None")), F.lit(label), text),
        )

    row_alerts = F.array_compact(
        F.array(
            *(
                build_alert(F.col(metric), label)
                for metric, label in metric_labels.items()
            )
        )
    )
    breaching_rows = F.collect_list(
        F.when(F.size("lines") > 0, F.struct("row_nbr", "lines"))
    )
    sheet_alerts = F.flatten(F.sort_array(breaching_rows)["lines"])
    digest = (
        rows.withColumn("lines", row_alerts)
        .groupBy("file_id")
        .agg(sheet_alerts.alias("lines"))
    )
    return digest.selectExpr(
        "file_id",
        "size(lines) > 0 AS breached",
        "bigint(size(lines)) AS breach_count",
        "lines",
    )


def compare_consecutive_runs(
    report_files: DataFrame, sheet_rows: DataFrame
) -> DataFrame:
    """Compare each workbook's monthly AI mean error with the previous non-null value for the same job and segment."""
    label = labels.METRIC_LABELS["ai_mean_err_pct"]
    rows = extract_cells_by_label(
        sheet_rows,
        segment=labels.SEGMENT_LABEL,
        period=labels.PERIOD_LABEL,
        metric=label,
    )
    monthly_rows = rows.filter(
        F.col("segment").isin(*SEGMENTS) & (F.col("period") == PAST_MONTH)
    )
    metrics = monthly_rows.groupBy("file_id", "segment").agg(
        F.min_by(number(F.col("metric")), "row_nbr").alias("value")
    )
    workbook_metrics = report_files.filter(is_workbook()).join(
        metrics.dropna(subset="value"), "file_id"
    )
    with_previous = ordered.scan_in_blocks(
        workbook_metrics,
        ["job_name", "segment"],
        [F.col("updated_at"), F.col("file_name"), F.col("file_id")],
        F.to_date("updated_at"),
        before=ordered.previous(F.struct("file_id", "value")),
    )
    return with_previous.selectExpr(
        "job_name",
        "file_id",
        "segment",
        "value",
        "before.file_id AS previous_file_id",
        "before.value AS previous_value",
        "value - before.value AS change",
    )


def archive_summary_values(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the cells of all archived summary sheets in long format, regardless of each sheet's schema."""
    return unpivot_summary_cells(read_table(spark, data_dir, "sheet_rows"))


def archive_alert_digest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check every archived summary against the 3% threshold and return its breach flag, count and alert lines."""
    return build_alert_digest(read_table(spark, data_dir, "sheet_rows"))


def archive_run_over_run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the change in each job's published monthly AI error between consecutive workbooks."""
    return compare_consecutive_runs(
        read_table(spark, data_dir, "report_files"),
        read_table(spark, data_dir, "sheet_rows"),
    )
