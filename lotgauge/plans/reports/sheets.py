"""Format the reports in the sheet layout that readers and the dashboard expect."""

from __future__ import annotations

from datetime import date

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from lotgauge.functions import labels
from lotgauge.functions.buckets import SEGMENT_DIMENSIONS
from lotgauge.functions.cells import number_cell
from lotgauge.functions.gates import select_by_segment
from lotgauge.functions.periods import DEFAULT_RUN_DATE, period_rank
from lotgauge.operators.metrics import PUBLISHED_METRICS
from lotgauge.operators.reshape import create_local_df
from lotgauge.plans.reports.details import build_all_details_from_source
from lotgauge.sources.scratch import TRIAL_RUN, materialize, resolve_output_dir
from lotgauge.sources.store import StoredTable


def build_sheet_layout(details: DataFrame) -> DataFrame:
    """Assign each ``build_all_details`` row a position on its segment's sheet, and add header and period rows.

    Each sheet stacks six tables separated by blank rows. A table always has a header row, even when empty. Each
    period with data adds a period row followed by its data rows. The ``kind`` column identifies the row type.
    """
    header_rows = [
        (segment, dimension.name, rank)
        for segment, dimensions in SEGMENT_DIMENSIONS.items()
        for rank, dimension in enumerate(dimensions, start=1)
    ]
    headers = create_local_df(
        details.sparkSession,
        header_rows,
        "segment string, dimension string, dimension_rank int",
    )
    is_header = F.isnull("period")
    is_first_in_period = F.col("bucket_rank") == 1
    # Reserve an extra row above each header for the blank row, and above each period's data for the period row.
    row_span = F.when(is_header | is_first_in_period, 2).otherwise(1)
    # Window partitions stay small: each holds one sheet, aggregated by bucket and period, regardless of sales volume.
    sheet_window = Window.partitionBy("segment").orderBy(
        "dimension_rank", "period_rank", "bucket_rank"
    )
    positioned_rows = details.unionByName(headers, allowMissingColumns=True).withColumn(
        "bottom", labels.FIRST_TABLE_ROW - 2 + F.sum(row_span).over(sheet_window)
    )
    row_kinds = (
        F.when(is_header, F.lit(["header"]))
        .when(is_first_in_period, F.lit(["period", "data"]))
        .otherwise(F.lit(["data"]))
    )
    sheet_name = select_by_segment(
        {segment: F.lit(name) for segment, name in labels.DETAIL_SHEETS.items()}
    )
    return positioned_rows.select(
        "*", sheet_name.alias("sheet_name"), F.explode(row_kinds).alias("kind")
    ).selectExpr(
        "sheet_name",
        "int(if(kind = 'period', bottom - 1, bottom)) AS row_nbr",
        "kind",
        "dimension",
        "period",
        *(
            f"CASE WHEN kind = 'data' THEN {name} END AS {name}"
            for name in ("bucket", *PUBLISHED_METRICS)
        ),
    )


def to_detail_sheet_rows(layout: DataFrame, file_id: int) -> DataFrame:
    """Convert the output of ``build_sheet_layout`` to the ``sheet_rows`` schema. Null metrics become empty cells."""
    empty_cell = F.lit(None).cast("string")
    cells = (
        F.when(
            F.col("kind") == "header",
            F.concat(F.array(empty_cell, "dimension"), _metric_labels()),
        )
        .when(F.col("kind") == "period", F.array("period"))
        .otherwise(F.concat(F.array(empty_cell, "bucket"), _metric_cells()))
    )
    return layout.select(
        _file_id_column(file_id), "sheet_name", "row_nbr", cells.alias("cells")
    )


def to_summary_sheet_rows(summary: DataFrame, file_id: int) -> DataFrame:
    """Convert a summary report (at most six rows) to the ``sheet_rows`` schema."""
    sheet_columns = [
        _file_id_column(file_id),
        F.lit(labels.SUMMARY_SHEET).alias("sheet_name"),
    ]
    header_cells = F.concat(
        F.lit([labels.SEGMENT_LABEL, labels.PERIOD_LABEL]), _metric_labels()
    )
    row_cells = F.concat(F.array("segment", "period"), _metric_cells())
    rows = F.sort_array(
        F.collect_list(
            F.struct("segment", period_rank("period"), row_cells.alias("cells"))
        )
    )
    numbered_rows = summary.agg(
        F.concat(F.array(header_cells), rows["cells"]).alias("rows")
    ).select(F.posexplode("rows"))
    return numbered_rows.select(
        *sheet_columns, (F.col("pos") + 1).alias("row_nbr"), F.col("col").alias("cells")
    )


def dated_file_id(run_date: date) -> int:
    """Return the ``file_id`` for a run's sheets: the run date as an integer, such as 20260720."""
    return int(f"{run_date:%Y%m%d}")


def _file_id_column(file_id: int) -> Column:
    return F.lit(file_id).cast("bigint").alias("file_id")


def _metric_labels() -> Column:
    return F.lit(list(labels.METRIC_LABELS.values()))


def _metric_cells() -> Column:
    return F.transform(F.array(*labels.METRIC_LABELS), number_cell)


def report_sheet_layout(
    spark: SparkSession,
    data_dir: str,
    run_date: date = DEFAULT_RUN_DATE,
    output_dir: str = TRIAL_RUN,
) -> DataFrame:
    """Export the detail reports to ``<output>/sheet_rows`` as two sheets of stacked tables, and return the layout."""
    layout = materialize(
        build_sheet_layout(build_all_details_from_source(spark, data_dir, run_date))
    )
    export_table = StoredTable(
        spark, resolve_output_dir(spark, output_dir), "sheet_rows"
    )
    export_table.put(
        to_detail_sheet_rows(layout, dated_file_id(run_date)), str(run_date)
    )
    return layout.select(
        "sheet_name", "row_nbr", "kind", "dimension", "period", "bucket", "units_sold"
    )
