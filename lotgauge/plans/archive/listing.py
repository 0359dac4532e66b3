"""Latest-workbook lookup and retention policy for the archive's file listing."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from lotgauge.functions.periods import age
from lotgauge.functions.text import ascii_lower
from lotgauge.operators import ordered
from lotgauge.operators.joins import skew_aware_join
from lotgauge.sources.scratch import TRIAL_RUN, materialize, resolve_output_dir
from lotgauge.sources.store import StoredTable
from lotgauge.sources.tables import read_table

MAX_RETAINED_WORKBOOKS = 30


def is_workbook() -> Column:
    """Match files the store treats as workbooks: any name ending in '.xlsx' (case-sensitive)."""
    return F.col("file_name").endswith(".xlsx")


def is_openable_workbook() -> Column:
    """Match workbooks in a shared folder: '.xlsx' (case-insensitive), excluding lock files and subfolders."""
    file_name = F.col("file_name")
    return (
        ascii_lower(file_name).endswith(".xlsx")
        & ~file_name.startswith("~$")
        & ~file_name.contains("/")
    )


def _recency_order() -> list[Column]:
    return [age(F.col("updated_at")), F.col("file_name"), F.col("file_id")]


def get_latest_workbooks(report_files: DataFrame, predicate: Column) -> DataFrame:
    """Return each job's count of files matching ``predicate`` and its latest match, or null file columns if none."""
    latest_file = F.min(F.when(predicate, F.struct(*_recency_order(), "updated_at")))
    jobs = report_files.groupBy("job_name").agg(
        F.count_if(predicate).alias("workbooks"), latest_file.alias("newest")
    )
    return jobs.select(
        "job_name",
        "workbooks",
        "newest.file_id",
        "newest.file_name",
        "newest.updated_at",
    )


def build_retention_plan(
    report_files: DataFrame, max_retained: int = MAX_RETAINED_WORKBOOKS
) -> DataFrame:
    """Add each file's ``age_rank`` within its job and its retention ``action``: 'keep', 'delete' or 'ignore'."""
    in_scope = F.col("file_name").endswith("xlsx")
    workbooks = report_files.filter(in_scope)
    ranked = ordered.scan_in_ranges(
        workbooks, ["job_name"], _recency_order(), age_rank=ordered.rank()
    )
    age_rank = F.col("age_rank")
    action = (
        F.when(age_rank <= max_retained, "keep")
        .when(age_rank > max_retained, "delete")
        .otherwise("ignore")
    )
    all_files = ranked.unionByName(
        report_files.filter(~in_scope), allowMissingColumns=True
    )
    return all_files.withColumns({"action": action, "age_rank": age_rank.cast("int")})


def prune_archive(
    report_files: DataFrame,
    sheet_rows: DataFrame,
    output_dir: str,
    max_retained: int = MAX_RETAINED_WORKBOOKS,
) -> DataFrame:
    """Write both tables without expired workbooks and return each file's retention ``action`` and ``rows_left``."""
    spark = report_files.sparkSession
    pruned_listing = StoredTable(spark, output_dir, "pruned/report_files")
    pruned_rows = StoredTable(spark, output_dir, "pruned/sheet_rows")
    retention_plan = materialize(build_retention_plan(report_files, max_retained))
    expired_ids = retention_plan.filter("action = 'delete'").select("file_id")
    # Write the listing first so it never references a workbook whose rows have been deleted.
    pruned_listing.replace(
        retention_plan.filter("action <> 'delete'").select(*report_files.columns)
    )
    pruned_rows.replace(
        skew_aware_join(sheet_rows, expired_ids, "file_id", how="left_anti")
    )

    row_counts = (
        pruned_rows.read().groupBy("file_id").agg(F.count("*").alias("rows_left"))
    )
    summary = retention_plan.select("file_id", "job_name", "age_rank", "action").join(
        row_counts, "file_id", "left"
    )
    return summary.fillna({"rows_left": 0})


def latest_report_file(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each report job's most recently updated workbook."""
    return get_latest_workbooks(
        read_table(spark, data_dir, "report_files"), is_workbook()
    )


def latest_openable_workbook(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each report job's latest workbook, excluding lock files and files in subfolders."""
    return get_latest_workbooks(
        read_table(spark, data_dir, "report_files"), is_openable_workbook()
    )


def report_retention(
    spark: SparkSession, data_dir: str, output_dir: str = TRIAL_RUN
) -> DataFrame:
    """Write a copy of the archive retaining each job's 30 latest workbooks and return the action taken per file."""
    report_files = read_table(spark, data_dir, "report_files")
    sheet_rows = read_table(spark, data_dir, "sheet_rows")
    return prune_archive(
        report_files, sheet_rows, resolve_output_dir(spark, output_dir)
    )
