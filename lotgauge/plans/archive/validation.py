"""Detail sheet validation: detect rows that the dashboard would silently drop, misclassify or chart twice."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lotgauge.functions.cells import cell
from lotgauge.functions.labels import METRIC_LABELS, METRIC_POSITIONS
from lotgauge.functions.periods import PERIOD_NAMES
from lotgauge.operators import ordered
from lotgauge.operators.joins import skew_aware_join
from lotgauge.plans.archive.detail_sheets import TABLE_KEYS, body_rows, scan_sheets
from lotgauge.sources.scratch import TRIAL_RUN, materialize, resolve_output_dir
from lotgauge.sources.store import StoredTable
from lotgauge.sources.tables import read_table


def findings(sheet_rows: DataFrame) -> DataFrame:
    """Return each invalid row that has values, with its first failed check (``problem``), ``charted`` flag and cells."""
    kind, period = F.col("kind"), F.col("period")
    has_values = F.size(F.array_compact("cells")) > cell(1).isNotNull().cast("int")
    # The dashboard parses an unrecognized table's header as data, along with the rows below it.
    has_metric_labels = (
        cell(METRIC_POSITIONS["units_sold"]) == METRIC_LABELS["units_sold"]
    )
    is_unknown_table = F.when(kind == "header", False).when(has_metric_labels, True)
    header = F.when(
        kind == "header", F.struct("row_nbr", F.trim("bucket").alias("dimension"))
    )
    scanned_rows = scan_sheets(
        body_rows(sheet_rows).filter(has_values | period.isNotNull()),
        header=ordered.previous(header),
        section=ordered.previous(F.when(kind != "data", F.struct("period"))),
        after_foreign=ordered.previous(is_unknown_table),
    )
    rows = materialize(
        scanned_rows.filter(has_values).select(
            *(
                "file_id",
                "segment",
                "row_nbr",
                "kind",
                "bucket",
                "cells",
                "section.period",
            ),
            F.coalesce(header, "header")["row_nbr"].alias("header_row"),
            F.coalesce(header, "header")["dimension"].alias("dimension"),
            F.coalesce(is_unknown_table, "after_foreign").alias("is_foreign"),
        )
    )

    bucket_keys = ["file_id", "segment", "header_row", "period", "bucket"]
    last_headers = (
        rows.filter(kind == "header")
        .groupBy(*TABLE_KEYS)
        .agg(F.max("row_nbr").alias("last_header_row"))
    )
    first_bucket_rows = (
        rows.filter(kind == "data")
        .groupBy(*bucket_keys)
        .agg(F.min("row_nbr").alias("first_row"))
    )
    candidate_rows = skew_aware_join(
        rows.filter(~kind.eqNullSafe("header")), last_headers, *TABLE_KEYS, how="left"
    )
    in_last_table = F.expr("header_row = last_header_row")
    is_known_period = period.isin(*PERIOD_NAMES)
    problem = (
        F.when(F.isnull("header_row"), "no_table")
        .when(~in_last_table, "replaced_table")
        .when(F.isnull("bucket"), "no_bucket")
        .when(F.col("is_foreign"), "unknown_table")
        .when(period.isNull(), "no_period")
        .when(~is_known_period, "unknown_period")
        .when(F.expr("first_row < row_nbr"), "repeated_bucket")
    )
    is_charted = ((kind == "data") & in_last_table & is_known_period).eqNullSafe(True)
    flagged_rows = skew_aware_join(
        candidate_rows, first_bucket_rows, *bucket_keys, how="left"
    ).withColumns({"problem": problem, "charted": is_charted})
    return flagged_rows.dropna(subset="problem").select(
        "file_id",
        "segment",
        "row_nbr",
        "dimension",
        "bucket",
        "problem",
        "charted",
        "cells",
    )


def workbook_validation_job(
    spark: SparkSession, data_dir: str, output_dir: str = TRIAL_RUN
) -> DataFrame:
    """Validate every archived detail sheet, write the invalid rows and return them without their raw cells."""
    findings_table = StoredTable(
        spark, resolve_output_dir(spark, output_dir), "workbook_findings"
    )
    findings_table.replace(findings(read_table(spark, data_dir, "sheet_rows")))
    return findings_table.read().drop("cells")
