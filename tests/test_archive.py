"""Tests for reading archived workbooks. The manual edits in these sheets are synthetic."""

import json
from datetime import datetime, timedelta
from pathlib import Path

from lotgauge.functions.labels import METRIC_LABELS
from lotgauge.plans.archive.listing import prune_archive, report_retention
from lotgauge.plans.archive.summary_sheets import (
    archive_alert_digest,
    unpivot_summary_cells,
)
from lotgauge.plans.reports.sheets import to_summary_sheet_rows
from lotgauge.plans.reports.summary import summary_report
from lotgauge.sources.store import Store, StoredTable
from tests.support import make_report_file, make_sheet_rows, values


def read_stored_json(spark, output_dir, name):
    files = Path(Store(spark, output_dir, name).location("all")).glob("*.json")
    return [
        json.loads(line)
        for path in files
        for line in path.read_text(encoding="utf-8").splitlines()
    ]


def test_summary_sheet_round_trips(spark, awkward_dir):
    summary = summary_report(spark, awkward_dir)
    cells = unpivot_summary_cells(to_summary_sheet_rows(summary, 1)).filter(
        "col_nbr > 2"
    )
    expected = {
        (row_nbr, label): row[metric]
        for row_nbr, row in enumerate(summary.collect(), 2)
        for metric, label in METRIC_LABELS.items()
    }
    assert {
        (cell.row_nbr, cell.header): cell.cell_number for cell in cells.collect()
    } == expected


def test_digest_threshold_comparison_is_exact(spark, tables):
    body = [
        ["Past Month", text]
        for text in ("0.03", "-0.0300", "0.030000000000000000001", "4%", "-12")
    ]
    rows = make_sheet_rows(
        1, "Summary", [["period", "AI Mean Error Pct - Cleansed"], *body]
    )
    assert archive_alert_digest(spark, tables(sheet_rows=rows)).first().lines == [
        "None | AI Mean Error Pct - Cleansed: 3.0%",
        "None | AI Mean Error Pct - Cleansed: -1200.0%",
    ]


def test_pruning_is_idempotent_and_does_not_modify_input(spark, tables, output_dir):
    files = [
        make_report_file(
            nbr, f"{nbr}.xlsx", datetime(2026, 1, 1) + timedelta(minutes=25 * nbr)
        )
        for nbr in range(33)
    ]
    data_dir = tables(
        report_files=files,
        sheet_rows=[
            row for nbr in range(34) for row in make_sheet_rows(nbr, "Summary", [[]])
        ],
    )
    original_contents = {path: path.read_bytes() for path in Path(data_dir).glob("*/*")}
    assert values(
        report_retention(spark, data_dir, output_dir).filter("action = 'delete'"),
        "file_id",
    ) == [0, 1, 2]

    pruned_dfs = [
        StoredTable(spark, output_dir, f"pruned/{name}").read()
        for name in ("report_files", "sheet_rows")
    ]
    assert [values(df, "file_id") for df in pruned_dfs] == [
        list(range(3, 33)),
        list(range(3, 34)),
    ]
    assert (
        values(prune_archive(*pruned_dfs, output_dir), "action", "rows_left")
        == [("keep", 1)] * 30
    )
    assert {
        path: path.read_bytes() for path in Path(data_dir).glob("*/*")
    } == original_contents
