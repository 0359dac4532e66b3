"""Command-line interface: ``lotgauge QUERY --data-dir FOLDER [options]`` runs any named query."""

from __future__ import annotations

import argparse
import inspect
import logging
import time
from collections.abc import Sequence
from datetime import UTC, date, datetime
from typing import Any

from lotgauge.catalog import STORE_READERS, named_queries
from lotgauge.session import build_session

_logger = logging.getLogger("lotgauge")


def _query_option_specs() -> dict[str, dict[str, Any]]:
    """Return the argparse settings for each query parameter. A query exposes only the options in its signature."""
    date_spec = {"type": date.fromisoformat, "metavar": "YYYY-MM-DD"}
    return {
        "data_dir": {
            "required": True,
            "help": "folder or URI that holds the input tables, or catalog:DATABASE",
        },
        "output_dir": {
            "required": True,
            "help": "folder or URI to keep the job's tables in, the same for every run",
        },
        "run_date": {
            **date_spec,
            "default": datetime.now(UTC).date(),
            "help": "day to report as of (default: today, UTC)",
        },
        "job_name": {"help": "name to store the snapshots under"},
        "run_dates": {
            **date_spec,
            "nargs": "+",
            "required": True,
            "help": "days to report as of, one run each",
        },
        "keep": {"type": int, "help": "snapshots to keep in the working folder"},
        "publish": {
            "action": argparse.BooleanOptionalAction,
            "help": "publish the snapshot (default: yes)",
        },
        "cutoff": {
            **date_spec,
            "required": True,
            "help": "sales before this day train, and the rest test",
        },
        "cutoffs": {
            **date_spec,
            "nargs": "+",
            "required": True,
            "help": "days on which a new load batch begins",
        },
        "store_uri": {
            "required": True,
            "help": "folder or URI of the store that readers take the reports from",
        },
        "database": {
            "required": True,
            "help": "database of the catalog to keep the tables, views and functions in",
        },
        "rows_per_bucket": {
            "type": int,
            "help": "rows of a fact that one task of a report should get",
        },
        "lot_table": {"required": True, "help": "table or view that holds the sales"},
        "score_table": {
            "required": True,
            "help": "table or view that holds the scorings",
        },
        "sql_run_date": {
            **date_spec,
            "default": None,
            "help": "a further day to report, through the SQL functions",
        },
        "months": {
            **date_spec,
            "nargs": "+",
            "help": "record only the months of these days (default: all)",
        },
        "first_day": {**date_spec, "required": True, "help": "first sale day to count"},
        "last_day": {**date_spec, "required": True, "help": "last sale day to count"},
        "seed": {"type": int, "help": "seed of the random draw"},
    }


def build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(
        prog="lotgauge", description="Measure price estimates against auction sales."
    )
    subparsers = parser.add_subparsers(required=True, metavar="QUERY")
    option_specs = _query_option_specs()
    for name, query in (named_queries() | STORE_READERS).items():
        doc = inspect.getdoc(query)
        subparser = subparsers.add_parser(
            name,
            help=doc.splitlines()[0].replace("%", "%%"),
            description=doc,
            argument_default=argparse.SUPPRESS,
        )
        for parameter in list(inspect.signature(query).parameters)[1:]:
            subparser.add_argument(
                f"--{parameter.replace('_', '-')}", **option_specs[parameter]
            )
        subparser.add_argument(
            "--save",
            metavar="FOLDER",
            help="write the whole result to this new Parquet folder",
        )
        subparser.set_defaults(query=query)
    return parser


def main(argv: Sequence[str] | None = None) -> None:
    args = vars(build_parser().parse_args(argv))
    query = args.pop("query")
    save_path = args.pop("save", None)
    logging.basicConfig(format="%(asctime)s %(levelname)s %(message)s")
    _logger.setLevel(logging.INFO)

    spark = build_session()
    start_time = time.monotonic()
    result_df = query(spark, **args)
    if save_path:
        result_df.write.parquet(save_path)
    else:
        result_df.show(50, truncate=40)
    _logger.info("%s finished in %.1f s", query.__name__, time.monotonic() - start_time)
