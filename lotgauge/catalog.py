"""Registry of named queries: the public functions in ``plans`` and ``streaming`` that take ``(spark, data_dir)``."""

from __future__ import annotations

import importlib
import inspect
import pkgutil
from collections.abc import Callable

from pyspark.sql import DataFrame

from lotgauge import plans, streaming
from lotgauge.plans.jobs.handover import newest_snapshot
from lotgauge.plans.warehouse.bucket_ledger import ledger_bucket_units
from lotgauge.plans.warehouse.drill import alerted_sales
from lotgauge.plans.warehouse.ledger import ledger_units
from lotgauge.plans.warehouse.reports import table_reports

# Commands that read a job's stored output and therefore need no data directory.
STORE_READERS = {
    reader.__name__: reader
    for reader in (
        table_reports,
        alerted_sales,
        newest_snapshot,
        ledger_units,
        ledger_bucket_units,
    )
}


def named_queries() -> dict[str, Callable[..., DataFrame]]:
    """Discover the query functions and return them keyed by name, in module order."""
    queries = {}
    for package in (plans, streaming):
        for module_info in pkgutil.walk_packages(
            package.__path__, f"{package.__name__}."
        ):
            for name, member in vars(importlib.import_module(module_info.name)).items():
                defined_in_module = (
                    inspect.isfunction(member) and member.__module__ == module_info.name
                )
                if defined_in_module and list(inspect.signature(member).parameters)[
                    :2
                ] == ["spark", "data_dir"]:
                    queries[name] = member
    return queries
