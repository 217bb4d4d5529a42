"""Registry of built-in queries by name. Each takes a session and a data folder and returns a DataFrame."""

import inspect
from collections.abc import Callable
from importlib import import_module

from pyspark.sql import DataFrame, SparkSession

JOB_MODULES = (
    "sources.listings",
    "sources.audits",
    "orders.headers",
    "orders.fact",
    "orders.history",
    "orders.dossier",
    "catalog.products",
    "catalog.offers",
    "warehouse.stored",
    "warehouse.upkeep",
    "plans.loads",
    "plans.lookups",
    "streaming.listings",
    "streaming.responses",
    "monitoring.runs",
    "monitoring.audits",
    "reports.sales",
    "reports.fulfilment",
    "reports.customers",
    "reports.sketches",
    "models.baskets",
    "models.predictions",
)


def discover_queries() -> dict[str, Callable[[SparkSession, str], DataFrame]]:
    """Find the functions in ``JOB_MODULES`` that take ``(spark, folder)`` and return a DataFrame."""
    queries = {}
    for module in JOB_MODULES:
        for name, function in inspect.getmembers(
            import_module(f"orderlake.{module}"), inspect.isfunction
        ):
            signature = inspect.signature(function)
            if (
                list(signature.parameters)[:2] == ["spark", "folder"]
                and signature.return_annotation is DataFrame
            ):
                queries[name] = function
    return queries
