"""Registry for looking up the queries of all areas by name."""

import importlib
import inspect
from collections.abc import Callable
from types import ModuleType

from pyspark.sql import DataFrame, SparkSession

AREAS = (
    "sheets",
    "order_files",
    "loading",
    "lifecycle",
    "integrity",
    "maintenance",
    "analytics",
    "models",
)

Query = Callable[[SparkSession, str], DataFrame]


def discover_queries() -> dict[str, Query]:
    """Import each area's ``queries`` module and return all queries, keyed by name."""
    modules = [
        importlib.import_module(f"scoopflow.plans.{area}.queries") for area in AREAS
    ]
    return {
        name: query
        for module in modules
        for name, query in get_module_queries(module).items()
    }


def get_module_queries(module: ModuleType) -> dict[str, Query]:
    """Return the public functions defined in ``module`` whose first parameter is ``spark``."""
    return {
        name: function
        for name, function in inspect.getmembers(module, inspect.isfunction)
        if function.__module__ == module.__name__
        and not name.startswith("_")
        and next(iter(inspect.signature(function).parameters)) == "spark"
    }
