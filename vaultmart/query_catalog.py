"""Catalog of queries by name. A query takes a SparkSession and a path, and returns a DataFrame."""

import importlib
import inspect
from collections.abc import Callable
from types import ModuleType

from pyspark.sql import DataFrame, SparkSession

Query = Callable[[SparkSession, str], DataFrame]

AREAS = (
    "plans",
    "sources",
    "staging",
    "vault",
    "marts",
    "quality",
    "reports",
    "models",
)


def get_module_queries(module: ModuleType) -> dict[str, Query]:
    """Return the public functions defined in ``module``, keyed by name."""
    return {
        name: function
        for name, function in vars(module).items()
        if inspect.isfunction(function)
        and function.__module__ == module.__name__
        and not name.startswith("_")
    }


def discover_queries() -> dict[str, Query]:
    """Import each area's ``queries`` module and return all queries, keyed by name."""
    modules = [importlib.import_module(f"vaultmart.{area}.queries") for area in AREAS]
    return {
        name: query
        for module in modules
        for name, query in get_module_queries(module).items()
    }
