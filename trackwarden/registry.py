"""Registry of built-in queries. Each takes a SparkSession and a directory of input tables and returns a DataFrame."""

import inspect
from collections.abc import Callable
from importlib import import_module

from pyspark.sql import DataFrame, SparkSession

PACKAGES = (
    "sources",
    "models",
    "checks",
    "monitoring",
    "reports",
    "reloads",
    "streaming",
    "learning",
    "plans",
)

type Query = Callable[[SparkSession, str], DataFrame]


def queries(*packages: str) -> dict[str, Query]:
    """Return the public functions in each package's `queries` module, keyed by name. Defaults to all packages."""
    modules = [
        import_module(f"trackwarden.{package}.queries")
        for package in packages or PACKAGES
    ]
    return {
        name: function
        for module in modules
        for name, function in inspect.getmembers(module, inspect.isfunction)
        if function.__module__ == module.__name__ and not name.startswith("_")
    }
