"""Catalog of built-in queries from all packages. Each takes a SparkSession and a directory of source tables."""

from __future__ import annotations

import inspect
from collections.abc import Callable
from importlib import import_module

from pyspark.sql import DataFrame, SparkSession

QUERY_PACKAGES = (
    "ingest",
    "summary",
    "profiling",
    "analysis",
    "ledger",
    "forecasting",
    "prediction",
    "planning",
)


def discover_queries() -> dict[str, Callable[[SparkSession, str], DataFrame]]:
    """Return the public functions defined in each package's ``queries`` module, keyed by name."""
    modules = [
        import_module(f"stocktally.{package}.queries") for package in QUERY_PACKAGES
    ]
    return {
        name: member
        for module in modules
        for name, member in vars(module).items()
        if inspect.isfunction(member)
        and member.__module__ == module.__name__
        and not name.startswith("_")
    }
