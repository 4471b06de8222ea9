"""Helpers for referencing columns by name and quoting identifiers."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql.functions import col


def as_column(column: Column | str) -> Column:
    """Convert a column or column name to a ``Column``, as Spark's built-in functions do."""
    return col(column) if isinstance(column, str) else column


def quoted(name: str) -> str:
    """Quote a table or column name that may contain dots, spaces or backticks."""
    return "`" + name.replace("`", "``") + "`"


def column_named(name: str) -> Column:
    """Return the column with exactly this name, escaping any special characters."""
    return col(quoted(name))
