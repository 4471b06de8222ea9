"""Helpers for adding columns that are expensive to compute."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import array, inline, struct


def with_computed_columns(df: DataFrame, columns: Mapping[str, Column]) -> DataFrame:
    """Add columns that are evaluated once per row, even if downstream filters reference them.

    Predicate pushdown copies projected expressions into the filter, so text would be parsed once
    for the filter and again for the result. A single-row generator prevents that, while filters on
    the DataFrame's other columns are still pushed down to the scan.
    """
    return df.select(
        "*",
        inline(
            array(struct(*(column.alias(name) for name, column in columns.items())))
        ),
    )
