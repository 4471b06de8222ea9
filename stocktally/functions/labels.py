"""Format numbers as human-readable labels."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql.functions import call_function, concat, lit, when

from stocktally.functions.names import as_column


def dollar_label(amount: Column | str) -> Column:
    """Format as ``2.50M`` from one million up, ``1.12K`` from one thousand up, otherwise ``999.5`` or ``-12000.0``."""
    amount = as_column(amount)
    dollars = amount.cast("double")
    return (
        when(dollars >= 1e6, concat(_format_number(dollars / 1e6, "0.00"), lit("M")))
        .when(dollars >= 1e3, concat(_format_number(dollars / 1e3, "0.00"), lit("K")))
        .otherwise(_format_number(amount, "0.0#"))
    )


def percent_label(share: Column | str) -> Column:
    """Format with two decimal places and a percent sign, e.g. ``43.70%``."""
    return concat(_format_number(as_column(share), "0.00"), lit("%"))


def grouped_label(amount: Column | str) -> Column:
    """Format with two decimal places and thousands separators, e.g. ``12,345.60``."""
    return _format_number(as_column(amount), "#,##0.00")


def _format_number(number: Column, pattern: str) -> Column:
    """Format a number using ``pattern``. This rounds the exact binary value, whereas ``format_string`` rounds half up."""
    return call_function("format_number", number, lit(pattern))
