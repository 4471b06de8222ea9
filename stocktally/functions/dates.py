"""Parse point-of-sale date strings and work with calendar dates."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql.functions import (
    date_add,
    floor,
    month,
    octet_length,
    substring,
    trunc,
    when,
    year,
)

from stocktally.functions.names import as_column

MINUTES_PER_DAY = 24 * 60
_DATE_LENGTH = len("YYYY-MM-DD")

# Accepted format: a date, an optional time, and an optional UTC offset of at most 14 hours.
_DATE_PATTERN = r"(?!0000)[0-9]{4}-[0-9]{2}-[0-9]{2}"
_TIME_PATTERN = r"(?:[01][0-9]|2[0-3]):[0-5][0-9](?::[0-5][0-9](?:\.[0-9]++)?)?"
_TIMEZONE_PATTERN = r"Z|[+-](?:(?:0[0-9]|1[0-3]):[0-5][0-9]|14:00)"
ISO_DATE_PATTERN = (
    rf"\A{_DATE_PATTERN}(?:[ T]{_TIME_PATTERN}(?:{_TIMEZONE_PATTERN})?)?\z"
)


def parse_day(text: Column | str) -> Column:
    """Parse an ISO date or datetime string to a date, returning null for any other input.

    A datetime with an offset is converted to its UTC date; otherwise the date is used as written.
    No intermediate timestamp is created, so the result is independent of the session time zone.
    """
    text = as_column(text)
    offset_sign = substring(text, -6, 1)
    offset_minutes = _parse_minutes_at(text, -5) * when(
        offset_sign == "-", -1
    ).otherwise(1)
    day_shift = floor(
        (_parse_minutes_at(text, 12) - offset_minutes) / MINUTES_PER_DAY
    ).cast("int")
    local_date = substring(text, 1, _DATE_LENGTH).try_cast("date")
    adjusted_date = date_add(
        local_date, when(offset_sign.isin("+", "-"), day_shift).otherwise(0)
    )
    parsed_date = when(
        octet_length(text) == _DATE_LENGTH, text.try_cast("date")
    ).otherwise(adjusted_date)
    return when(text.rlike(ISO_DATE_PATTERN), parsed_date)


def format_iso_date(date: Column | str) -> Column:
    """Format a date as ``YYYY-MM-DD``."""
    return as_column(date).cast("string")


def month_start(date: Column | str) -> Column:
    """Truncate a date to the first day of its month."""
    return trunc(date, "month")


def month_index(date: Column | str) -> Column:
    """Return a sequential month number, so that month differences can be computed by subtraction."""
    return year(date) * 12 + month(date)


def _parse_minutes_at(text: Column, position: int) -> Column:
    """Convert the ``HH:MM`` substring starting at ``position`` to minutes."""
    return substring(text, position, 2).try_cast("int") * 60 + substring(
        text, position + 3, 2
    ).try_cast("int")
