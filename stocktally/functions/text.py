"""Column functions for trimming whitespace and parsing numeric strings."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql.functions import (
    btrim,
    coalesce,
    concat,
    length,
    lit,
    regexp_extract,
    rtrim,
    trim,
    when,
)
from pyspark.sql.types import DataType, DecimalType, DoubleType, LongType

from stocktally.functions.arithmetic import MONEY
from stocktally.functions.names import as_column

# Every character with Unicode's White_Space property, in code point order.
WHITE_SPACE = (
    "\t\n\v\f\r \x85\xa0\u1680"
    "\u2000\u2001\u2002\u2003\u2004\u2005\u2006\u2007\u2008\u2009\u200a"
    "\u2028\u2029\u202f\u205f\u3000"
)

# Accepted formats for each numeric type. Spark's casts alone would also accept "1d", "NaN" or "Infinity".
INTEGER_PATTERN = r"[+-]?[0-9]++"
MONEY_PATTERN = r"[+-]?[0-9]{1,13}(?:\.[0-9]{1,2})?"
DECIMAL_PATTERN = r"[+-]?(?:[0-9]++(?:\.[0-9]*+)?|\.[0-9]++)(?:[eE][+-]?[0-9]++)?"
_NUMBER_PARTS_PATTERN = r"[ +-]*([0-9]*)\.?([0-9]*)[eE]?([0-9+-]*)"
_MAX_DIGITS = 38


def strip(text: Column | str) -> Column:
    """Remove leading and trailing Unicode whitespace; Spark's ``trim`` only removes plain spaces."""
    return btrim(text, lit(WHITE_SPACE))


def parse_integer(text: Column | str) -> Column:
    """Parse a 64-bit integer, returning null for invalid input."""
    return _parse(text, INTEGER_PATTERN, LongType())


def parse_money(text: Column | str) -> Column:
    """Parse an exact amount with at most two decimal places, returning null for invalid input."""
    return _parse(text, MONEY_PATTERN, MONEY)


def parse_double(text: Column | str) -> Column:
    """Parse a double with optional sign, fraction and exponent, returning null for invalid input."""
    return _parse(text, DECIMAL_PATTERN, DoubleType())


def parse_exact(text: Column | str, data_type: LongType | DecimalType) -> Column:
    """Parse a number such as ``12.0`` or ``1e3``, returning null unless it fits ``data_type`` without rounding."""
    text, scale = as_column(text), getattr(data_type, "scale", 0)
    int_part, fraction, exponent = (
        regexp_extract(text, _NUMBER_PARTS_PATTERN, group) for group in (1, 2, 3)
    )
    num_digits = length(rtrim(concat(int_part, fraction), lit("0")))
    min_scale = (
        num_digits
        - length(int_part)
        - when(exponent == "", 0).otherwise(exponent.try_cast("double"))
    )
    value = when(
        min_scale.between(-_MAX_DIGITS, scale),
        trim(text).try_cast(DecimalType(_MAX_DIGITS, scale)),
    )
    fallback = when(
        parse_double(text).isNotNull(), when(num_digits == 0, 0).otherwise(value)
    )
    fast_path_pattern = (
        rf"{INTEGER_PATTERN}(?:\.[0-9]{{1,{scale}}})?" if scale else INTEGER_PATTERN
    )
    return coalesce(
        _parse(text, fast_path_pattern, data_type), fallback.try_cast(data_type)
    )


def _parse(text: Column | str, pattern: str, data_type: DataType) -> Column:
    text = as_column(text)
    return when(text.rlike(rf"\A *+{pattern} *+\z"), trim(text).try_cast(data_type))
