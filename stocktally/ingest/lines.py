"""CSV parsing implemented as column expressions over raw lines.

Spark's CSV reader silently repairs malformed quoting and supports only one null marker, so lines
are read as text and split here, still inside the JVM. Multiline fields are not supported, which
keeps files of any size splittable across tasks.
"""

from __future__ import annotations

import csv
import re
from collections.abc import Callable, Iterable, Mapping
from dataclasses import dataclass, field
from functools import cached_property

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array_contains,
    coalesce,
    col,
    concat,
    get,
    length,
    lit,
    regexp_extract_all,
    replace,
    size,
    split,
    struct,
    transform,
    when,
)
from pyspark.sql.types import DataType, LongType, StringType, StructType

from stocktally.functions.arithmetic import MONEY
from stocktally.functions.text import MONEY_PATTERN, parse_integer, parse_money
from stocktally.operators.columns import with_computed_columns

# Values treated as null, whether quoted or not.
NULL_MARKERS = ("", "NA", "N/A", "NULL", "NaN")
BAD_QUOTING = "bad_quoting"
TOO_MANY_FIELDS = "too_many_fields"
BAD_VALUE = "bad_value"

NUMBER_PARSERS: dict[DataType, Callable[[Column], Column]] = {
    LongType(): parse_integer,
    MONEY: parse_money,
}

# A field is either fully quoted, with inner quotes doubled, or contains no quotes. Possessive quantifiers
# keep matching linear and avoid stack overflows on long lines.
_FIELD_PATTERN = r'(?:"[^"]*+(?:""[^"]*+)*+"|[^",]*+)'
# The common format for each field type. Eighteen digits always fit in 64 bits.
_FAST_PATH_PATTERNS = {
    LongType(): r"(?:-?[0-9]{1,18})?",
    MONEY: f"(?:{MONEY_PATTERN})?",
    StringType(): _FIELD_PATTERN,
}


def is_well_quoted(line: Column) -> Column:
    """Check that a line has no unclosed or misplaced quotes."""
    return ~line.contains('"') | line.rlike(
        rf"\A{_FIELD_PATTERN}(?:,{_FIELD_PATTERN})*+\z"
    )


def matches_fast_path(line: Column, types: Iterable[DataType]) -> Column:
    """Cheaply check a line against ``types`` without splitting it. Matches most valid lines and no invalid ones."""
    return line.rlike(
        rf"\A{','.join(_FAST_PATH_PATTERNS[data_type] for data_type in types)}\z"
    )


def split_fields(line: Column) -> Column:
    """Split a well-quoted line into unquoted field values. Backslashes are not escape characters."""
    quoted_fields = regexp_extract_all(
        concat(line, lit(",")), lit(rf"\G({_FIELD_PATTERN}),"), 1
    )
    return when(line.contains('"'), transform(quoted_fields, _unquote)).otherwise(
        split(line, ",")
    )


def _unquote(raw: Column) -> Column:
    unquoted = replace(raw.substr(lit(2), length(raw) - 2), lit('""'), lit('"'))
    return when(raw.startswith('"'), unquoted).otherwise(raw)


def nullify_missing(text: Column) -> Column:
    """Replace any of the ``NULL_MARKERS`` with null."""
    return when(~array_contains(lit(list(NULL_MARKERS)), text), text)


def parse_header(header_line: str) -> list[str]:
    """Return the column names in a header line without normalizing them."""
    return next(csv.reader([header_line])) or [""]


def to_snake_case(name: str) -> str:
    """Convert a name to snake case: ``PONumber`` and ``PO Number`` both become ``po_number``."""
    return re.sub(
        r"(?<=[a-z0-9])(?=[A-Z])|(?<=[A-Z])(?=[A-Z][a-z])| +", "_", name.strip()
    ).lower()


@dataclass(frozen=True)
class CsvLayout:
    """A CSV file's header and the types of its numeric columns. All other columns are strings."""

    header_line: str
    number_types: Mapping[str, DataType] = field(default_factory=dict)
    snake_case_names: bool = False

    @cached_property
    def columns(self) -> list[str]:
        """The column names. Blank or duplicate names are suffixed with their position so that no column is lost."""
        names: list[str] = []
        for position, name in enumerate(parse_header(self.header_line), start=1):
            name = to_snake_case(name) if self.snake_case_names else name
            while not name or name.lower() in map(str.lower, names):
                name = f"{name or 'column'}_{position}"
            names.append(name)
        return names

    def parse(self, lines_df: DataFrame) -> DataFrame:
        """Parse each ``line_text`` into a typed ``row`` struct and validate it, dropping empty lines.

        ``reason`` is the rejection reason, or null for an accepted line. ``bad_column`` names the leftmost
        field that fails type validation. Lines with too few fields are accepted and padded with nulls.
        """
        line = col("line_text")
        text_cols = {
            f"_text_{i}": nullify_missing(get("_fields", i))
            for i in range(len(self.columns))
        }
        typed_cols = {
            f"_value_{i}": self._typed(name, col(f"_text_{i}"))
            for i, name in enumerate(self.columns)
        }
        type_errors = [
            when(col(f"_text_{i}").isNotNull() & col(f"_value_{i}").isNull(), name)
            for i, name in enumerate(self.columns)
            if name in self.number_types
        ]
        bad_column = coalesce(*type_errors, lit(None).cast("string"))
        format_error = when(~is_well_quoted(line), BAD_QUOTING).when(
            size("_fields") > len(text_cols), TOO_MANY_FIELDS
        )
        result_cols = {
            "row": struct(
                *(
                    col(typed_col).alias(name)
                    for typed_col, name in zip(typed_cols, self.columns, strict=True)
                )
            ),
            "reason": coalesce(format_error, when(bad_column.isNotNull(), BAD_VALUE)),
            "bad_column": when(format_error.isNull(), bad_column),
        }
        split_df = lines_df.filter(line != "").withColumn("_fields", split_fields(line))
        fields_df = split_df.withColumns(text_cols).withColumns(typed_cols)
        return with_computed_columns(fields_df, result_cols).select(
            *lines_df.columns, *result_cols
        )

    def is_doubtful(self, line: Column) -> Column:
        """Flag every invalid line and few valid ones, as a cheap pre-filter to limit parsing when finding rejects."""
        return ~matches_fast_path(
            line, (self.number_types.get(name, StringType()) for name in self.columns)
        )

    def project(self, schema: StructType) -> list[Column]:
        """Project the parsed ``row`` onto ``schema``, using null for columns missing from the header."""
        return [
            (col("row")[column.name] if column.name in self.columns else lit(None))
            .cast(column.dataType)
            .alias(column.name)
            for column in schema
        ]

    def _typed(self, name: str, text: Column) -> Column:
        return (
            NUMBER_PARSERS[self.number_types[name]](text)
            if name in self.number_types
            else text
        )
