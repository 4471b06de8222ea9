"""Conform tables loaded with source column names and inferred types to a declared schema.

Column matching ignores case and underscores. Values that cannot be cast to the declared type become null
and the row is kept, so a malformed quantity such as "3 cs" does not fail the job.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import array, count, inline, lit, struct
from pyspark.sql.types import DateType, NumericType, StructField, StructType

from stocktally.functions.dates import parse_day
from stocktally.functions.names import column_named
from stocktally.functions.text import parse_exact


def conform_to_schema(df: DataFrame, schema: StructType) -> DataFrame:
    """Select and cast exactly the columns in ``schema``, filling missing columns with null."""
    if df.schema == schema:
        return df
    return df.select(
        *(
            _cast_to_declared_type(_find_stored_field(df, field), field).alias(
                field.name
            )
            for field in schema
        )
    )


def check_schema_conformance(df: DataFrame, schema: StructType) -> DataFrame:
    """Report each declared column's ``stored_name`` (null if missing) and the number of values that fail to cast.

    Only columns whose stored type differs from the declared type are scanned.
    """

    def build_column_report(field: StructField) -> Column:
        stored_field = _find_stored_field(df, field)
        cast_failures = lit(0).cast("long")
        if stored_field and stored_field.dataType != field.dataType:
            cast_failures = count(column_named(stored_field.name)) - count(
                _cast_to_declared_type(stored_field, field)
            )
        stored_name = lit(stored_field and stored_field.name).cast("string")
        name_cols = lit(field.name).alias("column_name"), stored_name.alias(
            "stored_name"
        )
        return struct(*name_cols, cast_failures.alias("nulled_values"))

    return df.agg(array(*map(build_column_report, schema)).alias("columns")).select(
        inline("columns")
    )


def find_missing_columns(df: DataFrame, schema: StructType) -> list[str]:
    """Return the declared columns that have no match in ``df``, ignoring case and underscores."""
    return [field.name for field in schema if _find_stored_field(df, field) is None]


def _find_stored_field(
    df: DataFrame, declared_field: StructField
) -> StructField | None:
    matches = [
        field
        for field in df.schema
        if field.name.replace("_", "").lower() == declared_field.name.replace("_", "")
    ]
    return max(
        matches, key=lambda field: field.name == declared_field.name, default=None
    )


def _cast_to_declared_type(
    stored_field: StructField | None, declared_field: StructField
) -> Column:
    if stored_field is None:
        return lit(None).cast(declared_field.dataType)
    if stored_field.dataType == declared_field.dataType:
        return column_named(stored_field.name)
    text = column_named(stored_field.name).cast("string")
    if isinstance(declared_field.dataType, NumericType):
        return parse_exact(text, declared_field.dataType)
    return (
        parse_day(text)
        if declared_field.dataType == DateType()
        else text.try_cast(declared_field.dataType)
    )
