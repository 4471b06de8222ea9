"""Schema inference over all accepted lines, so that even a single non-numeric value is detected."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Row
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count,
    explode,
    get,
    lit,
    posexplode,
    posexplode_outer,
    sequence,
    size,
    trim,
    when,
)
from pyspark.sql.types import (
    DataType,
    DoubleType,
    LongType,
    NullType,
    NumericType,
    StringType,
)

from stocktally.functions.arithmetic import coalesce_zero
from stocktally.functions.names import column_named
from stocktally.functions.text import parse_double, parse_integer
from stocktally.ingest.lines import nullify_missing, is_well_quoted, split_fields

# Ordered from narrowest to widest. A column gets the widest type required by any of its values.
INFERRED_TYPES = (LongType(), DoubleType(), StringType())
INFERENCE_SAMPLE_LINES = 100


def with_inferred_types(df: DataFrame) -> DataFrame:
    """Cast each string column of a materialized DataFrame to the narrowest type that fits all its values.

    A column with a non-numeric value in the sample must stay a string, so only the others are fully scanned.
    """
    columns = [column_named(name) for name in df.columns]
    sample_rows = df.select(*map(_infer_type_index, columns)).take(
        INFERENCE_SAMPLE_LINES
    )
    sample_types = zip(
        columns, _get_widest_types(sample_rows, len(columns)), strict=True
    )
    agg_exprs = (
        lit(None) if data_type == StringType() else F.max(_infer_type_index(column))
        for column, data_type in sample_types
    )
    types = _get_widest_types([*sample_rows, df.agg(*agg_exprs).first()], len(columns))
    return df.select(
        *(
            (
                trim(column).cast(data_type)
                if isinstance(data_type, NumericType)
                else column
            ).alias(name)
            for name, column, data_type in zip(df.columns, columns, types, strict=True)
        )
    )


def infer_column_schemas(headers_df: DataFrame, lines_df: DataFrame) -> DataFrame:
    """Return the name, inferred type and null count of each column in every file, in one pass over the lines.

    ``headers_df`` holds the ``header_line`` and ``lines_df`` the ``line_text`` values of each ``file_name``.
    Lines are pre-aggregated to a few rows per column before the join, so a very large file does not cause skew.
    """
    column_names = split_fields(col("header_line"))
    field_stats_df = (
        _aggregate_field_stats(lines_df, "file_name")
        .join(
            headers_df.select("file_name", size(column_names).alias("width")),
            "file_name",
        )
        .filter(col("field_count") <= col("width"))
    )
    # Every line has a first field, so position 0 supplies the line count for all columns.
    is_first_field = col("position") == 0
    positions = when(is_first_field, sequence(lit(0), col("width") - 1)).otherwise(
        array("position")
    )
    is_same_column = col("position") == col("column_no")
    column_stats_df = (
        field_stats_df.withColumn("column_no", explode(positions))
        .groupBy("file_name", "column_no")
        .agg(
            F.sum(when(is_first_field, col("line_count"))).alias("line_count"),
            F.sum(when(is_same_column, col("value_count"))).alias("value_count"),
            F.max(when(is_same_column, col("type_no"))).alias("type_no"),
        )
    )
    type_name = get(
        lit([data_type.simpleString() for data_type in INFERRED_TYPES]), "type_no"
    )
    columns_df = headers_df.select(
        "file_name", posexplode(column_names).alias("column_no", "column_name")
    )
    return columns_df.join(column_stats_df, ["file_name", "column_no"], "left").select(
        "file_name",
        (col("column_no") + 1).alias("column_position"),
        "column_name",
        coalesce(type_name, lit(StringType().simpleString())).alias("inferred_type"),
        (coalesce_zero("line_count") - coalesce_zero("value_count")).alias(
            "null_count"
        ),
    )


def _aggregate_field_stats(lines_df: DataFrame, *keys: str) -> DataFrame:
    """Compute the line count, non-null count and widest type per ``keys``, field count and ``position``."""
    line, text = col("line_text"), col("text")
    return (
        lines_df.filter((line != "") & is_well_quoted(line))
        .select(*keys, split_fields(line).alias("fields"))
        .select(
            *keys,
            size("fields").alias("field_count"),
            posexplode_outer("fields").alias("position", "raw"),
        )
        .withColumn("text", nullify_missing(col("raw")))
        .groupBy(*keys, "field_count", "position")
        .agg(
            count("*").alias("line_count"),
            count(text).alias("value_count"),
            F.max(_infer_type_index(text)).alias("type_no"),
        )
    )


def _infer_type_index(text: Column) -> Column:
    """Return the index in ``INFERRED_TYPES`` of the narrowest type that fits a value, or null for null input."""
    return (
        when(parse_integer(text).isNotNull(), 0)
        .when(parse_double(text).isNotNull(), 1)
        .when(text.isNotNull(), 2)
    )


def _get_widest_types(rows: Sequence[Row], num_columns: int) -> list[DataType]:
    """Return each column's widest type from rows of :func:`_infer_type_index` results; ``NullType`` if all null."""
    indices_per_column = ({row[i] for row in rows} - {None} for i in range(num_columns))
    return [
        INFERRED_TYPES[max(indices)] if indices else NullType()
        for indices in indices_per_column
    ]
