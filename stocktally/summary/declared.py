"""The published summary schema and row-level validation against it."""

from __future__ import annotations

from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, length, lit, when
from pyspark.sql.types import (
    DecimalType,
    DoubleType,
    LongType,
    StringType,
    StructField,
    StructType,
)

from stocktally.functions.arithmetic import MONEY
from stocktally.operators.joins import adaptive_skew_join
from stocktally.summary.build import PRODUCT_KEY

STORED = "stored"
MAX_LENGTH = "max_length"

TYPED_SUMMARY_SCHEMA = StructType(
    [
        StructField("vendor_number", LongType()),
        StructField("vendor_name", StringType(), metadata={MAX_LENGTH: 100}),
        StructField("brand", LongType()),
        StructField("description", StringType(), metadata={MAX_LENGTH: 100}),
        StructField("purchase_price", DecimalType(10, 2)),
        StructField("actual_price", DecimalType(10, 2)),
        StructField("volume", DoubleType()),
        StructField("total_purchase_quantity", LongType()),
        StructField("total_purchase_dollars", MONEY),
        StructField("total_sales_quantity", LongType()),
        StructField("total_sales_dollars", MONEY),
        StructField("total_sales_price", MONEY),
        StructField("total_excise_tax", MONEY),
        StructField("freight_cost", MONEY),
        StructField("gross_profit", MONEY),
        StructField("profit_margin", DoubleType()),
        StructField("stock_turnover", DoubleType()),
        StructField("sales_to_purchase_ratio", DoubleType()),
    ]
)


def classify_schema_fit(schema: StructType = TYPED_SUMMARY_SCHEMA) -> Column:
    """Label a row ``too_long`` if a string exceeds its max length, else ``too_large`` on decimal overflow, else ``stored``."""
    length_violations = [
        length(field.name) > field.metadata[MAX_LENGTH]
        for field in schema
        if MAX_LENGTH in field.metadata
    ]
    decimal_overflows = [
        col(field.name).isNotNull() & col(field.name).try_cast(field.dataType).isNull()
        for field in schema
        if isinstance(field.dataType, DecimalType)
    ]
    return (
        when(reduce(or_, length_violations, lit(False)), "too_long")
        .when(reduce(or_, decimal_overflows, lit(False)), "too_large")
        .otherwise(STORED)
    )


def flag_duplicate_keys(summary: DataFrame, duplicate_keys: DataFrame) -> DataFrame:
    """Add a ``key_repeats`` flag that is true for rows whose vendor and brand appear in ``duplicate_keys``."""
    flags = duplicate_keys.select(*PRODUCT_KEY, lit(True).alias("key_repeats"))
    return adaptive_skew_join(summary, flags, PRODUCT_KEY, "left").fillna(
        {"key_repeats": False}
    )
