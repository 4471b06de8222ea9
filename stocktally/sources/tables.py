"""Schemas and readers for the four source tables and three optional supply tables.

The upstream exports enforce no constraints: any value may be null, rows and keys may be duplicated,
and foreign keys may be unmatched.
"""

from __future__ import annotations

import logging
from dataclasses import dataclass, replace

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import (
    DataType,
    DateType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
)

from stocktally.functions.arithmetic import MONEY
from stocktally.sources.conformance import find_missing_columns, conform_to_schema
from stocktally.sources.warehouse import Warehouse, create_empty_df

log = logging.getLogger(__name__)

SALES = "store_sales"
PURCHASES = "purchases"
PRICES = "purchase_prices"
INVOICES = "vendor_invoice"
OPENING_STOCK = "opening_stock"
DELIVERIES = "deliveries"
PRICE_BREAKS = "price_breaks"


def build_schema(**columns: DataType) -> StructType:
    """Build a schema of nullable columns in the given order."""
    return StructType(
        [StructField(name, data_type) for name, data_type in columns.items()]
    )


SOURCE_SCHEMAS = {
    SALES: build_schema(
        vendor_no=LongType(),
        vendor_name=StringType(),
        brand=LongType(),
        store=LongType(),
        sales_date=StringType(),
        sales_quantity=LongType(),
        sales_price=MONEY,
        sales_dollars=MONEY,
        excise_tax=MONEY,
        loaded_at=TimestampNTZType(),
    ),
    PURCHASES: build_schema(
        vendor_number=LongType(),
        vendor_name=StringType(),
        brand=LongType(),
        description=StringType(),
        po_number=LongType(),
        purchase_date=DateType(),
        purchase_price=MONEY,
        quantity=LongType(),
        dollars=MONEY,
    ),
    PRICES: build_schema(
        vendor_number=LongType(),
        brand=LongType(),
        price=MONEY,
        purchase_price=MONEY,
        volume=StringType(),
    ),
    INVOICES: build_schema(
        vendor_number=LongType(),
        po_number=LongType(),
        invoice_date=DateType(),
        quantity=LongType(),
        dollars=MONEY,
        freight=MONEY,
    ),
}
SUPPLY_SCHEMAS = {
    OPENING_STOCK: build_schema(
        vendor_number=LongType(),
        brand=LongType(),
        store=LongType(),
        counted_on=DateType(),
        quantity=LongType(),
        unit_cost=MONEY,
    ),
    DELIVERIES: build_schema(
        vendor_number=LongType(),
        po_number=LongType(),
        brand=LongType(),
        received_date=DateType(),
        quantity=LongType(),
        cancelled=LongType(),
        unit_cost=MONEY,
    ),
    PRICE_BREAKS: build_schema(
        vendor_number=LongType(),
        brand=LongType(),
        min_quantity=LongType(),
        unit_cost=MONEY,
    ),
}


@dataclass(frozen=True)
class Sources:
    """The source tables of one retailer. The ``brand`` column is the product ID."""

    sales: DataFrame
    purchases: DataFrame
    prices: DataFrame
    invoices: DataFrame


@dataclass(frozen=True)
class Supply:
    """The supply tables: opening inventory, goods receipts and vendor quantity discounts."""

    opening_stock: DataFrame
    deliveries: DataFrame
    price_breaks: DataFrame

    @classmethod
    def implied_by(cls, purchases: DataFrame) -> Supply:
        """Derive default supply tables from purchases: no opening stock, no discounts and same-day delivery."""
        spark = purchases.sparkSession
        empty_tables = {
            name: create_empty_df(spark, SUPPLY_SCHEMAS[name])
            for name in (OPENING_STOCK, PRICE_BREAKS)
        }
        deliveries_df = purchases.withColumnRenamed("purchase_date", "received_date")
        return cls(
            deliveries=conform_to_schema(deliveries_df, SUPPLY_SCHEMAS[DELIVERIES]),
            **empty_tables,
        )


def read_sources(spark: SparkSession, root: str) -> Sources:
    """Read all four source tables from the warehouse at ``root``."""
    return Sources(
        *(
            read_source(spark, root, name)
            for name in (SALES, PURCHASES, PRICES, INVOICES)
        )
    )


def read_supply(spark: SparkSession, root: str) -> Supply:
    """Read the supply tables, falling back to :meth:`Supply.implied_by` for any that are missing."""
    existing_tables = {
        name: read_source(spark, root, name)
        for name in SUPPLY_SCHEMAS
        if Warehouse(spark, root).has(name)
    }
    return replace(
        Supply.implied_by(read_source(spark, root, PURCHASES)), **existing_tables
    )


def read_source(spark: SparkSession, root: str, name: str) -> DataFrame:
    """Read one table and conform its column names and types to the declared schema."""
    schema = (SOURCE_SCHEMAS | SUPPLY_SCHEMAS)[name]
    df = Warehouse(spark, root).read(name, schema)
    # Exports never include the ingestion timestamp, so do not warn about it.
    if missing_columns := [
        column for column in find_missing_columns(df, schema) if column != "loaded_at"
    ]:
        log.warning(
            "%s lacks %s; those columns are null", name, ", ".join(missing_columns)
        )
    return conform_to_schema(df, schema)
