"""Ledger and reconciliation queries over a folder of source tables."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from stocktally.ledger import orders, supply
from stocktally.ledger.days import closing_day, aggregate_daily_product_sales
from stocktally.sources.scratch import materialize
from stocktally.sources.tables import (
    DELIVERIES,
    INVOICES,
    PRICES,
    PURCHASES,
    SALES,
    read_source,
    read_supply,
)

# Default as-of date for the year-end reports.
YEAR_END = date(2024, 12, 31)


def invoice_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconcile each order's invoices against its purchase line totals."""
    return orders.reconcile_invoices(
        read_source(spark, data_dir, PURCHASES), read_source(spark, data_dir, INVOICES)
    )


def purchase_price_variance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare the prices paid for each product with its vendor's listed cost."""
    return orders.compute_price_variances(
        read_source(spark, data_dir, PURCHASES), read_source(spark, data_dir, PRICES)
    )


def stock_position(
    spark: SparkSession, data_dir: str, as_of: date = YEAR_END
) -> DataFrame:
    """Return the units on hand and on order for each product."""
    daily_sales_df = aggregate_daily_product_sales(
        read_source(spark, data_dir, SALES), first_day=lit(as_of)
    )
    purchases_df = read_source(spark, data_dir, PURCHASES)
    return supply.compute_stock_positions(
        daily_sales_df, purchases_df, read_supply(spark, data_dir), lit(as_of)
    )


def vendor_delivery_performance(
    spark: SparkSession, data_dir: str, as_of: date = YEAR_END
) -> DataFrame:
    """Return the fill rate and lead times for each vendor."""
    purchases_df, deliveries_df = (
        read_source(spark, data_dir, name) for name in (PURCHASES, DELIVERIES)
    )
    return supply.compute_delivery_performance(purchases_df, deliveries_df, lit(as_of))
