"""Vendor-level profiling of the raw tables."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, count, count_distinct, lit

from stocktally.functions.arithmetic import coalesce_zero, sum_money, sum_or_zero
from stocktally.functions.dates import format_iso_date
from stocktally.operators.joins import union_all
from stocktally.sources.tables import INVOICES, PRICES, PURCHASES, SALES, Sources


def get_vendor_records(sources: Sources, vendor_number: int) -> DataFrame:
    """Return one vendor's raw records from the four source tables, mapped to a common schema."""
    is_vendor = col("vendor_number") == vendor_number
    records_by_table = {
        SALES: sources.sales.filter(
            col("vendor_no") == vendor_number
        ).withColumnsRenamed(
            {
                "sales_date": "date_text",
                "sales_quantity": "quantity",
                "sales_price": "unit_price",
                "sales_dollars": "dollars",
            }
        ),
        PURCHASES: sources.purchases.filter(is_vendor).withColumns(
            {
                "date_text": format_iso_date("purchase_date"),
                "unit_price": col("purchase_price"),
            }
        ),
        PRICES: sources.prices.filter(is_vendor).withColumnRenamed(
            "price", "unit_price"
        ),
        INVOICES: sources.invoices.filter(is_vendor).withColumn(
            "date_text", format_iso_date("invoice_date")
        ),
    }
    records_df = union_all(
        df.withColumn("source_table", lit(name))
        for name, df in records_by_table.items()
    )
    return records_df.select(
        "source_table",
        "brand",
        "po_number",
        "date_text",
        "quantity",
        "unit_price",
        "dollars",
        "freight",
    )


def compute_vendor_rollups(records_df: DataFrame) -> DataFrame:
    """Aggregate :func:`get_vendor_records` output: purchases by brand and price, sales by brand, invoiced orders."""
    purchases, sales, invoices = (
        records_df.filter(col("source_table") == name)
        for name in (PURCHASES, SALES, INVOICES)
    )
    purchases = purchases.withColumnRenamed("unit_price", "purchase_price")
    keys = ["brand", "purchase_price"]
    amount_aggs = [
        sum_or_zero("quantity").alias("quantity"),
        coalesce_zero(sum_money("dollars")).alias("dollars"),
    ]
    price_agg = coalesce_zero(sum_money("unit_price")).alias("total_sales_price")
    rollups = {
        "purchases": purchases.dropna(subset=keys).groupBy(*keys).agg(*amount_aggs),
        "sales": sales.dropna(subset="brand")
        .groupBy("brand")
        .agg(*amount_aggs, price_agg),
        "orders": invoices.agg(count_distinct("po_number").alias("order_count")),
    }
    return union_all(
        df.select(lit(name).alias("rollup_name"), "*") for name, df in rollups.items()
    )


def count_vendor_orders(invoices: DataFrame) -> DataFrame:
    """Return the invoice count and exact distinct purchase order count per vendor."""
    return invoices.groupBy("vendor_number").agg(
        count("*").alias("invoice_count"),
        count_distinct("po_number").alias("order_count"),
    )
