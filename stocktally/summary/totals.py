"""Source table aggregations at the grains required by the summary and its consumers.

Sums ignore nulls and return null if all inputs are null. Input rows are not deduplicated.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, isnull, struct

from stocktally.functions.arithmetic import MONEY_TOTAL, sum_money
from stocktally.functions.dates import parse_day
from stocktally.operators.columns import with_computed_columns
from stocktally.operators.joins import adaptive_skew_join

# Any difference in these columns, even whitespace around a name, produces a separate summary row.
PURCHASE_VARIANT_KEY = (
    "vendor_number",
    "vendor_name",
    "brand",
    "description",
    "purchase_price",
)


def is_priced() -> Column:
    """Return a predicate for paid purchases, excluding samples (zero price) and credits (negative price)."""
    return col("purchase_price") > 0


def with_sale_day(sales: DataFrame) -> DataFrame:
    """Add the sale date as ``ds``; null if ``sales_date`` cannot be parsed."""
    return with_computed_columns(sales, {"ds": parse_day("sales_date")})


def aggregate_freight_by_vendor(invoices: DataFrame) -> DataFrame:
    """Sum the freight billed by each vendor."""
    return invoices.groupBy("vendor_number").agg(
        sum_money("freight").alias("freight_cost")
    )


def aggregate_sales_by_product(sales: DataFrame) -> DataFrame:
    """Aggregate sales per vendor and brand. ``total_sales_price`` is an unweighted sum of unit prices."""
    return sales.groupBy("vendor_no", "brand").agg(
        F.sum("sales_quantity").alias("total_sales_quantity"),
        sum_money("sales_dollars").alias("total_sales_dollars"),
        sum_money("sales_price").alias("total_sales_price"),
        sum_money("excise_tax").alias("total_excise_tax"),
    )


def aggregate_sales_by_store(sales: DataFrame) -> DataFrame:
    """Compute row count, quantity and dollars per store, as control totals for reconciling a load with store records."""
    return sales.groupBy("store").agg(
        count("*").alias("row_count"),
        F.sum("sales_quantity").alias("sales_quantity"),
        sum_money("sales_dollars").alias("sales_dollars"),
    )


def aggregate_purchases_by_price(purchases: DataFrame) -> DataFrame:
    """Sum quantity and dollars per vendor, brand and purchase price, including samples and credits."""
    keys = ["vendor_number", "brand", "purchase_price"]
    return (
        purchases.dropna(subset=keys)
        .groupBy(*keys)
        .agg(F.sum("quantity").alias("quantity"), sum_money("dollars").alias("dollars"))
    )


def count_price_listings(prices: DataFrame) -> DataFrame:
    """Count price list rows per brand, list price and volume as ``listings``."""
    return prices.groupBy("brand", col("price").alias("actual_price"), "volume").agg(
        count("*").alias("listings")
    )


def aggregate_listed_purchases(purchases: DataFrame, prices: DataFrame) -> DataFrame:
    """Aggregate priced purchases per variant, list price and volume.

    A purchase is counted once per price list row for its brand, regardless of that row's vendor, and is
    dropped if there is no match. To avoid row-level join fan-out, both sides are pre-aggregated and the
    totals are multiplied by the number of identical listings. Both sides are shuffled by brand solely
    for this join, so adaptive query execution can split the skewed partition of a brand with many variants.
    """
    return (
        _aggregate_priced_purchases(purchases, *PURCHASE_VARIANT_KEY)
        .join(count_price_listings(prices), "brand")
        .select(
            *PURCHASE_VARIANT_KEY,
            "actual_price",
            "volume",
            (col("quantity") * col("listings")).alias("total_purchase_quantity"),
            (col("dollars") * col("listings"))
            .cast(MONEY_TOTAL)
            .alias("total_purchase_dollars"),
        )
    )


def aggregate_purchases_by_brand(purchases: DataFrame, prices: DataFrame) -> DataFrame:
    """Roll up :func:`aggregate_listed_purchases` to vendor, name and brand, with the lowest price paid and cheapest listing."""
    brand_listings = prices.groupBy("brand").agg(
        count("*").alias("listings"),
        F.min(struct(isnull("price").alias("unpriced"), "price", "volume")).alias(
            "cheapest"
        ),
    )
    purchase_totals = _aggregate_priced_purchases(
        purchases, "vendor_number", "vendor_name", "brand"
    )
    return adaptive_skew_join(
        purchase_totals, brand_listings, ["brand"], "inner"
    ).select(
        "vendor_number",
        "vendor_name",
        "brand",
        col("lowest_price").alias("purchase_price"),
        col("cheapest.volume").alias("volume"),
        col("cheapest.price").alias("actual_price"),
        (col("quantity") * col("listings")).alias("total_purchase_quantity"),
        (col("dollars") * col("listings")).cast(MONEY_TOTAL).alias("total_dollars"),
    )


def _aggregate_priced_purchases(purchases: DataFrame, *keys: str) -> DataFrame:
    return (
        purchases.filter(is_priced())
        .groupBy(*keys)
        .agg(
            F.sum("quantity").alias("quantity"),
            sum_money("dollars").alias("dollars"),
            F.min("purchase_price").alias("lowest_price"),
        )
    )
