"""Invoice reconciliation and purchase price variance."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count_if, lit, when

from stocktally.functions.arithmetic import (
    MONEY_TOTAL,
    coalesce_zero,
    sum_money,
    sum_or_zero,
)
from stocktally.operators.joins import union_all
from stocktally.summary.build import PRODUCT_KEY
from stocktally.summary.totals import is_priced

ORDER_KEY = ("vendor_number", "po_number")


def reconcile_invoices(purchases_df: DataFrame, invoices_df: DataFrame) -> DataFrame:
    """Compare each order's purchase line totals with its invoice totals and report the ``outcome``.

    The inputs are unioned and aggregated instead of joined. This needs only one shuffle and works
    for both batch and streaming inputs, regardless of which side of an order arrives first.
    """
    lines_df = purchases_df.select(
        *ORDER_KEY,
        lit(False).alias("is_invoice"),
        col("quantity").alias("line_quantity"),
        col("dollars").alias("line_dollars"),
    )
    billed_df = invoices_df.select(
        *ORDER_KEY,
        lit(True).alias("is_invoice"),
        col("quantity").alias("billed_quantity"),
        col("dollars").alias("billed_dollars"),
    )
    orders_df = (
        union_all([lines_df, billed_df])
        .filter(col("vendor_number").isNotNull() & col("po_number").isNotNull())
        .groupBy(*ORDER_KEY)
        .agg(
            count_if(~col("is_invoice")).alias("line_count"),
            sum_or_zero("line_quantity").alias("line_quantity"),
            coalesce_zero(sum_money("line_dollars")).alias("line_dollars"),
            count_if("is_invoice").alias("invoice_count"),
            sum_or_zero("billed_quantity").alias("billed_quantity"),
            coalesce_zero(sum_money("billed_dollars")).alias("billed_dollars"),
        )
    )
    is_match = (col("line_quantity") == col("billed_quantity")) & (
        col("line_dollars") == col("billed_dollars")
    )
    outcome = (
        when(col("invoice_count") == 0, "not_billed")
        .when(col("line_count") == 0, "no_lines")
        .when(col("invoice_count") > 1, "billed_repeatedly")
        .when(is_match, "matches")
        .otherwise("differs")
    )
    return orders_df.withColumn("outcome", outcome).drop("line_count")


def compute_price_variances(purchases_df: DataFrame, prices_df: DataFrame) -> DataFrame:
    """Compute the amount paid above the vendor's lowest listed cost, per vendor and brand."""
    paid_df = (
        purchases_df.filter(is_priced())
        .dropna(subset=[*PRODUCT_KEY, "quantity"])
        .groupBy(*PRODUCT_KEY)
        .agg(
            F.sum("quantity").alias("quantity"),
            F.min("purchase_price").alias("min_paid"),
            F.max("purchase_price").alias("max_paid"),
            F.sum(col("quantity") * col("purchase_price")).alias("paid_dollars"),
        )
    )
    listed_cost_df = prices_df.groupBy(*PRODUCT_KEY).agg(
        F.min("purchase_price").alias("listed_cost")
    )
    variance = col("paid_dollars") - col("quantity") * col("listed_cost")
    return (
        paid_df.join(listed_cost_df, list(PRODUCT_KEY), "left")
        .withColumn("variance_dollars", variance.cast(MONEY_TOTAL))
        .drop("paid_dollars")
    )
