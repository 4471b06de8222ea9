"""Slow-moving and unprofitable inventory, and the capital tied up in it."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, col, count, desc, when

from stocktally.analysis.vendors import sum_dollars_by_key
from stocktally.functions.arithmetic import MONEY_TOTAL, sum_or_zero
from stocktally.functions.labels import dollar_label
from stocktally.operators.ranking import DEFAULT_TOP_N, get_top_n
from stocktally.summary.build import is_profitable

# Round means to this many decimals before ranking, so floating-point summation order cannot change a rank.
TURNOVER_DECIMALS = 9


def unsold_value() -> Column:
    """Return the purchase cost of a summary row's unsold units; negative if older inventory was also sold."""
    unsold_units = col("total_purchase_quantity") - col("total_sales_quantity")
    return (unsold_units * col("purchase_price")).cast(MONEY_TOTAL)


def get_lowest_turnover_vendors(df: DataFrame, top_n: int = DEFAULT_TOP_N) -> DataFrame:
    """Return the vendor names with the lowest mean turnover, counting only products with turnover below 1."""
    turnover_df = (
        df.filter((col("stock_turnover") < 1) & col("vendor_name").isNotNull())
        .groupBy("vendor_name")
        .agg(avg("stock_turnover").alias("mean_turnover"))
    )
    return get_top_n(
        turnover_df, [F.round("mean_turnover", TURNOVER_DECIMALS), "vendor_name"], top_n
    )


def compute_unsold_inventory_value(df: DataFrame) -> DataFrame:
    """Return a single row with the net value of all unsold inventory."""
    net_value = sum_or_zero(unsold_value()).cast(MONEY_TOTAL)
    total_df = df.agg(count("*").alias("row_count"), net_value.alias("unsold_value"))
    return total_df.withColumn("unsold_label", dollar_label("unsold_value"))


def get_top_vendors_by_unsold_value(
    df: DataFrame, top_n: int = DEFAULT_TOP_N
) -> DataFrame:
    """Return the vendor names with the highest net value of unsold inventory."""
    totals_df = sum_dollars_by_key(
        df.withColumn("unsold_value", unsold_value()), "vendor_name", "unsold_value"
    )
    top_vendors_df = get_top_n(totals_df, [desc("unsold_value"), "vendor_name"], top_n)
    return top_vendors_df.withColumn("unsold_label", dollar_label("unsold_value"))


def unprofitable(summary_df: DataFrame) -> DataFrame:
    """Return the summary rows that fail the profitability filter used by the other analyses, with a ``reason``."""
    reason = (
        when(col("total_sales_quantity") <= 0, "not_sold")
        .when(col("gross_profit") < 0, "loss")
        .otherwise("no_margin")
    )
    return summary_df.filter(~is_profitable().eqNullSafe(True)).select(
        "vendor_number",
        "brand",
        "description",
        "gross_profit",
        reason.alias("reason"),
        unsold_value().alias("unsold_inventory_value"),
    )
