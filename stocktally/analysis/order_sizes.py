"""Effect of bulk purchasing on unit price."""

from __future__ import annotations

from fractions import Fraction

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, col, count, lit, try_divide, when

from stocktally.functions.arithmetic import finite, ratio
from stocktally.operators.distributions import compute_box_plot_stats
from stocktally.operators.quantiles import exact_quantiles
from stocktally.operators.variables import Variables

# Tercile labels, in ascending order of quantity.
SMALL, MEDIUM, LARGE = ORDER_SIZES = ("Small", "Medium", "Large")


def with_order_size(df: DataFrame) -> DataFrame:
    """Add ``unit_purchase_price`` and ``order_size`` (purchase quantity tercile) to materialized summary rows.

    Buckets are value ranges, so equal quantities fall in the same bucket and a bucket can be empty.
    """
    quantity = col("total_purchase_quantity")
    (terciles,) = exact_quantiles(
        Variables.of(df, quantity), [Fraction(1, 3), Fraction(2, 3)]
    )
    small_limit, medium_limit = (lit(limit).cast("double") for limit in terciles)
    return df.withColumns(
        {
            "unit_purchase_price": ratio("total_purchase_dollars", quantity),
            "order_size": when(quantity > medium_limit, LARGE)
            .when(quantity > small_limit, MEDIUM)
            .otherwise(SMALL),
        }
    )


def compute_bulk_discounts(df: DataFrame) -> DataFrame:
    """Return the mean unit price per order size and its percentage discount relative to small orders."""
    size_stats_df = (
        with_order_size(df)
        .groupBy("order_size")
        .agg(
            count("*").alias("row_count"),
            F.min("total_purchase_quantity").alias("min_quantity"),
            F.max("total_purchase_quantity").alias("max_quantity"),
            avg(finite("unit_purchase_price")).alias("mean_unit_price"),
        )
    )
    all_sizes_window = Window.partitionBy()
    small_price = F.max(when(col("order_size") == SMALL, col("mean_unit_price"))).over(
        all_sizes_window
    )
    return size_stats_df.withColumn(
        "reduction_pct", 100 * (1 - try_divide("mean_unit_price", small_price))
    )


def compute_unit_price_box_stats(df: DataFrame) -> DataFrame:
    """Return box plot statistics of the unit price per order size."""
    conditions = {size: col("order_size") == size for size in ORDER_SIZES}
    return compute_box_plot_stats(
        Variables.of(with_order_size(df), "unit_purchase_price").split(
            "order_size", conditions
        )
    )
