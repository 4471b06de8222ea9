"""Product performance analysis, including products with high margins but low sales.

Products are grouped by description, so brands and vendors with the same description are aggregated together.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, col, lit

from stocktally.functions.arithmetic import MONEY_TOTAL, finite
from stocktally.operators.quantiles import exact_quantiles
from stocktally.operators.variables import Variables
from stocktally.sources.scratch import materialize

# Promotion candidates are in the bottom 15% by sales and the top 15% by margin; low-sales products are under $10,000.
LOW_SALES_QUANTILE = 0.15
HIGH_MARGIN_QUANTILE = 0.85
SMALL_SALES_CAP = 10_000
# Floating-point tolerance: a mean margin less than this far below the threshold still meets it.
MARGIN_TOLERANCE = 1e-9


def aggregate_product_performance(df: DataFrame) -> DataFrame:
    """Return total sales and the unweighted mean of finite margins per description."""
    return (
        df.filter(col("description").isNotNull())
        .groupBy("description")
        .agg(
            F.sum("total_sales_dollars").cast(MONEY_TOTAL).alias("total_sales_dollars"),
            avg(finite("profit_margin")).alias("profit_margin"),
        )
    )


def flag_promotion_candidates(
    df: DataFrame,
    sales_quantile: float = LOW_SALES_QUANTILE,
    margin_quantile: float = HIGH_MARGIN_QUANTILE,
) -> DataFrame:
    """Return all products with both thresholds and an ``is_candidate`` flag for low sales and high margin."""
    products_df = materialize(aggregate_product_performance(df))
    metrics = Variables.of_columns(
        products_df, ["total_sales_dollars", "profit_margin"]
    )
    (low_sales, _), (_, high_margin) = exact_quantiles(
        metrics, [sales_quantile, margin_quantile]
    )
    sales_threshold = lit(low_sales).cast("double")
    margin_threshold = lit(high_margin).cast("double")
    has_low_sales = col("total_sales_dollars").cast("double") <= sales_threshold
    has_high_margin = margin_threshold - col("profit_margin") < MARGIN_TOLERANCE
    return products_df.withColumns(
        {
            "sales_threshold": sales_threshold,
            "margin_threshold": margin_threshold,
            "is_candidate": (has_low_sales & has_high_margin).eqNullSafe(True),
        }
    )


def get_promotion_candidates(
    df: DataFrame,
    sales_quantile: float = LOW_SALES_QUANTILE,
    margin_quantile: float = HIGH_MARGIN_QUANTILE,
) -> DataFrame:
    """Return candidates for promotion or a price change, sorted by sales ascending."""
    flagged_df = flag_promotion_candidates(df, sales_quantile, margin_quantile)
    return (
        flagged_df.filter("is_candidate")
        .drop("is_candidate")
        .orderBy("total_sales_dollars", "description")
    )


def get_low_sales_products(
    df: DataFrame, sales_cap: int = SMALL_SALES_CAP
) -> DataFrame:
    """Return products with sales below the cap, flagged using thresholds computed over all products."""
    return flag_promotion_candidates(df).filter(col("total_sales_dollars") < sales_cap)
