"""Join purchases, list prices, sales and freight into one row per vendor and product variant.

Two caveats apply when summing the result. A product purchased at two prices or under two spellings
has two rows, each with the product's total sales. Likewise, ``freight_cost`` repeats the vendor's
total freight on each of its rows. Use :mod:`stocktally.ledger` to avoid double counting.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, lit

from stocktally.functions.arithmetic import MONEY_TOTAL, coalesce_zero, percent, ratio
from stocktally.functions.text import parse_double, strip
from stocktally.operators.joins import salted_join, adaptive_skew_join
from stocktally.operators.variables import get_numeric_columns
from stocktally.sources.tables import Sources, read_sources
from stocktally.summary.totals import (
    PURCHASE_VARIANT_KEY,
    aggregate_freight_by_vendor,
    aggregate_listed_purchases,
    aggregate_sales_by_product,
)

SUMMARY_TABLE = "vendor_sales_summary"
PRODUCT_KEY = ("vendor_number", "brand")
TEXT_COLUMNS = ("vendor_name", "description")
SALES_TOTALS = (
    "total_sales_quantity",
    "total_sales_dollars",
    "total_sales_price",
    "total_excise_tax",
)
RAW_COLUMNS = (
    *PURCHASE_VARIANT_KEY,
    "actual_price",
    "volume",
    "total_purchase_quantity",
    "total_purchase_dollars",
    *SALES_TOTALS,
    "freight_cost",
)
SUMMARY_COLUMNS = (
    *RAW_COLUMNS,
    "gross_profit",
    "profit_margin",
    "stock_turnover",
    "sales_to_purchase_ratio",
)


def summary_of(spark: SparkSession, folder: str) -> DataFrame:
    """Read the source tables from a folder and build the cleaned summary."""
    return build_vendor_summary(read_sources(spark, folder))


def build_vendor_summary(sources: Sources) -> DataFrame:
    """Build the cleaned summary with profit, margin and turnover metrics."""
    return clean_summary(build_raw_summary(sources))


def build_raw_summary(sources: Sources) -> DataFrame:
    """Build the uncleaned summary, leaving strings unchanged and unmatched totals null.

    Every table is aggregated before the join. Products with no sales are retained, and sales of products
    with no purchases are dropped. The invoice scan is pruned if the caller does not select ``freight_cost``.
    """
    purchase_totals = aggregate_listed_purchases(sources.purchases, sources.prices)
    sales_totals = aggregate_sales_by_product(sources.sales).withColumnRenamed(
        "vendor_no", "vendor_number"
    )
    freight = aggregate_freight_by_vendor(sources.invoices)
    purchases_with_freight = salted_join(
        purchase_totals,
        freight,
        ["vendor_number"],
        "left",
        ["brand", "purchase_price"],
        unique=True,
    )
    return adaptive_skew_join(
        purchases_with_freight, sales_totals, PRODUCT_KEY, "left"
    ).select(*RAW_COLUMNS)


def clean_summary(raw_summary: DataFrame) -> DataFrame:
    """Parse volume as a double, fill numeric nulls with 0, trim the text columns and add the derived metrics.

    Rows that become identical are not deduplicated. Extra columns pass through unchanged.
    """
    normalized = raw_summary.withColumns(
        {
            "volume": parse_double("volume"),
            **{name: strip(name) for name in TEXT_COLUMNS},
        }
    )
    filled = normalized.withColumns(
        {
            name: coalesce_zero(name)
            for name in get_numeric_columns(normalized)
            if name in RAW_COLUMNS
        }
    )
    return with_derived_metrics(filled)


def with_derived_metrics(df: DataFrame) -> DataFrame:
    """Compute gross profit, profit margin, stock turnover and sales-to-purchase ratio from each row's totals."""
    profit = (col("total_sales_dollars") - col("total_purchase_dollars")).cast(
        MONEY_TOTAL
    )
    return df.withColumn("gross_profit", profit).withColumns(
        {
            "profit_margin": percent("gross_profit", "total_sales_dollars"),
            "stock_turnover": ratio("total_sales_quantity", "total_purchase_quantity"),
            "sales_to_purchase_ratio": ratio(
                "total_sales_dollars", "total_purchase_dollars"
            ),
        }
    )


def has_invalid_volume() -> Column:
    """Return a predicate for raw summary rows with a non-null, non-numeric volume, such as ``750mL``."""
    return col("volume").isNotNull() & parse_double("volume").isNull()


def is_profitable() -> Column:
    """Return a predicate for positive profit, margin and sales quantity; may be null if the margin is undefined."""
    return (
        (col("gross_profit") > 0)
        & (col("profit_margin") > 0)
        & (col("total_sales_quantity") > 0)
    )


def profitable(summary: DataFrame) -> DataFrame:
    """Filter the summary to the profitable rows used in the business analyses."""
    return summary.filter(is_profitable())


def get_population_filters() -> dict[str, Column]:
    """Return filters for the two summary populations whose distributions are compared."""
    return {"all": lit(True), "profitable": is_profitable()}
