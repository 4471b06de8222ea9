"""Data quality checks for the summary: duplicate keys, and source rows that are dropped or counted more than once."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_distinct, lit, when

from stocktally.functions.arithmetic import MONEY_TOTAL, coalesce_zero, sum_money
from stocktally.functions.text import strip
from stocktally.operators.joins import adaptive_skew_join, union_all
from stocktally.sources.tables import PURCHASES, SALES, Sources
from stocktally.summary.build import PRODUCT_KEY
from stocktally.summary.totals import (
    PURCHASE_VARIANT_KEY,
    is_priced,
    count_price_listings,
)


def find_duplicate_keys(
    df: DataFrame, keys: Sequence[str], weight: Column | None = None
) -> DataFrame:
    """Return the non-null keys that occur more than once; ``weight`` is the row count each input row represents."""
    row_count = count("*") if weight is None else F.sum(weight)
    return (
        df.dropna(subset=keys)
        .groupBy(*keys)
        .agg(row_count.alias("row_count"))
        .filter(col("row_count") > 1)
    )


def find_key_violations(sources: Sources) -> DataFrame:
    """Find unique key violations in the price list, the invoices and the summary.

    The ``price_brand`` check finds brands with multiple listings, whose purchases are counted once per listing.
    """
    summary_row_counts = _count_summary_rows_per_product(
        sources.purchases, sources.prices
    ).fillna({"vendor_number": 0})
    checks = {
        "price_key": find_duplicate_keys(sources.prices, PRODUCT_KEY),
        "price_brand": find_duplicate_keys(sources.prices, ["brand"]),
        "invoice_key": find_duplicate_keys(
            sources.invoices, ["vendor_number", "po_number"]
        ),
        "summary_key": find_duplicate_keys(
            summary_row_counts, PRODUCT_KEY, weight=col("summary_rows")
        ),
    }
    violations = union_all(
        duplicates.withColumn("check_name", lit(name))
        for name, duplicates in checks.items()
    )
    return violations.select(
        "check_name", "vendor_number", "brand", "po_number", "row_count"
    )


def compute_source_coverage(
    purchases: DataFrame, prices: DataFrame, sales: DataFrame
) -> DataFrame:
    """Aggregate purchase and sales row counts and dollars by how often the summary counts each row.

    ``counted_dollars`` reconciles to the summary totals and ``raw_dollars`` to the source totals.
    """
    purchase_totals = purchases.groupBy(
        "brand", is_priced().eqNullSafe(True).alias("priced")
    ).agg(*_count_and_dollar_aggs("dollars"))
    purchase_totals = purchase_totals.join(
        _count_listings_per_brand(prices), "brand", "left"
    ).withColumns(
        {
            "source_table": lit(PURCHASES),
            "times": coalesce_zero(when(col("priced"), col("listings"))),
        }
    )
    sales_totals = sales.groupBy(col("vendor_no").alias("vendor_number"), "brand").agg(
        *_count_and_dollar_aggs("sales_dollars")
    )
    sales_totals = sales_totals.join(
        _count_summary_rows_per_product(purchases, prices), list(PRODUCT_KEY), "left"
    ).withColumns(
        {
            "source_table": lit(SALES),
            "priced": lit(True),
            "times": coalesce_zero("summary_rows"),
        }
    )
    match_count = col("times")
    outcome = (
        when(~col("priced"), "unpriced")
        .when(match_count == 0, "unmatched")
        .when(match_count == 1, "once")
        .otherwise("repeatedly")
    )
    return (
        union_all([purchase_totals, sales_totals])
        .groupBy("source_table", outcome.alias("outcome"))
        .agg(
            F.sum("row_count").alias("row_count"),
            F.sum("dollars").cast(MONEY_TOTAL).alias("raw_dollars"),
            F.sum(col("dollars") * match_count)
            .cast(MONEY_TOTAL)
            .alias("counted_dollars"),
        )
    )


def get_vendor_name_variants(purchases: DataFrame, prices: DataFrame) -> DataFrame:
    """Return each raw vendor name in the summary, with its trimmed form and distinct vendor count."""
    vendor_names = (
        purchases.filter(is_priced())
        .select("vendor_name", "vendor_number", "brand")
        .distinct()
    )
    return (
        adaptive_skew_join(
            vendor_names, prices.select("brand").distinct(), ["brand"], "inner"
        )
        .groupBy("vendor_name")
        .agg(
            strip("vendor_name").alias("stripped_name"),
            count_distinct("vendor_number").alias("vendor_count"),
        )
    )


def _count_and_dollar_aggs(amount_col: str) -> list[Column]:
    return [
        count("*").alias("row_count"),
        coalesce_zero(sum_money(amount_col)).alias("dollars"),
    ]


def _count_listings_per_brand(prices: DataFrame) -> DataFrame:
    return (
        count_price_listings(prices)
        .groupBy("brand")
        .agg(
            F.sum("listings").alias("listings"), count("*").alias("different_listings")
        )
    )


def _count_summary_rows_per_product(
    purchases: DataFrame, prices: DataFrame
) -> DataFrame:
    """Count summary rows per vendor and brand without building the summary."""
    variant_counts = (
        purchases.filter(is_priced())
        .select(*PURCHASE_VARIANT_KEY)
        .distinct()
        .groupBy(*PRODUCT_KEY)
        .count()
    )
    return adaptive_skew_join(
        variant_counts, _count_listings_per_brand(prices), ["brand"], "inner"
    ).select(
        *PRODUCT_KEY, (col("count") * col("different_listings")).alias("summary_rows")
    )
