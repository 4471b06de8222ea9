"""Query entry points that compute the summary, its intermediate aggregates and its audits from a source directory."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import desc

from stocktally.plans.summary import publish_typed_summary, store_summary
from stocktally.sources.scratch import materialize
from stocktally.sources.tables import (
    INVOICES,
    PRICES,
    PURCHASES,
    SALES,
    read_source,
    read_sources,
)
from stocktally.sources.warehouse import Warehouse
from stocktally.summary import audit, build, totals


def profitable_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the summary rows with positive profit, margin and sales quantity."""
    return build.profitable(build.summary_of(spark, data_dir))


def vendor_sales_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build and store the vendor and product summary, and return the stored rows."""
    return store_summary(read_sources(spark, data_dir), Warehouse.temporary(spark)).rows


def vendor_summary_raw(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the uncleaned summary, sorted by purchase dollars descending."""
    raw_summary = build.build_raw_summary(read_sources(spark, data_dir))
    return raw_summary.orderBy(desc("total_purchase_dollars"), *build.PRODUCT_KEY)


def typed_summary_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish the summary with its declared schema and return each row's validation outcome."""
    outcomes = publish_typed_summary(
        materialize(build.summary_of(spark, data_dir)), Warehouse.temporary(spark)
    )
    return outcomes.select(
        "vendor_number",
        "brand",
        "description",
        "purchase_price",
        "total_purchase_dollars",
        "outcome",
        "key_repeats",
    )


def freight_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the total freight billed by each vendor."""
    return totals.aggregate_freight_by_vendor(read_source(spark, data_dir, INVOICES))


def sales_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return sales totals per vendor and brand, sorted by sales dollars ascending."""
    sales_totals = totals.aggregate_sales_by_product(
        read_source(spark, data_dir, SALES)
    )
    return sales_totals.orderBy("total_sales_dollars", "vendor_no", "brand")


def purchase_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the summary's purchase side: priced purchase totals per product variant, with list price and volume."""
    return totals.aggregate_listed_purchases(
        read_source(spark, data_dir, PURCHASES), read_source(spark, data_dir, PRICES)
    )


def purchase_totals_by_brand(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return priced purchase totals per vendor, name and brand, sorted by dollars ascending."""
    purchase_totals = totals.aggregate_purchases_by_brand(
        read_source(spark, data_dir, PURCHASES), read_source(spark, data_dir, PRICES)
    )
    return purchase_totals.orderBy("total_dollars", *build.PRODUCT_KEY)


def vendor_purchases_by_price(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return purchase quantity and dollars per vendor, brand and purchase price."""
    return totals.aggregate_purchases_by_price(read_source(spark, data_dir, PURCHASES))


def distinct_vendor_names(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the distinct vendor name spellings in the uncleaned summary."""
    return audit.get_vendor_name_variants(
        read_source(spark, data_dir, PURCHASES), read_source(spark, data_dir, PRICES)
    )


def key_violations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return duplicate keys in the price list, the invoices and the summary."""
    return audit.find_key_violations(read_sources(spark, data_dir))


def summary_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return totals of the purchases and sales that the summary drops, counts once or counts multiple times."""
    return audit.compute_source_coverage(
        *(read_source(spark, data_dir, name) for name in (PURCHASES, PRICES, SALES))
    )
