"""Business analysis queries over a directory of source tables.

Each query rebuilds the summary. Queries that scan it more than once first materialize the columns they need.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from stocktally.analysis import brands, order_sizes, stock, vendors
from stocktally.analysis.segments import Segments
from stocktally.plans.report import export_analysis, store_report
from stocktally.plans.summary import store_summary
from stocktally.sources.scratch import materialize
from stocktally.sources.tables import read_sources
from stocktally.sources.warehouse import Warehouse
from stocktally.summary.build import PRODUCT_KEY, summary_of
from stocktally.summary.queries import profitable_rows

_ORDER_COLUMNS = ("total_purchase_quantity", "total_purchase_dollars")
_MARGIN_COLUMNS = ("total_sales_dollars", "profit_margin")


def analysis_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the summary and all analysis results, and return the headline metrics."""
    warehouse = Warehouse.temporary(spark)
    return store_report(
        store_summary(read_sources(spark, data_dir), warehouse).rows, warehouse
    )


def analysis_csv_export(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export the profitable rows with unit price, order size and unsold value as CSV, and read them back."""
    return export_analysis(
        _materialize_profitable_rows(spark, data_dir, "*"), Warehouse.temporary(spark)
    )


def brand_performance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return total sales and mean margin per product description."""
    return brands.aggregate_product_performance(profitable_rows(spark, data_dir))


def promotion_candidates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return products with low sales but high margins."""
    return brands.get_promotion_candidates(profitable_rows(spark, data_dir))


def brands_below_sales_cap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return sales and margin for products below the sales cap, with promotion candidates flagged."""
    return brands.get_low_sales_products(profitable_rows(spark, data_dir))


def top_vendors_by_sales(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top ten vendor names by sales."""
    return vendors.get_top_sellers(profitable_rows(spark, data_dir), "vendor_name")


def top_brands_by_sales(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top ten product descriptions by sales."""
    return vendors.get_top_sellers(profitable_rows(spark, data_dir), "description")


def vendor_contribution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return purchases, profit, sales and share of total purchase dollars per vendor name."""
    return vendors.compute_purchase_shares(profitable_rows(spark, data_dir))


def purchase_pareto(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top ten vendors by share of purchase dollars, with the cumulative share."""
    return vendors.build_pareto_table(profitable_rows(spark, data_dir))


def procurement_concentration(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the purchase share of the top ten vendors versus all others."""
    return vendors.compute_vendor_concentration(purchase_pareto(spark, data_dir))


def cumulative_contribution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the purchase concentration curve over all products."""
    return vendors.compute_concentration_curve(profitable_rows(spark, data_dir))


def bulk_price_effect(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the mean unit price for small, medium and large purchase volumes."""
    return order_sizes.compute_bulk_discounts(
        _materialize_profitable_rows(spark, data_dir, *_ORDER_COLUMNS)
    )


def box_stats_by_order_size(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return unit price box plot statistics for small, medium and large purchase volumes."""
    return order_sizes.compute_unit_price_box_stats(
        _materialize_profitable_rows(spark, data_dir, *_ORDER_COLUMNS)
    )


def low_turnover_vendors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the ten vendors with the lowest mean turnover on slow-moving products."""
    return stock.get_lowest_turnover_vendors(profitable_rows(spark, data_dir))


def unsold_capital_total(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the total unsold inventory value of profitable products."""
    return stock.compute_unsold_inventory_value(profitable_rows(spark, data_dir))


def unsold_capital_by_vendor(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top ten vendors by unsold inventory value."""
    return stock.get_top_vendors_by_unsold_value(profitable_rows(spark, data_dir))


def unprofitable_products(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return unsold and loss-making products with their unsold inventory value."""
    return stock.unprofitable(summary_of(spark, data_dir))


def performance_segments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top and low sellers, segmented by sales quartile."""
    return Segments.by_quartiles(
        _materialize_profitable_rows(spark, data_dir, *PRODUCT_KEY, *_MARGIN_COLUMNS)
    ).members()


def segment_distributions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return margin histograms and density curves for top and low sellers."""
    return Segments.by_quartiles(
        _materialize_profitable_rows(spark, data_dir, *_MARGIN_COLUMNS)
    ).margin_curves()


def margin_confidence_interval(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return 95% confidence intervals for the mean margin of top and low sellers."""
    return Segments.by_quartiles(
        _materialize_profitable_rows(spark, data_dir, *_MARGIN_COLUMNS)
    ).margin_intervals()


def welch_t_test(spark: SparkSession, data_dir: str) -> DataFrame:
    """Test whether top and low sellers differ in mean margin."""
    return Segments.by_quartiles(
        _materialize_profitable_rows(spark, data_dir, *_MARGIN_COLUMNS)
    ).margin_test()


def approx_performance_segments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the row count and mean margin of top and low sellers, split at approximate quartiles."""
    return Segments.by_estimated_quartiles(
        _materialize_profitable_rows(spark, data_dir, *_MARGIN_COLUMNS)
    ).overview()


def _materialize_profitable_rows(
    spark: SparkSession, data_dir: str, *columns: str
) -> DataFrame:
    return materialize(profitable_rows(spark, data_dir).select(*columns))
