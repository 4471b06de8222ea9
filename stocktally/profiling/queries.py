"""Source and summary profiling queries over a folder of source tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from stocktally.operators import distributions
from stocktally.operators.correlation import compute_correlations
from stocktally.operators.variables import Variables, get_numeric_columns
from stocktally.plans.profile import (
    SIZES_TABLE,
    discover_tables,
    store_overview,
    store_vendor_drilldown,
)
from stocktally.profiling import sketches, tables, vendors
from stocktally.sources.scratch import materialize
from stocktally.sources.tables import (
    INVOICES,
    PURCHASES,
    SALES,
    SOURCE_SCHEMAS,
    read_source,
    read_sources,
)
from stocktally.sources.warehouse import Warehouse
from stocktally.summary.build import (
    PRODUCT_KEY,
    TEXT_COLUMNS,
    get_population_filters,
    build_raw_summary,
    summary_of,
)
from stocktally.summary.queries import profitable_rows

DRILLDOWN_VENDOR = 4466


def table_row_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the rows and columns of each source table without scanning its values, as a quick post-load check."""
    return tables.count_table_rows(_load_source_tables(spark, data_dir))


def raw_table_overview(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the size and distinct row count of each existing source table; also write table previews."""
    return store_overview(
        _load_source_tables(spark, data_dir), Warehouse.temporary(spark)
    )[SIZES_TABLE]


def raw_column_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the position, type, null count and distinct count of every source column."""
    return tables.profile_columns(_load_source_tables(spark, data_dir))


def vendor_drilldown(
    spark: SparkSession, data_dir: str, vendor: int = DRILLDOWN_VENDOR
) -> DataFrame:
    """Return one vendor's rows from all four source tables."""
    return vendors.get_vendor_records(read_sources(spark, data_dir), vendor)


def vendor_rollups(
    spark: SparkSession, data_dir: str, vendor: int = DRILLDOWN_VENDOR
) -> DataFrame:
    """Write one vendor's rows, and return its purchases by brand and price, sales by brand and order count."""
    return store_vendor_drilldown(
        read_sources(spark, data_dir), vendor, Warehouse.temporary(spark)
    )


def vendor_order_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count invoices and distinct purchase orders per vendor."""
    return vendors.count_vendor_orders(read_source(spark, data_dir, INVOICES))


def summary_null_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the nulls in each summary column before cleaning fills them."""
    return tables.count_nulls(build_raw_summary(read_sources(spark, data_dir)))


def top_value_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the ten most frequent vendor names and descriptions among profitable summary rows."""
    return tables.get_most_frequent_values(
        profitable_rows(spark, data_dir), TEXT_COLUMNS
    )


def describe_numeric(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the count, mean, standard deviation, min, max and exact quartiles of every numeric summary column."""
    return distributions.describe(_load_summary_variables(spark, data_dir))


def describe_sales(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the count, mean, standard deviation, min, max and exact quartiles of the raw sales amounts."""
    amount_columns = ["sales_quantity", "sales_price", "sales_dollars", "excise_tax"]
    return distributions.describe(
        Variables.of_columns(read_source(spark, data_dir, SALES), amount_columns)
    )


def numeric_histograms(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute histograms of every numeric summary column, for all rows and for profitable rows."""
    return _profile_distributions_by_population(spark, data_dir).histograms()


def kernel_density(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute kernel density estimates of every numeric summary column, for all rows and for profitable rows."""
    return _profile_distributions_by_population(spark, data_dir).densities()


def box_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the quartiles, whiskers and outlier counts of every numeric summary column."""
    return distributions.compute_box_plot_stats(
        _load_summary_variables(spark, data_dir)
    )


def box_outliers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return outlier values in the summary, such as premium prices, high freight costs or extreme turnover."""
    return distributions.find_outliers(
        _load_summary_variables(spark, data_dir), keep=PRODUCT_KEY
    )


def correlation_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute pairwise correlations of the numeric columns over the profitable summary rows."""
    return compute_correlations(profitable_rows(spark, data_dir))


def approx_raw_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute approximate quantiles of price, quantity and revenue per vendor from the raw sales rows."""
    sales_df = read_source(spark, data_dir, SALES)
    return sketches.estimate_quantiles_by_key(
        sales_df, "vendor_no", ["sales_price", "sales_quantity", "sales_dollars"]
    )


def approx_distinct_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate distinct counts of vendors, brands and purchase orders, per month and overall."""
    return sketches.estimate_monthly_distinct_counts(
        read_source(spark, data_dir, PURCHASES)
    )


def approx_frequent_values(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the most frequent vendor names and descriptions in the purchase lines."""
    return sketches.estimate_frequent_values(
        read_source(spark, data_dir, PURCHASES), TEXT_COLUMNS
    )


def _load_source_tables(spark: SparkSession, data_dir: str) -> dict[str, DataFrame]:
    return discover_tables(Warehouse(spark, data_dir), only=SOURCE_SCHEMAS)


def _load_summary_variables(spark: SparkSession, data_dir: str) -> Variables:
    summary_df = summary_of(spark, data_dir)
    return Variables.of_columns(
        materialize(summary_df.select(*get_numeric_columns(summary_df)))
    )


def _profile_distributions_by_population(
    spark: SparkSession, data_dir: str
) -> distributions.DistributionProfile:
    return distributions.DistributionProfile.measure(
        _load_summary_variables(spark, data_dir).split(
            "population", get_population_filters()
        )
    )
