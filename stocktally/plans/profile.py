"""Profiling jobs: warehouse table overview, vendor drill-down and summary distributions."""

from __future__ import annotations

from collections.abc import Container, Mapping
from functools import partial

from pyspark.sql import DataFrame

from stocktally.operators.correlation import compute_correlations
from stocktally.operators.distributions import (
    DistributionProfile,
    compute_box_plot_stats,
    describe,
    find_outliers,
)
from stocktally.operators.variables import Variables
from stocktally.profiling.tables import (
    get_most_frequent_values,
    preview_tables,
    table_sizes,
)
from stocktally.profiling.vendors import compute_vendor_rollups, get_vendor_records
from stocktally.session import run_concurrently, session_settings
from stocktally.sources.tables import Sources
from stocktally.sources.warehouse import Warehouse
from stocktally.summary.build import (
    PRODUCT_KEY,
    TEXT_COLUMNS,
    get_population_filters,
    profitable,
)

SIZES_TABLE = "table_sizes"
PREVIEWS_TABLE = "table_previews"
SPLIT_SETTING = "spark.sql.files.maxPartitionBytes"
SPLIT_SIZE = "32m"


def discover_tables(
    warehouse: Warehouse, only: Container[str] | None = None
) -> dict[str, DataFrame]:
    """Read a warehouse's tables with their stored schemas, optionally restricted to the names in ``only``."""
    names = [name for name in warehouse.names() if only is None or name in only]
    names = [name for name in names if name not in (SIZES_TABLE, PREVIEWS_TABLE)]
    if not names:
        raise FileNotFoundError(f"found no tables in {warehouse.root}")
    return run_concurrently(
        warehouse.spark, {name: partial(warehouse.read, name) for name in names}
    )


def store_overview(
    tables: Mapping[str, DataFrame], destination: Warehouse
) -> dict[str, DataFrame]:
    """Write the size and a preview of each table, and return both results keyed by output table name.

    A wide shuffle buffers each task's input rows at many times their Parquet size, so files are read in smaller
    splits than Spark's default unless the session already sets a split size.
    """
    spark = destination.spark
    builders = {
        SIZES_TABLE: lambda: table_sizes(tables),
        PREVIEWS_TABLE: lambda: preview_tables(tables),
    }
    with session_settings(
        spark, {SPLIT_SETTING: spark.conf.get(SPLIT_SETTING, SPLIT_SIZE)}
    ):
        return destination.replace_all(builders)


def store_vendor_drilldown(
    sources: Sources, vendor: int, destination: Warehouse
) -> DataFrame:
    """Write one vendor's raw rows to ``vendor_<number>``, then write and return their rollups."""
    records_df = destination.replace(
        f"vendor_{vendor}", get_vendor_records(sources, vendor)
    )
    return destination.replace(
        f"vendor_{vendor}_rollups", compute_vendor_rollups(records_df)
    )


def store_summary_profile(
    summary_df: DataFrame, destination: Warehouse
) -> dict[str, DataFrame]:
    """Write statistics and chart data for a stored summary, and return them keyed by table name."""
    variables = Variables.of_columns(summary_df)
    profile = DistributionProfile.measure(
        variables.split("population", get_population_filters())
    )
    return destination.replace_all(
        {
            "describe_numeric": lambda: describe(variables),
            "box_stats": lambda: compute_box_plot_stats(variables),
            "box_outliers": lambda: find_outliers(variables, keep=PRODUCT_KEY),
            "numeric_histograms": profile.histograms,
            "kernel_density": profile.densities,
            "correlation_matrix": lambda: compute_correlations(profitable(summary_df)),
            "top_value_counts": lambda: get_most_frequent_values(
                profitable(summary_df), TEXT_COLUMNS
            ),
        }
    )
