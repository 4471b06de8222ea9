"""Run the full business analysis on a stored summary and export it for reporting tools."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count

from stocktally.analysis import brands, order_sizes, stock, vendors
from stocktally.analysis.segments import Segments
from stocktally.operators.joins import union_all
from stocktally.sources.csv_export import read_csv, write_csv
from stocktally.sources.warehouse import Warehouse
from stocktally.summary.build import profitable

HEADLINES_TABLE = "analysis_report"
EXPORT_FOLDER = "analysis_export"


def store_report(summary_df: DataFrame, destination: Warehouse) -> DataFrame:
    """Run every analysis on a stored summary, and return a single row of headline metrics.

    Each analysis overwrites the table of the same name with its full result. Independent analyses run concurrently.
    """
    profitable_df = profitable(summary_df)
    segments = Segments.by_quartiles(profitable_df)
    analyses = {
        "promotion_candidates": lambda: brands.get_promotion_candidates(profitable_df),
        "procurement_concentration": lambda: vendors.compute_vendor_concentration(
            destination.replace(
                "purchase_pareto", vendors.build_pareto_table(profitable_df)
            )
        ),
        "bulk_price_effect": lambda: order_sizes.compute_bulk_discounts(profitable_df),
        "margin_confidence_interval": segments.margin_intervals,
        "welch_t_test": segments.margin_test,
        "top_vendors_by_sales": lambda: vendors.get_top_sellers(
            profitable_df, "vendor_name"
        ),
        "top_brands_by_sales": lambda: vendors.get_top_sellers(
            profitable_df, "description"
        ),
        "low_turnover_vendors": lambda: stock.get_lowest_turnover_vendors(
            profitable_df
        ),
        "unsold_capital_total": lambda: stock.compute_unsold_inventory_value(
            profitable_df
        ),
        "unsold_capital_by_vendor": lambda: stock.get_top_vendors_by_unsold_value(
            profitable_df
        ),
    }
    return destination.replace(
        HEADLINES_TABLE,
        _build_headline_metrics(summary_df, destination.replace_all(analyses)),
    )


def export_analysis(summary_df: DataFrame, destination: Warehouse) -> DataFrame:
    """Overwrite the CSV export with the profitable rows of a stored summary, then read it back and return it.

    Each row is enriched with its unit price, order size and unsold inventory value.
    """
    export_df = order_sizes.with_order_size(profitable(summary_df)).withColumn(
        "unsold_inventory_value", stock.unsold_value()
    )
    folder = destination.folder(EXPORT_FOLDER)
    write_csv(export_df, folder)
    return read_csv(summary_df.sparkSession, folder, export_df.schema)


def _build_headline_metrics(
    summary_df: DataFrame, results: Mapping[str, DataFrame]
) -> DataFrame:
    """Union at most one row per result and aggregate them into a single row; metrics with no source row are null."""

    def select_top_ranked(table: str, metric: Column) -> DataFrame:
        return results[table].filter(col("rank_no") == 1).select(metric)

    large_orders_df = results["bulk_price_effect"].filter(
        col("order_size") == order_sizes.LARGE
    )
    metrics_df = union_all(
        [
            summary_df.agg(count("*").alias("summary_rows")),
            results["unsold_capital_total"].select(
                col("row_count").alias("profitable_rows")
            ),
            results["promotion_candidates"].agg(count("*").alias("promotion_brands")),
            select_top_ranked(
                "top_vendors_by_sales", col("vendor_name").alias("top_vendor")
            ),
            select_top_ranked(
                "top_brands_by_sales", col("description").alias("top_brand")
            ),
            select_top_ranked(
                "low_turnover_vendors", col("vendor_name").alias("slowest_vendor")
            ),
            select_top_ranked("procurement_concentration", col("top_ten_pct")),
            large_orders_df.select(col("reduction_pct").alias("bulk_reduction_pct")),
            results["unsold_capital_total"].select("unsold_value"),
            results["welch_t_test"].select(
                "top_mean", "low_mean", "t_statistic", "significant"
            ),
        ]
    )
    return metrics_df.agg(*(F.max(name).alias(name) for name in metrics_df.columns))
