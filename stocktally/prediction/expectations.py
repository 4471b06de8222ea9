"""Compare actual product and vendor sales with the sales predicted from purchasing features."""

from __future__ import annotations

from pyspark.ml import PipelineModel
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, struct

from stocktally.functions.arithmetic import MONEY_TOTAL, floor_at_zero, share_pct
from stocktally.prediction.regression import (
    LABEL,
    is_held_out,
    with_finite_features,
    with_prediction,
)
from stocktally.summary.build import PRODUCT_KEY


def aggregate_product_totals(summary_df: DataFrame) -> DataFrame:
    """Aggregate the summary to one row per vendor and brand, with total purchases and total sales.

    Each summary row holds only part of a product's purchases, and the rows are repeated for each distinct price
    listing of the brand. Purchases are summed per listing, and only the cheapest listing is kept.
    """
    listings_df = summary_df.groupBy(*PRODUCT_KEY, "actual_price", "volume").agg(
        F.min("purchase_price").alias("purchase_price"),
        *(
            F.sum(column).alias(column)
            for column in ("total_purchase_quantity", "total_purchase_dollars")
        ),
        *(F.max(column).alias(column) for column in ("freight_cost", LABEL)),
    )
    cheapest_listing = F.min(struct(*listings_df.drop(*PRODUCT_KEY).columns)).alias(
        "cheapest"
    )
    return (
        listings_df.groupBy(*PRODUCT_KEY)
        .agg(cheapest_listing)
        .select(*PRODUCT_KEY, "cheapest.*")
    )


def predict_product_sales(
    summary_df: DataFrame, model: PipelineModel | None
) -> DataFrame:
    """Return ``sales_dollars`` and ``predicted_dollars`` per vendor and brand; predictions are null without a model.

    The model scores the output of :func:`aggregate_product_totals`, and should ideally be trained on it too.
    Only products flagged ``held_out`` were excluded from training.
    """
    return with_prediction(
        with_finite_features(aggregate_product_totals(summary_df)), model
    ).select(
        *PRODUCT_KEY,
        col(LABEL).alias("sales_dollars"),
        floor_at_zero("prediction").alias("predicted_dollars"),
        is_held_out().alias("held_out"),
    )


def aggregate_vendor_predictions(product_predictions_df: DataFrame) -> DataFrame:
    """Aggregate :func:`predict_product_sales` output by vendor. The gap is negative when sales are below the prediction."""
    vendor_totals_df = product_predictions_df.groupBy("vendor_number").agg(
        count("*").alias("product_count"),
        F.sum("sales_dollars").cast(MONEY_TOTAL).alias("sales_dollars"),
        F.sum("predicted_dollars").alias("predicted_dollars"),
    )
    gap = col("sales_dollars") - col("predicted_dollars")
    return vendor_totals_df.withColumns(
        {"gap_dollars": gap, "gap_pct": share_pct(gap, "predicted_dollars")}
    )
