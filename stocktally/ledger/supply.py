"""Stock positions and vendor delivery performance as of a given date.

Rows after that date, or with a null date or key, are ignored. As in the other ledger reports,
the tables are unioned and aggregated instead of joined.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, date_diff, lit, when

from stocktally.functions.arithmetic import coalesce_zero, share_pct, sum_or_zero
from stocktally.ledger.orders import ORDER_KEY
from stocktally.operators.joins import union_all
from stocktally.sources.tables import Supply
from stocktally.summary.build import PRODUCT_KEY

_MOVEMENT_COLUMNS = ("opening_units", "received_units", "sold_units")


def compute_stock_positions(
    daily_sales_df: DataFrame, purchases_df: DataFrame, supply: Supply, as_of: Column
) -> DataFrame:
    """Compute each product's opening, received, sold, ``on_hand`` and ``on_order`` units.

    ``daily_sales_df`` is the output of ``aggregate_daily_product_sales``. Outstanding units are computed per
    order, so over-delivery on one order does not offset a shortfall on another.
    """

    def select_movements(
        df: DataFrame, date_col: str, **columns: Column | str
    ) -> DataFrame:
        return (
            df.filter(col(date_col) <= as_of)
            .select(*PRODUCT_KEY, *columns.values())
            .toDF(*PRODUCT_KEY, *columns)
        )

    lines_df = select_movements(
        purchases_df,
        "purchase_date",
        po_number="po_number",
        ordered=coalesce_zero("quantity"),
    )
    receipts_df = select_movements(
        supply.deliveries,
        "received_date",
        po_number="po_number",
        received_units="quantity",
        cancelled="cancelled",
    )
    orders_df = (
        union_all([lines_df, receipts_df])
        .groupBy(*PRODUCT_KEY, "po_number")
        .agg(
            F.sum("received_units").alias("received_units"),
            (
                F.sum("ordered")
                - sum_or_zero("received_units")
                - sum_or_zero("cancelled")
            ).alias("due"),
        )
    )
    # Opening stock and sales are not tied to an order, so they skip the per-order shuffle.
    movement_dfs = [
        orders_df,
        select_movements(supply.opening_stock, "counted_on", opening_units="quantity"),
        select_movements(daily_sales_df, "ds", sold_units="units"),
    ]
    is_open = col("po_number").isNotNull() & (col("due") > 0)
    opening_units, received_units, sold_units = map(sum_or_zero, _MOVEMENT_COLUMNS)
    return (
        union_all(movement_dfs)
        .dropna(subset=PRODUCT_KEY)
        .groupBy(*PRODUCT_KEY)
        .agg(
            *(sum_or_zero(name).alias(name) for name in _MOVEMENT_COLUMNS),
            (opening_units + received_units - sold_units).alias("on_hand"),
            sum_or_zero(when(is_open, col("due"))).alias("on_order"),
        )
    )


def compute_delivery_performance(
    purchases_df: DataFrame, deliveries_df: DataFrame, as_of: Column
) -> DataFrame:
    """Compute each vendor's ordered, received and cancelled units, fill rate and unit-weighted lead times.

    The order date is an order's earliest purchase date. Deliveries before that date or without an order are
    unmatched. Returns are excluded. Window inputs are pre-aggregated to one row per order and date, or per
    vendor and lead time.
    """

    def positive_or_null(name: str) -> Column:
        return when(col(name) > 0, col(name))

    ordered = coalesce_zero(positive_or_null("quantity")).alias("ordered")
    lines_df = purchases_df.select(
        *ORDER_KEY, col("purchase_date").alias("ds"), ordered
    )
    receipts_df = deliveries_df.select(
        *ORDER_KEY,
        col("received_date").alias("ds"),
        positive_or_null("quantity").alias("received"),
        positive_or_null("cancelled").alias("cancelled"),
        lit(1).alias("receipts"),
    )
    sum_exprs = [
        F.sum(name).alias(name)
        for name in ("ordered", "received", "cancelled", "receipts")
    ]
    events_df = (
        union_all([lines_df, receipts_df])
        .filter(col("ds") <= as_of)
        .dropna(subset=ORDER_KEY)
    )
    daily_df = events_df.groupBy(*ORDER_KEY, "ds").agg(*sum_exprs)

    # Null for rows dated before the order was placed.
    order_date = F.min(when(col("ordered").isNotNull(), col("ds"))).over(
        Window.partitionBy(*ORDER_KEY).orderBy("ds")
    )
    lead_times_df = (
        daily_df.withColumn("lead", date_diff("ds", order_date))
        .groupBy("vendor_number", "lead")
        .agg(*sum_exprs)
    )

    lead_time = col("lead")
    vendor_window = Window.partitionBy("vendor_number")
    received, cancelled = (
        when(lead_time.isNotNull(), col(name)) for name in ("received", "cancelled")
    )
    received_sum = F.sum(received)
    lead_times_df = lead_times_df.withColumns(
        {
            "so_far": received_sum.over(vendor_window.orderBy(lead_time)),
            "in_all": received_sum.over(vendor_window),
        }
    )

    def lead_time_percentile(percentile: int) -> Column:
        return F.min(when(100 * col("so_far") >= percentile * col("in_all"), lead_time))

    return lead_times_df.groupBy("vendor_number").agg(
        sum_or_zero("ordered").alias("ordered_units"),
        sum_or_zero(received).alias("received_units"),
        sum_or_zero(cancelled).alias("cancelled_units"),
        sum_or_zero(when(lead_time.isNull(), col("receipts"))).alias("unmatched_rows"),
        share_pct(sum_or_zero(received), sum_or_zero("ordered")).alias("fill_pct"),
        (F.sum(lead_time.cast("double") * received) / F.sum(received)).alias(
            "mean_lead_days"
        ),
        lead_time_percentile(50).alias("median_lead_days"),
        lead_time_percentile(90).alias("p90_lead_days"),
    )
