"""Sales rankings and purchase concentration by vendor.

Vendors are grouped by trimmed name, so vendor numbers with the same name are aggregated together.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    collect_list,
    concat,
    desc,
    inline,
    lit,
    size,
    sort_array,
    struct,
)

from stocktally.functions.arithmetic import (
    MONEY_TOTAL,
    floor_at_zero,
    round_hundredths,
    share_pct,
    sum_or_zero,
)
from stocktally.functions.labels import dollar_label, percent_label
from stocktally.operators.ranking import DEFAULT_TOP_N, with_running_totals, get_top_n
from stocktally.sources.scratch import materialize
from stocktally.summary.build import PRODUCT_KEY

OTHER_VENDORS = "Other Vendors"


def sum_dollars_by_key(df: DataFrame, key: str, *amount_cols: str) -> DataFrame:
    """Return exact sums of the monetary columns per non-null key."""
    sums = (
        F.sum(col_name).cast(MONEY_TOTAL).alias(col_name) for col_name in amount_cols
    )
    return df.filter(col(key).isNotNull()).groupBy(key).agg(*sums)


def get_top_sellers(df: DataFrame, key: str, count: int = DEFAULT_TOP_N) -> DataFrame:
    """Return the values of ``key``, such as vendor names or descriptions, with the highest sales."""
    top_df = get_top_n(
        sum_dollars_by_key(df, key, "total_sales_dollars"),
        [desc("total_sales_dollars"), key],
        count,
    )
    return top_df.withColumn("sales_label", dollar_label("total_sales_dollars"))


def compute_purchase_shares(df: DataFrame) -> DataFrame:
    """Return each vendor's purchases, profit, sales and unrounded share of total purchase dollars."""
    amount_cols = ("total_purchase_dollars", "gross_profit", "total_sales_dollars")
    vendors_df = materialize(sum_dollars_by_key(df, "vendor_name", *amount_cols))
    total_purchases = vendors_df.agg(F.sum("total_purchase_dollars")).scalar()
    return vendors_df.withColumn(
        "contribution_pct", share_pct("total_purchase_dollars", total_purchases)
    )


def build_pareto_table(df: DataFrame, count: int = DEFAULT_TOP_N) -> DataFrame:
    """Return the top vendors by purchase share. The cumulative share sums rounded shares so displayed values add up."""
    top_vendors_df = get_top_n(
        compute_purchase_shares(df), [desc("contribution_pct"), "vendor_name"], count
    )
    rounded_share = round_hundredths("contribution_pct")
    return top_vendors_df.select(
        "rank_no",
        "vendor_name",
        dollar_label("total_purchase_dollars").alias("purchase_label"),
        dollar_label("gross_profit").alias("profit_label"),
        dollar_label("total_sales_dollars").alias("sales_label"),
        rounded_share.alias("contribution_pct"),
        round_hundredths(F.sum(rounded_share).over(Window.orderBy("rank_no"))).alias(
            "cumulative_pct"
        ),
    )


def compute_vendor_concentration(pareto_df: DataFrame) -> DataFrame:
    """Return the shares from :func:`build_pareto_table`, followed by one row for all other vendors combined."""
    shares_df = pareto_df.agg(
        sort_array(
            collect_list(struct("rank_no", "vendor_name", "contribution_pct"))
        ).alias("slices"),
        round_hundredths(sum_or_zero("contribution_pct")).alias("top_ten_pct"),
    )
    other_vendors = struct(
        (size("slices") + 1).alias("rank_no"),
        lit(OTHER_VENDORS).alias("vendor_name"),
        floor_at_zero(round_hundredths(100 - col("top_ten_pct"))).alias(
            "contribution_pct"
        ),
    )
    return shares_df.select(
        inline(concat("slices", array(other_vendors))),
        "top_ten_pct",
        percent_label("top_ten_pct").alias("top_ten_label"),
    )


def compute_concentration_curve(df: DataFrame) -> DataFrame:
    """Rank vendor and brand pairs by purchase dollars, with the running total and its share of the grand total."""
    amount_col = "total_purchase_dollars"
    products_df = df.groupBy(*PRODUCT_KEY).agg(
        F.sum(amount_col).cast(MONEY_TOTAL).alias(amount_col)
    )
    return with_running_totals(
        products_df, [desc(amount_col), *PRODUCT_KEY], amount_col
    ).select(
        *products_df.columns,
        "rank_no",
        col("running_total").cast(MONEY_TOTAL).alias("cumulative_dollars"),
        share_pct("running_total", "grand_total").alias("cumulative_pct"),
    )
