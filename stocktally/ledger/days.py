"""Daily product sales aggregation and the default as-of date for reports."""

from __future__ import annotations

from datetime import date

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    count_if,
    date_diff,
    date_from_unix_date,
    lit,
    unix_date,
    when,
)

from stocktally.functions.arithmetic import sum_or_zero
from stocktally.summary.build import PRODUCT_KEY
from stocktally.summary.totals import with_sale_day

DAYS_PER_WEEK = 7
# Weeks with less than this share of a typical week's row count are treated as outliers caused by mistyped dates.
OUTLIER_SHARE = 0.02


def aggregate_daily_product_sales(
    sales_df: DataFrame, first_day: Column | None = None
) -> DataFrame:
    """Aggregate net ``units`` and their sum of ``squares`` by vendor, brand and date ``ds`` (null if unparseable).

    ``credible_rows`` excludes sales dated after their load date, with one day of tolerance for time zones.
    Earlier dates are clamped to ``first_day``, which reduces the shuffle when only their total is needed.
    """
    dated_df = with_sale_day(
        sales_df.withColumnRenamed("vendor_no", "vendor_number").dropna(
            subset=PRODUCT_KEY
        )
    )
    is_future_dated = date_diff("ds", col("loaded_at").cast("date")) > 1
    day = col("ds")
    if first_day is not None:
        day = when(day < first_day, first_day).otherwise(day).alias("ds")
    return dated_df.groupBy(*PRODUCT_KEY, day).agg(
        sum_or_zero("sales_quantity").alias("units"),
        sum_or_zero(F.pow("sales_quantity", 2)).alias("squares"),
        (count("*") - count_if(is_future_dated)).alias("credible_rows"),
    )


def closing_day(
    daily_sales_df: DataFrame, purchases_df: DataFrame, as_of: date | None = None
) -> Column:
    """Return ``as_of`` as a literal, defaulting to the last date with valid sales activity.

    ``daily_sales_df`` is the materialized output of :func:`aggregate_daily_product_sales`. The maximum date is
    unreliable, as one mistyped year could shift it by decades. A date is valid if its trailing week has multiple
    credible rows and is not a low-volume outlier. Falls back to purchase dates if there are no dated sales.
    """
    if as_of is not None:
        return lit(as_of)
    epoch_day = _find_last_valid_day(daily_sales_df.select("ds", "credible_rows"))
    if epoch_day is None:
        epoch_day = _find_last_valid_day(purchases_df.select("purchase_date", lit(1)))
    return date_from_unix_date(lit(epoch_day))


def _find_last_valid_day(counts_df: DataFrame) -> int | None:
    """Find the last valid epoch day from (date, row count) pairs. The unpartitioned windows get one row per day."""
    counts_df = counts_df.toDF("ds", "rows").filter(
        col("ds").isNotNull() & (col("rows") > 0)
    )
    daily_df = counts_df.groupBy(unix_date("ds").alias("day")).agg(
        F.sum("rows").alias("rows")
    )
    day_window = Window.orderBy("day")
    weekly_count = col("week")
    full_window = day_window.rangeBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    rolling_df = daily_df.withColumn(
        "week",
        F.sum("rows")
        .over(day_window.rangeBetween(1 - DAYS_PER_WEEK, 0))
        .cast("double"),
    )
    weighted_mean = F.sum(weekly_count * col("rows")).over(full_window) / F.sum(
        "rows"
    ).over(full_window)
    flagged_df = rolling_df.withColumn(
        "is_real", (weekly_count > 1) & (weekly_count >= OUTLIER_SHARE * weighted_mean)
    )
    return flagged_df.agg(
        coalesce(F.max(when(col("is_real"), col("day"))), F.max("day"))
    ).first()[0]
