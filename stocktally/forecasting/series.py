"""Aggregate raw sales into one daily time series per vendor.

Sales are reduced to one row per vendor and day before any grouping by vendor alone. This limits
data skew: a vendor's row count is bounded by the number of days, regardless of its sales volume.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Observation, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    date_add,
    date_diff,
    date_from_unix_date,
    desc,
    explode,
    lit,
    min_by,
    sequence,
    struct,
    unix_date,
    when,
)

from stocktally.forecasting.settings import HORIZON_DAYS, MIN_HISTORY_DAYS
from stocktally.functions.arithmetic import MONEY_TOTAL, coalesce_zero, sum_money
from stocktally.operators.ranking import DEFAULT_TOP_N, get_top_n
from stocktally.session import get_shuffle_partitions
from stocktally.sources.scratch import materialize
from stocktally.summary.totals import with_sale_day

DAILY_COLUMNS = ("vendor_no", "vendor_name", "ds", "sales_dollars", "sales_quantity")


def aggregate_daily_totals(sales: DataFrame) -> DataFrame:
    """Sum batch or streaming dollars and units by vendor, raw name and day ``ds``; unparseable dates become null."""
    return (
        with_sale_day(sales)
        .groupBy("vendor_no", "vendor_name", "ds")
        .agg(
            sum_money("sales_dollars").alias("sales_dollars"),
            F.sum("sales_quantity").alias("sales_quantity"),
        )
    )


def get_top_vendors(sales: DataFrame, n: int = DEFAULT_TOP_N) -> DataFrame:
    """Return the top ``n`` vendors by sales dollars, regardless of sale dates or the forecast target."""
    return _get_top_vendors_by_dollars(
        sales.filter(col("vendor_no").isNotNull()), sum_money("sales_dollars"), n
    )


def aggregate_vendor_days(sales: DataFrame, **derived_columns: Column) -> DataFrame:
    """Aggregate sales to one row per vendor and day, keeping null dates.

    If a day has totals under several spellings of the vendor name, the row whose name sorts first is
    kept. The other rows are dropped, not added to it.

    ``derived_columns`` are computed from the totals before the next shuffle, so a query that selects
    only a derived column does not shuffle the underlying amounts.
    """
    return _deduplicate_vendor_names(
        aggregate_daily_totals(sales.filter(col("vendor_no").isNotNull())).withColumns(
            derived_columns
        )
    )


@dataclass(frozen=True)
class SalesHistory:
    """Forecast inputs from one sales scan: materialized :func:`aggregate_vendor_days` rows and the global ``latest_day``."""

    days: DataFrame
    latest_day: Column

    @classmethod
    def of(cls, sales: DataFrame, vendor_count: int | None = None) -> SalesHistory:
        """Build the history for all vendors, or for the top ``vendor_count``, whose IDs are collected as a filter.

        Top vendors are selected before names are deduplicated, so later steps sort and read only their rows.
        """
        totals_df = aggregate_daily_totals(sales)
        observation = Observation()
        daily_df = (
            _deduplicate_vendor_names(totals_df) if vendor_count is None else totals_df
        )
        # Observe the date as epoch days, because a time zone offset can push it outside Python's date range.
        materialized_df = materialize(
            daily_df.observe(observation, F.max(unix_date("ds")).alias("latest_day"))
        )
        history_df = materialized_df.filter(col("vendor_no").isNotNull())
        if vendor_count is not None:
            top_vendors = (
                _get_top_vendors_by_dollars(
                    history_df, F.sum("sales_dollars"), vendor_count
                )
                .select("vendor_no")
                .collect()
            )
            history_df = materialize(
                _deduplicate_vendor_names(
                    history_df.filter(
                        col("vendor_no").isin(
                            [vendor_no for (vendor_no,) in top_vendors]
                        )
                    )
                )
            )
        return cls(history_df, date_from_unix_date(lit(observation.get["latest_day"])))


def selling_days(sales: DataFrame) -> DataFrame:
    """Return only the vendor and day keys of :func:`aggregate_vendor_days`; skipping name deduplication saves a shuffle."""
    return (
        with_sale_day(sales.filter(col("vendor_no").isNotNull()))
        .select("vendor_no", "ds")
        .distinct()
    )


def repartition_by_vendor(daily_df: DataFrame) -> DataFrame:
    """Repartition by vendor so that downstream windows, model fits and joins share a single shuffle.

    The partition count is explicit because adaptive query execution (AQE) coalesces partitions by
    byte size, which would concentrate many CPU-heavy fits in a few tasks.
    """
    return daily_df.repartition(
        get_shuffle_partitions(daily_df.sparkSession), "vendor_no"
    )


def filter_by_min_history(
    daily_df: DataFrame, min_days: int = MIN_HISTORY_DAYS
) -> DataFrame:
    """Drop null dates and keep vendors with at least ``min_days`` of history. Days without sales are not filled in."""
    day_count = count("*").over(Window.partitionBy("vendor_no"))
    dated_df = daily_df.filter(col("ds").isNotNull()).withColumn("day_count", day_count)
    return dated_df.filter(col("day_count") >= min_days).drop("day_count")


def count_days_per_vendor(daily_df: DataFrame) -> DataFrame:
    """Return each vendor's ``day_count``, which is 0 if all of its dates are null."""
    return daily_df.groupBy("vendor_no").agg(count("ds").alias("day_count"))


def build_forecast_calendar(
    series_df: DataFrame, horizon_days: int = HORIZON_DAYS
) -> DataFrame:
    """Return each vendor's observed dates (``days_ahead`` = 0) and the ``horizon_days`` dates after its last one."""
    is_last_day = col("ds") == F.max("ds").over(Window.partitionBy("vendor_no"))
    return (
        series_df.select(
            "vendor_no",
            "ds",
            when(is_last_day, horizon_days).otherwise(0).alias("reach"),
        )
        .withColumn("days_ahead", explode(sequence(lit(0), "reach")))
        .select("vendor_no", date_add("ds", "days_ahead").alias("ds"), "days_ahead")
    )


def summarize_vendor_history(
    sales: DataFrame, horizon_days: int = HORIZON_DAYS, min_days: int = MIN_HISTORY_DAYS
) -> DataFrame:
    """Return each vendor's date range, forecast eligibility, forecast end date and lag behind the latest sale date."""
    # Keep null-vendor rows until the global latest date is computed, so the sales are scanned only once.
    date_ranges_df = materialize(
        _deduplicate_vendor_names(aggregate_daily_totals(sales))
        .filter(col("ds").isNotNull())
        .groupBy("vendor_no")
        .agg(
            min_by("vendor_name", "ds").alias("vendor_name"),
            F.min("ds").alias("first_ds"),
            F.max("ds").alias("last_ds"),
            count("*").alias("day_count"),
        )
    )
    can_forecast = col("day_count") >= min_days
    return date_ranges_df.filter(col("vendor_no").isNotNull()).withColumns(
        {
            "can_forecast": can_forecast,
            "forecast_end": when(can_forecast, date_add("last_ds", horizon_days)),
            "days_behind": date_diff(
                date_ranges_df.agg(F.max("last_ds")).scalar(), "last_ds"
            ),
        }
    )


def compute_sales_coverage(
    sales: DataFrame, min_days: int = MIN_HISTORY_DAYS
) -> DataFrame:
    """Sum each vendor's sales by ``outcome``: ``used`` if included in its series, otherwise the first exclusion reason."""
    amount_columns = ("sales_dollars", "sales_quantity")
    daily_df = (
        aggregate_daily_totals(sales)
        .fillna(0, list(amount_columns))
        .groupBy("vendor_no", "ds")
        .agg(
            count("*").alias("spellings"),
            F.min(struct("vendor_name", *amount_columns)).alias("first"),
            *(F.sum(column_name).alias(column_name) for column_name in amount_columns),
        )
    )
    outcomes = (
        when(col("vendor_no").isNull(), lit(["no_vendor"]))
        .when(col("ds").isNull(), lit(["no_day"]))
        .when(col("spellings") > 1, lit(["used", "other_spelling"]))
        .otherwise(lit(["used"]))
    )
    outcome = col("outcome")

    def sum_for_outcome(column_name: str) -> Column:
        day_total = col(column_name)
        used_amount = col("first")[column_name]
        return F.sum(
            when(outcome == "used", used_amount)
            .when(outcome == "other_spelling", day_total - used_amount)
            .otherwise(day_total)
        )

    return (
        daily_df.withColumn("outcome", explode(outcomes))
        .groupBy("vendor_no", outcome)
        .agg(
            sum_for_outcome("sales_dollars").cast(MONEY_TOTAL).alias("sales_dollars"),
            sum_for_outcome("sales_quantity").alias("sales_quantity"),
            ((outcome == "used") & (count("*") < min_days)).alias("too_short"),
        )
        .withColumn(
            "outcome", when(col("too_short"), "short_history").otherwise(outcome)
        )
        .drop("too_short")
    )


def _get_top_vendors_by_dollars(
    df: DataFrame, dollars_agg: Column, n: int
) -> DataFrame:
    totals_df = df.groupBy("vendor_no").agg(
        coalesce_zero(dollars_agg).alias("total_sales_dollars")
    )
    return get_top_n(totals_df, [desc("total_sales_dollars"), "vendor_no"], n)


def _deduplicate_vendor_names(totals_df: DataFrame) -> DataFrame:
    row_number = F.row_number().over(
        Window.partitionBy("vendor_no", "ds").orderBy("vendor_name")
    )
    return (
        totals_df.withColumn("spelling_no", row_number)
        .filter("spelling_no = 1")
        .drop("spelling_no")
    )
