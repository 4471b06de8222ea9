"""Forecast unit demand per product.

Sales of a single product are too sparse to estimate trend or seasonality. Units are therefore forecast per
vendor and allocated to the vendor's products in proportion to their sales rates.

Every vendor uses the same model, based on its full history. The base rate is an exponentially weighted average
of daily sales, including days with no sales. It is multiplied by a lift factor: the ratio of actual to expected
sales after the same date in prior years, where expected sales use the base rate at that time. The lift captures
both seasonality and growth, and shrinks smoothly toward 1 when there is little prior-year data.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    date_diff,
    date_sub,
    expm1,
    floor,
    greatest,
    lag,
    lead,
    lit,
    sqrt,
    try_divide,
    when,
)

from stocktally.forecasting.settings import HORIZON_DAYS, MIN_HISTORY_DAYS
from stocktally.functions.arithmetic import floor_at_zero, coalesce_zero, sum_or_zero
from stocktally.operators.joins import salted_join, union_all
from stocktally.summary.build import PRODUCT_KEY

DAYS_PER_YEAR = 365
# The lift has a prior of 1, weighted by this many units plus this share of the base forecast.
PRIOR_UNITS, PRIOR_SHARE = 30, 0.1
# Minimum averaging window for sales rates, so that a new product's first few sales do not inflate its rate.
MIN_RATE_DAYS = 90
# Expected time before a product or vendor is discontinued.
MEAN_LIFETIME_DAYS = 3 * DAYS_PER_YEAR


@dataclass(frozen=True)
class DemandSettings:
    """The forecast horizon and the half-life of the exponential weights in a vendor's sales rate, in days."""

    horizon_days: int = HORIZON_DAYS
    half_life_days: float = 90

    def __post_init__(self) -> None:
        if self.horizon_days < 1 or self.half_life_days <= 0:
            raise ValueError("horizon_days and half_life_days must be positive")


DEFAULT_DEMAND_SETTINGS = DemandSettings()


def forecast_product_demand(
    daily_sales_df: DataFrame,
    cutoff_date: Column,
    settings: DemandSettings = DEFAULT_DEMAND_SETTINGS,
) -> DataFrame:
    """Forecast the mean and standard deviation of demand per vendor and brand after ``cutoff_date``.

    ``daily_sales_df`` is the materialized output of ``aggregate_daily_product_sales``. Later and undated
    sales are ignored, and each vendor is forecast from its own sales only. Sales are assumed to arrive
    independently, so the variance of demand scales with the sum of squared sale quantities.
    """
    history_df = _with_age(daily_sales_df, cutoff_date)
    product_rates_df = _estimate_product_rates(history_df)
    vendors_df = product_rates_df.groupBy("vendor_number").agg(
        F.sum("rate").alias("vendor_rate")
    )
    vendors_df = vendors_df.join(
        _forecast_vendor_units(history_df, settings), "vendor_number"
    )
    forecast_units = coalesce_zero(
        col("vendor_units") * try_divide("rate", "vendor_rate")
    )
    return salted_join(
        product_rates_df, vendors_df, ["vendor_number"], "left", spread_by=["brand"]
    ).select(
        *PRODUCT_KEY,
        forecast_units.alias("forecast_units"),
        sqrt(forecast_units * col("variance_per_unit")).alias("forecast_deviation"),
    )


def forecast_demand_with_backtest(
    daily_sales_df: DataFrame,
    cutoff_date: Column,
    settings: DemandSettings = DEFAULT_DEMAND_SETTINGS,
) -> DataFrame:
    """Forecast each product's demand after ``cutoff_date`` and backtest on the horizon ending on that date.

    ``backtest_units`` is the forecast for the backtest horizon and ``actual_units`` is the units sold in it.
    ``baseline_units`` is the units sold in the preceding horizon, which serves as a naive baseline forecast.
    """
    horizon = settings.horizon_days
    age = col("age")
    units = col("units")
    cutoffs = {
        "demand_units": cutoff_date,
        "backtest_units": date_sub(cutoff_date, horizon),
    }
    observed_cols = {
        "actual_units": when(age < horizon, units),
        "baseline_units": when(age.between(horizon, 2 * horizon - 1), units),
    }
    forecast_dfs = (
        forecast_product_demand(
            daily_sales_df, cutoffs[name], settings
        ).withColumnRenamed("forecast_units", name)
        for name in cutoffs
    )
    combined_df = union_all(
        [
            *forecast_dfs,
            _with_age(daily_sales_df, cutoff_date).withColumns(observed_cols),
        ]
    )
    return combined_df.groupBy(*PRODUCT_KEY).agg(
        *(sum_or_zero(name).alias(name) for name in (*cutoffs, *observed_cols))
    )


def _with_age(daily_sales_df: DataFrame, cutoff_date: Column) -> DataFrame:
    return daily_sales_df.filter(col("ds") <= cutoff_date).withColumn(
        "age", date_diff(cutoff_date, "ds")
    )


def _estimate_product_rates(history_df: DataFrame) -> DataFrame:
    """Estimate each product's units per day since its first sale, weighted by its survival probability."""
    units = floor_at_zero(F.sum("units"))
    first_age = F.max("age")
    return history_df.groupBy(*PRODUCT_KEY).agg(
        (
            units
            / _rate_window_days(first_age)
            * _survival_probability(count("*"), first_age, F.min("age"))
        ).alias("rate"),
        coalesce_zero(try_divide(F.sum("squares"), units)).alias("variance_per_unit"),
    )


def _forecast_vendor_units(
    history_df: DataFrame, settings: DemandSettings
) -> DataFrame:
    """Forecast each vendor's unit sales over the horizon."""
    decay = 0.5 ** (1 / settings.half_life_days)
    season_days = min(settings.horizon_days, DAYS_PER_YEAR)
    yearly_df = _aggregate_vendor_years(history_df, decay, season_days)
    year = col("year")
    maturity = col("maturity")
    year_weight = F.pow(decay, year * DAYS_PER_YEAR)
    total_weight = greatest(
        F.sum(year_weight * maturity), lit(1 - decay**MIN_HISTORY_DAYS)
    )
    base_rate = floor_at_zero(F.sum(year_weight * col("level"))) / total_weight

    # Weight each year by its maturity squared, so a year with only a few days of history has little effect.
    expected_units = floor_at_zero(
        sum_or_zero(when(year > 0, maturity * col("level") * season_days))
    )
    actual_units = floor_at_zero(sum_or_zero(maturity * maturity * col("units_after")))
    prior = PRIOR_UNITS + PRIOR_SHARE * base_rate * season_days
    survival_prob = _survival_probability(
        F.sum("selling_days"), F.max("first_age"), F.min("last_age")
    )
    forecast_units = (
        base_rate
        * settings.horizon_days
        * (actual_units + prior)
        / (expected_units + prior)
        * survival_prob
    )
    return yearly_df.groupBy("vendor_number").agg(forecast_units.alias("vendor_units"))


def _aggregate_vendor_years(
    history_df: DataFrame, decay: float, season_days: int
) -> DataFrame:
    """Aggregate to one row per vendor and ``year`` with sales, counting years back from the cutoff date.

    The sales rate at the end of a year is ``level / maturity``, where ``maturity`` is the share of the exponential
    weights on days when the vendor was active. ``units_after`` is the units sold in the following ``season_days``.
    """
    age = col("age")
    units = col("units")
    year = col("year")
    daily_df = history_df.groupBy("vendor_number", age).agg(F.sum(units).alias("units"))
    yearly_df = daily_df.groupBy(
        "vendor_number", floor(age / DAYS_PER_YEAR).alias("year")
    ).agg(
        (F.sum(units * F.pow(decay, age % DAYS_PER_YEAR)) * (1 - decay)).alias("level"),
        F.sum(when(age % DAYS_PER_YEAR >= DAYS_PER_YEAR - season_days, units)).alias(
            "opening_units"
        ),
        count("*").alias("selling_days"),
        F.max(age).alias("first_age"),
        F.min(age).alias("last_age"),
    )
    vendor_window = Window.partitionBy("vendor_number").orderBy(year)
    days_since_first_sale = col("first_age") % DAYS_PER_YEAR + 1
    active_days = when(
        lead(year).over(vendor_window) == year + 1, DAYS_PER_YEAR
    ).otherwise(days_since_first_sale)
    units_after = when(
        lag(year).over(vendor_window) == year - 1,
        lag("opening_units").over(vendor_window),
    )
    return yearly_df.withColumns(
        {"maturity": 1 - F.pow(decay, active_days), "units_after": units_after}
    )


def _rate_window_days(first_age: Column) -> Column:
    return greatest(first_age + 1, lit(MIN_RATE_DAYS))


def _survival_probability(
    selling_days: Column, first_age: Column, last_age: Column
) -> Column:
    """Estimate the probability that a product or vendor is still active.

    It approaches 0 once the time since the last sale far exceeds the typical interval between sales
    (Schmittlein, Morrison and Colombo, "Counting Your Customers", 1987).
    """
    dropout_rate = 1 / MEAN_LIFETIME_DAYS
    event_rate = selling_days / _rate_window_days(first_age) + dropout_rate
    return 1 / (1 + dropout_rate / event_rate * expm1(event_rate * last_age))
