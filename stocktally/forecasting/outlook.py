"""Generate, rank and backtest vendor forecasts.

The input series is read both for fitting and for building the forecast calendar, so it should be materialized.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, col, count, count_if, date_sub, desc, when

from stocktally.forecasting.model import fit_models, predict
from stocktally.forecasting.series import build_forecast_calendar, repartition_by_vendor
from stocktally.forecasting.settings import (
    DEFAULT_FORECAST_SETTINGS,
    MIN_HISTORY_DAYS,
    ForecastSettings,
)
from stocktally.functions.labels import grouped_label
from stocktally.operators.ranking import with_running_totals

FORECAST_COLUMNS = (
    "ds",
    "vendor_no",
    "vendor_name",
    "target",
    "yhat",
    "yhat_lower",
    "yhat_upper",
)


def forecast(
    series_df: DataFrame, settings: ForecastSettings = DEFAULT_FORECAST_SETTINGS
) -> DataFrame:
    """Fit a model per vendor and predict its observed days and horizon, with components and intervals."""
    return predict(
        fit_models(repartition_by_vendor(series_df), settings),
        build_forecast_calendar(series_df, settings.horizon_days),
        settings,
    )


def with_actuals(
    forecasts_df: DataFrame,
    series_df: DataFrame,
    settings: ForecastSettings = DEFAULT_FORECAST_SETTINGS,
) -> DataFrame:
    """Add ``actual`` and an ``outside_band`` flag for values outside the interval; both are null for future dates."""
    actuals_df = series_df.select(
        "vendor_no", "ds", col(settings.target_column).alias("actual")
    )
    is_outside_interval = ~col("actual").between(col("yhat_lower"), col("yhat_upper"))
    return forecasts_df.join(actuals_df, ["vendor_no", "ds"], "left").withColumn(
        "outside_band", is_outside_interval
    )


def rank_vendors_by_forecast(forecasts_df: DataFrame, latest_day: Column) -> DataFrame:
    """Rank vendors by their total forecast after ``latest_day``, the latest date across all sales.

    Vendors with a null name are excluded. Each horizon starts after the vendor's own last sale date,
    so a vendor that stopped selling early has fewer days counted, or no row at all.
    """
    totals_df = (
        forecasts_df.filter(
            (col("ds").cast("date") > latest_day) & col("vendor_name").isNotNull()
        )
        .groupBy("vendor_no", "vendor_name")
        .agg(
            count("*").cast("int").alias("days_counted"),
            F.sum("yhat").alias("forecast_total"),
        )
    )
    ranked_df = with_running_totals(
        totals_df, [desc("forecast_total"), "vendor_no"], "forecast_total"
    )
    label = grouped_label("forecast_total").alias("forecast_label")
    return ranked_df.select(*totals_df.columns, col("rank_no").cast("int"), label)


def backtest(
    series_df: DataFrame, settings: ForecastSettings = DEFAULT_FORECAST_SETTINGS
) -> DataFrame:
    """Hold out the last ``horizon_days`` and compare each vendor's model against a training-mean baseline."""
    observed_df = series_df.filter(col(settings.target_column).isNotNull())
    cutoff = observed_df.agg(date_sub(F.max("ds"), settings.horizon_days)).scalar()
    vendor_window = Window.partitionBy("vendor_no")
    is_train = col("trains")
    actual = col("actual")
    split_df = (
        repartition_by_vendor(observed_df)
        .withColumns(
            {
                "trains": col("ds") <= cutoff,
                "actual": col(settings.target_column).cast("double"),
            }
        )
        .withColumns(
            {
                "train_days": count_if(is_train).over(vendor_window),
                "test_days": count_if(~is_train).over(vendor_window),
                "average": avg(when(is_train, actual)).over(vendor_window),
            }
        )
        .filter((col("train_days") >= MIN_HISTORY_DAYS) & (col("test_days") > 0))
    )
    holdout_df = split_df.filter(~is_train).select(
        "vendor_no", "ds", "actual", "average", "train_days", "test_days"
    )
    return (
        predict(fit_models(split_df.filter(is_train), settings), holdout_df, settings)
        .groupBy("vendor_no", "train_days", "test_days")
        .agg(
            avg(F.abs(actual - col("average"))).alias("baseline_mae"),
            avg(F.abs(actual - col("yhat"))).alias("model_mae"),
            avg(actual.between(col("yhat_lower"), col("yhat_upper")).cast("int")).alias(
                "coverage"
            ),
        )
    )
