"""Queries that build daily series, model features and forecasts from a directory of source tables."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, size, when

from stocktally.forecasting import features, model, outlook, series
from stocktally.forecasting.settings import (
    ADDITIVE,
    DEFAULT_FORECAST_SETTINGS,
    TARGET_COLUMNS,
    ForecastSettings,
)
from stocktally.operators.joins import union_all
from stocktally.operators.ranking import DEFAULT_TOP_N
from stocktally.plans.forecast import (
    CSV_FOLDER,
    build_forecast_file_index,
    run_forecast,
)
from stocktally.sources.scratch import materialize
from stocktally.sources.tables import SALES, read_source
from stocktally.sources.warehouse import Warehouse


def daily_vendor_sales(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return sales dollars and units per vendor, raw vendor name and day."""
    return series.aggregate_daily_totals(_read_sales(spark, data_dir))


def top_vendor_ids(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top ten vendors by sales dollars."""
    return series.get_top_vendors(_read_sales(spark, data_dir))


def forecast_series(
    spark: SparkSession, data_dir: str, **derived_columns: Column
) -> DataFrame:
    """Return a deduplicated daily series for each vendor with enough history to forecast."""
    daily_df = series.aggregate_vendor_days(
        _read_sales(spark, data_dir), **derived_columns
    )
    # Repartition explicitly: narrow rows compress so well that size-based partitions would each sort too many rows.
    return series.filter_by_min_history(series.repartition_by_vendor(daily_df))


def series_extent(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each vendor's sales date range, forecast eligibility and forecast end date."""
    return series.summarize_vendor_history(_read_sales(spark, data_dir))


def series_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconcile each vendor's sales with its forecast series, breaking down excluded sales by reason."""
    return series.compute_sales_coverage(_read_sales(spark, data_dir))


def forecast_calendar(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the dates to predict for each vendor."""
    return series.build_forecast_calendar(
        series.filter_by_min_history(series.selling_days(_read_sales(spark, data_dir)))
    )


def trend_changepoints(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the candidate changepoint dates for each vendor's sales dollars trend."""
    # Only the presence of sales dollars matters here, so shuffle a flag instead of the amount.
    has_dollars = when(col("sales_dollars").isNotNull(), True)
    return features.changepoints(
        forecast_series(spark, data_dir, has_dollars=has_dollars), "has_dollars"
    )


def seasonality_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the yearly and weekly Fourier terms for every date in the forecast calendar."""
    return features.build_fourier_table(forecast_calendar(spark, data_dir))


def holiday_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the US public holidays in each vendor's history and horizon."""
    return features.build_holiday_table(forecast_calendar(spark, data_dir))


def forecast_fit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit and store each vendor's sales dollars model, and return the coefficients of models with changepoints."""
    models_df = Warehouse.temporary(spark).replace(
        "forecast_models",
        _models(series.aggregate_vendor_days(_read_sales(spark, data_dir))),
    )
    return model.build_coefficient_table(models_df.filter(size("changepoints") > 0))


def vendor_sales_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    """Forecast the top ten vendors' daily dollars 90 days ahead, and write the result as a table and as CSV."""
    return run_forecast(
        _read_sales(spark, data_dir), Warehouse.temporary(spark)
    ).forecasts


def forecast_all_vendors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Forecast and store every vendor's daily units 90 days ahead, with additive seasonality."""
    run = run_forecast(
        _read_sales(spark, data_dir),
        Warehouse.temporary(spark),
        ForecastSettings(target="SalesQuantity", seasonality_mode=ADDITIVE),
        vendor_count=None,
        table="vendor_units_forecast",
        write_csv=False,
    )
    return run.forecasts.withColumn("ds", col("ds").cast("date"))


def forecast_csv_per_vendor(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write forecasts for dollars, units and dollars again to one directory, and list the resulting CSV outputs."""
    warehouse = Warehouse.temporary(spark)
    for settings in (
        DEFAULT_FORECAST_SETTINGS,
        ForecastSettings(target="SalesQuantity"),
        DEFAULT_FORECAST_SETTINGS,
    ):
        run_forecast(_read_sales(spark, data_dir), warehouse, settings)
    return build_forecast_file_index(spark, warehouse.folder(CSV_FOLDER))


def forecast_components(spark: SparkSession, data_dir: str) -> DataFrame:
    """Decompose the top vendors' forecasts into trend, weekly, yearly and holiday components."""
    forecasts_df = outlook.forecast(_load_top_vendor_series(spark, data_dir))
    return forecasts_df.select(
        "vendor_no", "ds", "trend", "weekly", "yearly", "holidays", "yhat"
    )


def forecast_vs_actual(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare the top vendors' daily sales with the fitted values and prediction intervals."""
    series_df = _load_top_vendor_series(spark, data_dir)
    comparison_df = outlook.with_actuals(outlook.forecast(series_df), series_df)
    return comparison_df.select(
        "vendor_no", "ds", "actual", "yhat", "yhat_lower", "yhat_upper", "outside_band"
    )


def forecast_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank the top vendors by forecast sales dollars for the next 90 days."""
    history = series.SalesHistory.of(_read_sales(spark, data_dir), DEFAULT_TOP_N)
    ranking_df = outlook.rank_vendors_by_forecast(
        model.predict_horizon(_models(history.days)), history.latest_day
    )
    return ranking_df.withColumnRenamed("forecast_total", "forecast_dollars")


def forecast_ranking(spark: SparkSession, data_dir: str) -> DataFrame:
    """Forecast dollars and then units for every vendor, and return the union of the two stored 90-day rankings."""
    sales = _read_sales(spark, data_dir)
    warehouse = Warehouse.temporary(spark)
    target_settings = map(ForecastSettings, TARGET_COLUMNS)
    runs = [
        run_forecast(sales, warehouse, settings, vendor_count=None, write_csv=False)
        for settings in target_settings
    ]
    return union_all(run.ranking for run in runs).drop("forecast_label")


def forecast_backtest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each vendor's forecast error over the last 90 days against a training-mean baseline."""
    return outlook.backtest(materialize(forecast_series(spark, data_dir)))


def _read_sales(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_source(spark, data_dir, SALES)


def _load_top_vendor_series(spark: SparkSession, data_dir: str) -> DataFrame:
    return series.filter_by_min_history(
        series.SalesHistory.of(_read_sales(spark, data_dir), DEFAULT_TOP_N).days
    )


def _models(daily_df: DataFrame) -> DataFrame:
    return model.fit_models(
        series.filter_by_min_history(series.repartition_by_vendor(daily_df))
    )
