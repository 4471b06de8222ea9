"""Forecast job: fit models on sales and write the models, a forecast table, a ranking and one CSV per vendor."""

from __future__ import annotations

import logging
from dataclasses import dataclass

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, concat_ws, count, count_if, lit
from pyspark.sql.types import DateType, DoubleType, LongType, StringType

from stocktally.forecasting.model import fit_models, predict, predict_horizon
from stocktally.forecasting.outlook import (
    FORECAST_COLUMNS,
    rank_vendors_by_forecast,
    with_actuals,
)
from stocktally.forecasting.series import (
    SalesHistory,
    build_forecast_calendar,
    count_days_per_vendor,
    filter_by_min_history,
    repartition_by_vendor,
)
from stocktally.forecasting.settings import (
    DEFAULT_FORECAST_SETTINGS,
    MIN_HISTORY_DAYS,
    ForecastSettings,
)
from stocktally.functions.dates import format_iso_date
from stocktally.operators.ranking import DEFAULT_TOP_N
from stocktally.session import run_concurrently
from stocktally.sources.csv_export import read_csv, write_csv_partitions
from stocktally.sources.files import Location
from stocktally.sources.tables import build_schema
from stocktally.sources.warehouse import Warehouse, create_empty_df

log = logging.getLogger(__name__)

FORECAST_TABLE = "vendor_sales_forecast"
CSV_FOLDER = "forecasts"
_CSV_SCHEMA = build_schema(
    ds=DateType(),
    vendor_no=LongType(),
    vendor_name=StringType(),
    target=StringType(),
    yhat=DoubleType(),
    yhat_lower=DoubleType(),
    yhat_upper=DoubleType(),
    output_name=StringType(),
)


@dataclass(frozen=True)
class ForecastRun:
    """Outputs of a forecast run: forecasts (with ``ds`` as a string), ranking, models and skipped vendors."""

    forecasts: DataFrame
    ranking: DataFrame
    models: DataFrame
    skipped: DataFrame

    @property
    def unconverged(self) -> DataFrame:
        """Vendors whose model did not converge within the iteration limit."""
        return self.models.filter(~col("converged")).select(
            "vendor_no", "vendor_name", "converged"
        )


def run_forecast(
    sales_df: DataFrame,
    destination: Warehouse,
    settings: ForecastSettings = DEFAULT_FORECAST_SETTINGS,
    vendor_count: int | None = DEFAULT_TOP_N,
    table: str = FORECAST_TABLE,
    *,
    write_csv: bool = True,
    write_details: bool = False,
) -> ForecastRun:
    """Forecast the top ``vendor_count`` vendors, or all vendors if it is None.

    Vendors with insufficient history are written to ``<table>_skipped`` with their day counts and are not
    replaced by the next-largest vendors. Models are written to ``<table>_models``, with a warning if any did not
    converge, and the ranking of all the vendors to ``<table>_ranking_<target>``. A run that produces no forecasts
    leaves the previous results in place. Rankings for other targets and other CSV outputs are always preserved.
    ``write_details`` also writes ``<table>_details`` for charts, with daily components and actuals.
    """
    history = SalesHistory.of(sales_df, vendor_count)
    daily_df = history.days
    observation = Observation()
    has_short_history = col("day_count") < MIN_HISTORY_DAYS
    day_counts_df = count_days_per_vendor(daily_df).observe(
        observation,
        count_if(has_short_history).alias("skipped"),
        count_if(~has_short_history).alias("kept"),
    )
    skipped_df = destination.replace(
        f"{table}_skipped", day_counts_df.filter(has_short_history)
    )
    log.info(
        "%d vendors have too few days of sales and are listed in %s_skipped",
        observation.get["skipped"],
        table,
    )

    series_df = filter_by_min_history(daily_df)
    calendar_df = build_forecast_calendar(series_df, settings.horizon_days)
    models_df = fit_models(
        filter_by_min_history(repartition_by_vendor(daily_df)), settings, strict=False
    )
    if not observation.get["kept"]:
        log.warning("no vendor has enough history; %s is unchanged", table)
        empty_df = _format_forecast_output(
            predict(models_df, calendar_df, settings)
        ).limit(0)
        return ForecastRun(
            empty_df,
            _rank_vendors(empty_df, history, settings),
            models_df.limit(0),
            skipped_df,
        )

    models_df = _store_models(models_df, destination, f"{table}_models")
    predictions_df = predict(models_df, calendar_df, settings)

    def write_forecasts() -> DataFrame:
        forecasts_df = destination.replace(
            table, _format_forecast_output(predictions_df)
        )
        if write_csv:
            write_forecast_files(forecasts_df, destination.folder(CSV_FOLDER))
        if write_details:
            destination.replace(
                f"{table}_details", with_actuals(predictions_df, series_df, settings)
            )
        return forecasts_df

    def write_ranking() -> DataFrame:
        ranking_df = _rank_vendors(
            predict_horizon(models_df, settings), history, settings
        )
        return destination.replace(f"{table}_ranking_{settings.target}", ranking_df)

    results = run_concurrently(
        destination.spark, {"forecasts": write_forecasts, "ranking": write_ranking}
    )
    return ForecastRun(results["forecasts"], results["ranking"], models_df, skipped_df)


def extend_forecast(
    model_warehouse: Warehouse,
    destination: Warehouse,
    settings: ForecastSettings,
    table: str = FORECAST_TABLE,
) -> DataFrame:
    """Forecast the days after each vendor's history into ``<table>_ahead``, using only the stored models."""
    horizon_df = predict_horizon(model_warehouse.read(f"{table}_models"), settings)
    return destination.replace(f"{table}_ahead", _format_forecast_output(horizon_df))


def _store_models(
    models_df: DataFrame, destination: Warehouse, table: str
) -> DataFrame:
    observation = Observation()
    stored_df = destination.replace(
        table,
        models_df.observe(
            observation, count_if(~col("converged")).alias("unconverged")
        ),
    )
    if unconverged_count := observation.get["unconverged"]:
        log.warning(
            "%d fits have not converged; see the column converged of %s",
            unconverged_count,
            table,
        )
    return stored_df


def _rank_vendors(
    forecasts_df: DataFrame, history: SalesHistory, settings: ForecastSettings
) -> DataFrame:
    ranked_df = rank_vendors_by_forecast(forecasts_df, history.latest_day)
    return ranked_df.select(
        lit(settings.target).alias("target"),
        "rank_no",
        *ranked_df.drop("rank_no").columns,
    )


def _format_forecast_output(predictions_df: DataFrame) -> DataFrame:
    return predictions_df.select(*FORECAST_COLUMNS).withColumn(
        "ds", format_iso_date("ds")
    )


def write_forecast_files(forecasts_df: DataFrame, folder: str) -> None:
    """Write each vendor and target, in date order, to ``output_name=<vendor>_<target>_forecast.csv``."""
    output_df = forecasts_df.withColumn(
        "output_name", concat_ws("_", "vendor_no", "target", lit("forecast.csv"))
    )
    sorted_df = output_df.repartition("output_name").sortWithinPartitions(
        "output_name", "ds"
    )
    write_csv_partitions(sorted_df, folder, "output_name")


def build_forecast_file_index(spark: SparkSession, folder: str) -> DataFrame:
    """Read the CSV outputs in a folder and return the row count and date range of each."""
    forecasts_df = (
        read_csv(spark, folder, _CSV_SCHEMA)
        if Location(spark, folder).exists()
        else create_empty_df(spark, _CSV_SCHEMA)
    )
    return forecasts_df.groupBy("vendor_no", "target", "output_name").agg(
        count("*").alias("row_count"),
        F.min("ds").alias("first_ds"),
        F.max("ds").alias("last_ds"),
    )
