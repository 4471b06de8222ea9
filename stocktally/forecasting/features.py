"""Forecast model features: scaled time, trend changepoints, Fourier seasonality terms and holidays."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    date_diff,
    expr,
    floor,
    greatest,
    least,
    lit,
    posexplode,
    rint,
    when,
)

from stocktally.forecasting.holidays import (
    US_HOLIDAYS,
    Holidays,
    get_holiday_or_observed_name,
    get_holiday_name,
)
from stocktally.functions.arithmetic import zero_if_negligible
from stocktally.functions.literals import array_literal

MAX_CHANGEPOINTS = 25
# Limit changepoints to the first 80% of the history, so the final slope is estimated from enough days.
CHANGEPOINT_PERCENT = 80


@dataclass(frozen=True)
class Seasonality:
    """A seasonal component, modelled as a Fourier series with ``order`` harmonics."""

    name: str
    period_days: float
    order: int

    def waves(self) -> dict[str, str]:
        """Return the SQL expression for each Fourier term on date ``ds``, keyed by term name.

        Days are taken modulo the period, so values repeat exactly.
        """
        angle = (
            f"2 * pi() * pmod(unix_date(ds), {self.period_days}D) / {self.period_days}D"
        )
        return {
            f"{self.name}_{trig_func}_{harmonic}": f"{trig_func}({angle} * {harmonic})"
            for harmonic in range(1, self.order + 1)
            for trig_func in ("sin", "cos")
        }


SEASONALITIES = (Seasonality("yearly", 365.25, 10), Seasonality("weekly", 7.0, 3))
FOURIER_FEATURES = {
    term: sql_expr
    for seasonality in SEASONALITIES
    for term, sql_expr in seasonality.waves().items()
}
FOURIER_TERMS = list(FOURIER_FEATURES)


def build_fourier_array() -> Column:
    """Return an array of all Fourier features for date ``ds``, in ``FOURIER_TERMS`` order."""
    return expr(f"array({', '.join(FOURIER_FEATURES.values())})")


def scaled_time(date: Column) -> Column:
    """Scale a date so that the vendor's ``origin`` maps to 0 and ``origin + span_days`` maps to 1."""
    return date_diff(date, "origin") / col("span_days")


def with_trend_features(series_df: DataFrame, value_col: str) -> DataFrame:
    """Add ``origin``, ``span_days``, ``scaled_time`` and ``changepoint_no`` (null except on changepoints).

    Only days with a non-null ``value_col`` are counted. Changepoints are evenly spaced over those days
    rather than calendar days, so none fall in a gap in the history.
    """
    vendor_window = Window.partitionBy("vendor_no").orderBy("ds")
    running_window = vendor_window.rowsBetween(
        Window.unboundedPreceding, Window.currentRow
    )
    full_window = vendor_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    has_value = col(value_col).isNotNull()
    observation_date = when(has_value, col("ds"))
    first_date = F.min(observation_date).over(full_window)
    last_date = F.max(observation_date).over(full_window)
    indexed_df = series_df.withColumns(
        {
            "origin": coalesce(first_date, F.min("ds").over(full_window)),
            "span_days": greatest(date_diff(last_date, first_date), lit(1)),
            "day_no": when(has_value, count(value_col).over(running_window) - 1),
            "last_candidate": floor(
                count(value_col).over(full_window) * CHANGEPOINT_PERCENT / 100
            )
            - 1,
        }
    )

    # Changepoint j falls on day round(j * spacing), so each day only has to check the nearest j.
    day_no = col("day_no")
    last_candidate = col("last_candidate")
    spacing = last_candidate / least(last_candidate, lit(MAX_CHANGEPOINTS))
    nearest_index = rint(day_no / spacing)
    changepoint_no = when(
        day_no.between(1, last_candidate),
        when(rint(nearest_index * spacing) == day_no, nearest_index),
    )
    return indexed_df.withColumns(
        {
            "scaled_time": scaled_time(col("ds")),
            "changepoint_no": changepoint_no.cast("int"),
        }
    ).drop("day_no", "last_candidate")


def changepoints(series_df: DataFrame, value_col: str) -> DataFrame:
    """Return the dates on which each vendor's trend may change slope."""
    changepoints_df = with_trend_features(series_df, value_col).filter(
        col("changepoint_no").isNotNull()
    )
    return changepoints_df.select("vendor_no", "changepoint_no", "ds", "scaled_time")


def build_fourier_table(dates_df: DataFrame) -> DataFrame:
    """Return one row per distinct date ``ds`` and Fourier ``term``."""
    fourier_df = (
        dates_df.select("ds")
        .distinct()
        .select("ds", posexplode(build_fourier_array()).alias("term_no", "wave"))
    )
    term = array_literal(FOURIER_TERMS, "string")[col("term_no")]
    return fourier_df.select(
        "ds",
        term.alias("term"),
        zero_if_negligible(col("wave"), 1e-9).alias("feature_value"),
    )


def build_holiday_table(
    dates_df: DataFrame, holidays: Holidays = US_HOLIDAYS
) -> DataFrame:
    """Return vendor dates that fall on a ``holiday``; ``is_observed`` flags holidays shifted from a weekend."""
    date = col("ds")
    return dates_df.select(
        "vendor_no",
        date,
        get_holiday_or_observed_name(date, holidays).alias("holiday"),
        get_holiday_name(date, holidays).isNull().alias("is_observed"),
    ).filter(col("holiday").isNotNull())
