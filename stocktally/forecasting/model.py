"""Fit one model per vendor and generate predictions from stored models for any dates.

Each model is a single row of native Spark columns, so models can be stored, joined and scored without Python UDFs.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable, Sequence
from statistics import NormalDist

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_position,
    col,
    concat,
    date_add,
    explode,
    expr,
    format_string,
    lit,
    map_from_arrays,
    map_keys,
    map_values,
    sequence,
    size,
    sqrt,
    transform,
    try_divide,
    when,
)

from stocktally.forecasting.features import (
    MAX_CHANGEPOINTS,
    SEASONALITIES,
    FOURIER_TERMS,
    build_fourier_array,
    scaled_time,
    with_trend_features,
)
from stocktally.forecasting.holidays import get_holiday_or_observed_name
from stocktally.forecasting.posterior import Posterior, build_hinge_basis
from stocktally.forecasting.settings import (
    DEFAULT_FORECAST_SETTINGS,
    MULTIPLICATIVE,
    ForecastSettings,
)
from stocktally.functions.arithmetic import floor_at_zero, coalesce_zero
from stocktally.functions.literals import array_literal
from stocktally.operators.columns import with_computed_columns

_FIT_SCHEMA = (
    "vendor_no long, vendor_name string, origin date, span_days int, last_ds date, converged boolean, "
    "y_scale double, m double, k double, sigma double, changepoints array<double>, deltas array<double>, "
    "wave_effects array<double>, holiday_effects array<double>"
)


def fit_models(
    series_df: DataFrame,
    settings: ForecastSettings = DEFAULT_FORECAST_SETTINGS,
    *,
    strict: bool = True,
) -> DataFrame:
    """Fit one model per vendor from a series with one row per vendor and day.

    A vendor whose target values are all null gets a model that predicts 0. ``vendor_name`` is taken
    from the vendor's first day. Fitting reuses the partitioning from ``repartition_by_vendor``.
    A fit that does not converge fails the job; pass ``strict=False`` to report it in the
    ``converged`` column instead.
    """
    holiday_names = array_literal(
        (holiday.name for holiday in settings.holidays), "string"
    )
    features_df = with_trend_features(series_df, settings.target_column).select(
        "vendor_no",
        "vendor_name",
        "origin",
        "span_days",
        "ds",
        "scaled_time",
        "changepoint_no",
        col(settings.target_column).cast("double").alias("y"),
        build_fourier_array().alias("waves"),
        coalesce_zero(
            array_position(
                holiday_names,
                get_holiday_or_observed_name(col("ds"), settings.holidays),
            )
        ).alias("holiday_no"),
    )
    return (
        features_df.groupBy("vendor_no")
        .applyInArrow(_make_vendor_fitter(settings, strict), _FIT_SCHEMA)
        .withColumns(
            {
                "holiday_effects": map_from_arrays(holiday_names, "holiday_effects"),
                "target": lit(settings.target),
                "seasonality_mode": lit(settings.seasonality_mode),
            }
        )
    )


def _make_vendor_fitter(
    settings: ForecastSettings, strict: bool
) -> Callable[[pa.Table], pa.Table]:
    is_multiplicative = settings.seasonality_mode == MULTIPLICATIVE
    prior_scales = settings.changepoint_prior_scale, settings.seasonality_prior_scale
    max_steps = settings.max_steps
    fourier_term_count = len(FOURIER_TERMS)
    holiday_numbers = np.arange(1, len(settings.holidays) + 1)

    def fit_vendor(history):
        history = history.sort_by("ds")
        observed = history.filter(history["y"].is_valid())
        values = observed["y"].to_numpy()
        times = observed["scaled_time"].to_numpy()
        changepoints = times[observed["changepoint_no"].is_valid().to_numpy()]
        fourier_features = (
            observed["waves"]
            .combine_chunks()
            .flatten()
            .to_numpy()
            .reshape(-1, fourier_term_count)
        )
        features = np.hstack(
            [
                fourier_features,
                observed["holiday_no"].to_numpy()[:, None] == holiday_numbers,
            ]
        )
        y_scale = np.abs(values).max(initial=0) or 1.0

        posterior = Posterior(
            values / y_scale,
            build_hinge_basis(times, changepoints),
            features,
            is_multiplicative,
            *prior_scales,
        )
        estimate, converged = posterior.find_mode(max_steps)
        if strict and not converged:
            raise RuntimeError(
                f"the fit of vendor {history['vendor_no'][0]} has not converged after {max_steps} steps"
            )

        intercept, slope = estimate.trend[:2]
        scalars = {
            "converged": converged,
            "y_scale": y_scale,
            "m": intercept,
            "k": slope,
            "sigma": estimate.noise,
        }
        vectors = {
            "changepoints": changepoints,
            "deltas": estimate.trend[2:],
            "wave_effects": estimate.effects[:fourier_term_count],
            "holiday_effects": estimate.effects[fourier_term_count:],
        }
        return pa.table(
            {
                name: history[name][:1]
                for name in ("vendor_no", "vendor_name", "origin", "span_days")
            }
            | {"last_ds": history["ds"][-1:]}
            | {name: [value] for name, value in scalars.items()}
            | {
                name: pa.array([vector], pa.list_(pa.float64()))
                for name, vector in vectors.items()
            }
        )

    return fit_vendor


def predict(
    models_df: DataFrame,
    dates_df: DataFrame,
    settings: ForecastSettings = DEFAULT_FORECAST_SETTINGS,
) -> DataFrame:
    """Add the forecast components, ``yhat`` and its prediction interval to rows with ``vendor_no`` and ``ds``.

    ``trend`` is in the target's unit. The other components use the same unit in an additive model
    and are fractions of the trend in a multiplicative one. Sales cannot be negative, so the forecast
    and its bounds are floored at 0. Only ``holidays`` and ``interval_width`` are read from ``settings``.
    """
    return _compute_predictions(
        dates_df.join(models_df, "vendor_no"), dates_df.columns, settings
    )


def predict_horizon(
    models_df: DataFrame, settings: ForecastSettings = DEFAULT_FORECAST_SETTINGS
) -> DataFrame:
    """Like :func:`predict`, but for the horizon after each model's history. Requires no sales data or shuffle."""
    horizon_df = models_df.withColumn(
        "days_ahead", explode(sequence(lit(1), lit(settings.horizon_days)))
    )
    return _compute_predictions(
        horizon_df.withColumn("ds", date_add("last_ds", "days_ahead")),
        ["vendor_no", "ds"],
        settings,
    )


def _compute_predictions(
    model_dates_df: DataFrame,
    passthrough_columns: Sequence[str],
    settings: ForecastSettings,
) -> DataFrame:
    date = col("ds")
    time = col("_time")
    y_scale = col("y_scale")
    is_multiplicative = col("seasonality_mode") == MULTIPLICATIVE
    effect_scale = when(is_multiplicative, 1.0).otherwise(y_scale)

    changepoint_adjustment = _sum_terms(
        f"coalesce(get(deltas, {j}) * greatest(_time - get(changepoints, {j}), 0), 0)"
        for j in range(MAX_CHANGEPOINTS)
    )
    effects = {
        seasonality.name: _sum_terms(
            f"get(wave_effects, {FOURIER_TERMS.index(term)}) * {term_sql}"
            for term, term_sql in seasonality.waves().items()
        )
        for seasonality in SEASONALITIES
    }
    effects["holidays"] = coalesce_zero(
        col("holiday_effects")[get_holiday_or_observed_name(date, settings.holidays)]
    )
    components_df = model_dates_df.withColumn("_time", scaled_time(date)).withColumns(
        {
            "trend": y_scale * (col("m") + col("k") * time + changepoint_adjustment),
            "_trend_variance": _trend_variance(time),
            **{name: effect * effect_scale for name, effect in effects.items()},
        }
    )

    trend = col("trend")
    total_effect = sum(map(col, effects))
    point_forecast = when(is_multiplicative, trend * (1 + total_effect)).otherwise(
        trend + total_effect
    )
    trend_variance = col("_trend_variance")
    drift_variance = when(
        is_multiplicative, F.pow(1 + total_effect, 2) * trend_variance
    ).otherwise(trend_variance)
    half_width = (
        NormalDist().inv_cdf((1 + settings.interval_width) / 2)
        * y_scale
        * sqrt(F.pow("sigma", 2) + drift_variance)
    )
    return with_computed_columns(
        components_df, {"_centre": point_forecast, "_half_width": half_width}
    ).select(
        *passthrough_columns,
        "vendor_name",
        "target",
        "trend",
        *effects,
        floor_at_zero("_centre").alias("yhat"),
        floor_at_zero(col("_centre") - col("_half_width")).alias("yhat_lower"),
        floor_at_zero(col("_centre") + col("_half_width")).alias("yhat_upper"),
    )


def build_coefficient_table(models_df: DataFrame) -> DataFrame:
    """Unpivot the model coefficients to one row per vendor and ``term``."""
    scalar_columns = ["y_scale", "m", "k", "sigma"]
    delta_terms = transform(
        "deltas", lambda _, index: format_string("delta_%d", index + 1)
    )
    terms = concat(
        lit(scalar_columns),
        delta_terms,
        array_literal(FOURIER_TERMS, "string"),
        map_keys("holiday_effects"),
    )
    values = concat(
        array(*scalar_columns), "deltas", "wave_effects", map_values("holiday_effects")
    )
    return models_df.select(
        "vendor_no",
        explode(map_from_arrays(terms, values)).alias("term", "coefficient"),
    )


def _sum_terms(terms: Iterable[str]) -> Column:
    """Build an unrolled sum of SQL terms, which supports codegen; an array aggregate would be interpreted."""
    return expr(" + ".join(terms))


def _trend_variance(time: Column) -> Column:
    """Return the trend variance, assuming future changepoints match the historical frequency and magnitude.

    With S Laplace-distributed slope changes per unit of time, of mean magnitude lambda, the variance
    after time u is ``2 * S * lambda**2 * u**3 / 3``. This closed form replaces trend simulation, so
    intervals are deterministic.
    """
    total_abs_change = aggregate(
        "deltas", lit(0.0), lambda acc, delta: acc + F.abs(delta)
    )
    variance_rate = coalesce_zero(
        try_divide(2 * F.pow(total_abs_change, 2), size("deltas"))
    )
    return when(time > 1, variance_rate * F.pow(time - 1, 3) / 3).otherwise(0.0)
