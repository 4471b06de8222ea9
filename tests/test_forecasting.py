"""Forecasting tests: recovery of synthetic components, optimizer convergence, and holdout accuracy."""

import re
from datetime import date, timedelta
from pathlib import Path

import hypothesis
import numpy as np
import pandas as pd
import pytest
from hypothesis import strategies as st
from pandas.tseries.holiday import USFederalHolidayCalendar
from pyspark.errors import PySparkException
from pyspark.sql import functions as F
from pyspark.sql.functions import col, date_from_unix_date, lit, to_date, weekday

from stocktally.forecasting import queries
from stocktally.forecasting.features import build_holiday_table
from stocktally.forecasting.holidays import US_HOLIDAYS, FixedDateHoliday
from stocktally.forecasting.model import fit_models, predict_horizon
from stocktally.forecasting.outlook import (
    FORECAST_COLUMNS,
    backtest,
    rank_vendors_by_forecast,
    forecast,
)
from stocktally.forecasting.posterior import Posterior, build_hinge_basis
from stocktally.forecasting.series import (
    SalesHistory,
    filter_by_min_history,
    aggregate_vendor_days,
)
from stocktally.forecasting.settings import (
    ADDITIVE,
    MULTIPLICATIVE,
    SEASONALITY_MODES,
    ForecastSettings,
)
from stocktally.plans.forecast import (
    CSV_FOLDER,
    FORECAST_TABLE,
    build_forecast_file_index,
    run_forecast,
)
from stocktally.sources.tables import SALES, read_source
from tests.support import (
    assert_same_rows,
    run_sql_definition,
    get_final_plan,
    frame,
    rows_to_dicts,
    rows_of,
)

START_DATE = date(2021, 1, 1)
INTERVAL_COLUMNS = ["yhat_lower", "yhat", "yhat_upper"]
KEY_COLUMNS = ["vendor_no", "ds"]


def make_daily_sales(vendor, values, start=START_DATE):
    return [
        {
            "vendor_no": vendor,
            "vendor_name": f"V{vendor}",
            "sales_date": str(start + timedelta(offset)),
        }
        | {"sales_dollars": round(value, 2), "sales_quantity": round(value)}
        for offset, value in enumerate(values)
    ]


def forecast_of(spark, rows, settings):
    series = filter_by_min_history(aggregate_vendor_days(frame(spark, SALES, rows)))
    return (
        forecast(series, settings)
        .toPandas()
        .sort_values(KEY_COLUMNS, ignore_index=True)
    )


def get_top_vendor_extents(data_dir):
    return (
        run_sql_definition(data_dir, "series_extent")
        .to_pandas()
        .merge(run_sql_definition(data_dir, "top_vendor_ids").to_pandas())
    )


def assert_valid_intervals(forecasts):
    intervals = forecasts[INTERVAL_COLUMNS].to_numpy(dtype=float)
    assert np.isfinite(intervals).all()
    assert (np.diff(intervals, prepend=0, axis=1) >= 0).all()


def assert_beats_weekday_means(forecasts, data_dir, column):
    days = (
        run_sql_definition(data_dir, "forecast_series")
        .to_pandas()
        .dropna(subset=column)
        .merge(forecasts, on=KEY_COLUMNS)
    )
    days = days[days.groupby("vendor_no").ds.transform("size") >= 365]
    actual = days[column].astype(float)
    weekday_mean = actual.groupby(
        [days.vendor_no, days.ds.map(date.weekday)]
    ).transform("mean")
    assert ((actual - days.yhat) ** 2).sum() <= ((actual - weekday_mean) ** 2).sum()
    assert actual.between(days.yhat_lower, days.yhat_upper).mean() >= 0.9
    assert (days.yhat_upper - days.yhat_lower).mean() <= 5 * np.sqrt(
        ((actual - days.yhat) ** 2).mean()
    )


@pytest.fixture(scope="module")
def largest(spark, filled_dir):
    """Return the persisted forecast for the top vendors as a pandas DataFrame."""
    return (
        queries.vendor_sales_forecast(spark, filled_dir)
        .withColumn("ds", to_date("ds"))
        .toPandas()
    )


@pytest.mark.parametrize("mode", SEASONALITY_MODES)
def test_forecast_recovers_synthetic_components(spark, mode):
    day = np.arange(1096 + 90)
    trend = 1000 + 0.8 * day - 1.1 * np.maximum(day - 500, 0)
    scale = 1 if mode == MULTIPLICATIVE else 1000
    weekly = scale * np.array([0.2, 0.3, -0.1, -0.2, -0.1, -0.1, 0.0])[day % 7]
    yearly = scale * 0.15 * np.sin(2 * np.pi * day / 365.25)
    holiday_dates = [
        date(2021, 7, 4),
        date(2021, 7, 5),
        date(2022, 7, 4),
        date(2023, 7, 4),
    ]
    holidays = (
        scale
        * 0.5
        * np.isin(
            day, [(holiday_date - START_DATE).days for holiday_date in holiday_dates]
        )
    )
    effect = weekly + yearly + holidays
    y_true = trend * (1 + effect) if mode == MULTIPLICATIVE else trend + effect
    y_noisy = y_true + np.random.default_rng(3).normal(0, 10, len(day))

    result = forecast_of(
        spark,
        make_daily_sales(1, y_noisy[:1096].tolist()),
        ForecastSettings(seasonality_mode=mode),
    )

    np.testing.assert_allclose(result.trend, trend, rtol=0.01)
    np.testing.assert_allclose(result.weekly, weekly, atol=0.005 * scale)
    np.testing.assert_allclose(result.yearly, yearly, atol=0.01 * scale)
    np.testing.assert_allclose(result.holidays, holidays, atol=0.03 * scale)
    np.testing.assert_allclose(result.yhat[1096:], y_true[1096:], rtol=0.03)
    assert (
        0.92
        <= ((result.yhat_lower <= y_noisy) & (y_noisy <= result.yhat_upper)).mean()
        <= 0.98
    )
    width = (result.yhat_upper - result.yhat_lower).to_numpy()
    assert width[-1] > width[1095]


def test_negative_forecast_is_clipped_to_zero(spark):
    result = forecast_of(
        spark,
        make_daily_sales(1, range(800, 0, -1)),
        ForecastSettings(seasonality_mode=ADDITIVE),
    )
    assert result.trend.iloc[-1] < 0
    assert list(result[INTERVAL_COLUMNS].iloc[-1]) == [0, 0, 0]


@pytest.mark.parametrize("holidays", [(), (FixedDateHoliday("founding_day", 3, 3),)])
def test_forecast_supports_custom_holidays(spark, holidays):
    values = [
        300 if f"{START_DATE + timedelta(offset):%m-%d}" == "03-03" else 100
        for offset in range(1096)
    ]
    result = forecast_of(
        spark, make_daily_sales(1, values), ForecastSettings(holidays=holidays)
    )
    assert result.set_index("ds").holidays[date(2024, 3, 3)] == pytest.approx(
        2 * len(holidays), abs=0.01
    )


def test_observed_holidays_match_us_federal_calendar(spark):
    day = date_from_unix_date(col("id").cast("int") + 12_000)
    days = spark.range(365 * 30).select(lit(1).alias("vendor_no"), day.alias("ds"))
    observed_holidays = build_holiday_table(days).where(weekday("ds") < 5)
    start, end = days.agg(F.min("ds"), F.max("ds")).first()
    assert {row.ds for row in observed_holidays.collect()} == set(
        USFederalHolidayCalendar().holidays(start, end).date
    )


def test_forecast_is_independent_of_other_vendors_and_row_order(spark):
    rng = np.random.default_rng(4)
    vendor_rows = make_daily_sales(1, rng.gamma(3, 50, 200).tolist())
    other_rows = make_daily_sales(2, rng.gamma(3, 900, 400).tolist())
    expected = forecast_of(spark, vendor_rows, ForecastSettings())
    result = forecast_of(spark, (vendor_rows + other_rows)[::-1], ForecastSettings())
    pd.testing.assert_frame_equal(
        result[result.vendor_no == 1], expected, check_exact=True
    )


def test_fitted_coefficients_are_coordinatewise_optimal(spark, filled_dir):
    fits = queries.forecast_fit(spark, filled_dir).toPandas()
    changepoints = (
        run_sql_definition(filled_dir, "trend_changepoints")
        .to_pandas()
        .sort_values("changepoint_no")
    )
    series = (
        run_sql_definition(filled_dir, "forecast_series")
        .to_pandas()
        .dropna(subset="sales_dollars")
        .sort_values("ds")
    )
    features = (
        run_sql_definition(filled_dir, "seasonality_features")
        .to_pandas()
        .pivot(index="ds", columns="term")
        .feature_value
    )
    holiday_dates = run_sql_definition(filled_dir, "holiday_features").to_pandas()
    for holiday in US_HOLIDAYS:
        features[holiday.name] = features.index.isin(
            holiday_dates.ds[holiday_dates.holiday == holiday.name]
        ).astype(float)
    assert np.isfinite(fits.coefficient).all()
    assert set(fits.vendor_no) == set(changepoints.vendor_no)

    for vendor, fit in fits.groupby("vendor_no"):
        days, vendor_changepoints = (
            series[series.vendor_no == vendor],
            changepoints[changepoints.vendor_no == vendor],
        )
        terms = [
            "sigma",
            "m",
            "k",
            *(f"delta_{number}" for number in vendor_changepoints.changepoint_no),
            *features.columns,
        ]
        coefficients = fit.set_index("term").coefficient
        assert sorted(coefficients.index) == sorted([*terms, "y_scale"])
        dollars = days.sales_dollars.to_numpy(dtype=float)
        assert coefficients.y_scale == (np.abs(dollars).max() or 1)
        if len(days) >= 100:
            elapsed = np.array([(day - days.ds.iloc[0]).days for day in days.ds])
            times = elapsed / elapsed[-1]
            feature_matrix = features.loc[days.ds].to_numpy()
            data = (
                dollars / coefficients.y_scale,
                times,
                vendor_changepoints.scaled_time.to_numpy(),
                feature_matrix,
            )
            assert_local_optimum(coefficients[terms].to_numpy(), *data)


@hypothesis.settings(max_examples=60, deadline=None, derandomize=True)
@hypothesis.given(
    st.lists(
        st.integers(-(10**13), 10**13) | st.integers(0, 3), min_size=5, max_size=150
    )
)
def test_find_mode_converges_to_local_optimum_for_arbitrary_values(amounts):
    values = np.array(amounts) / max(*map(abs, amounts), 1)
    times = np.linspace(0, 1, len(amounts))
    changepoints = times[1:-1:7]
    features = np.sin(np.outer(np.arange(len(values)), [0.02, 0.04, 0.9, 1.8]))
    mode, converged = Posterior(
        values, build_hinge_basis(times, changepoints), features, True, 0.05
    ).find_mode()
    assert converged
    assert_local_optimum(
        np.r_[mode.noise, mode.trend, mode.effects],
        values,
        times,
        changepoints,
        features,
    )


def assert_local_optimum(params, *data):
    step_sizes = [
        sign * 10.0**power for sign in (1, -1) for power in np.arange(-6, 1, 0.5)
    ]
    perturbations = np.vstack(
        [step_size * np.eye(len(params)) for step_size in step_sizes]
    )
    assert (
        log_posteriors(params + perturbations, *data).max()
        <= log_posteriors(params[None], *data)[0] + 1e-4
    )


def log_posteriors(candidates, values, times, changepoints, features):
    """Compute the reference log posterior for each candidate row of (sigma, m, k, deltas, betas)."""
    sigma = np.maximum(candidates[:, 0], 0.001)
    linear_coefs = candidates[:, 1:3]
    deltas, betas = np.split(candidates[:, 3:], [len(changepoints)], axis=1)
    trend = (
        linear_coefs[:, :1]
        + linear_coefs[:, 1:] * times
        + deltas @ np.maximum(times - changepoints[:, None], 0)
    )
    rss = ((values - trend * (1 + betas @ features.T)) ** 2).sum(axis=1)
    normal_penalty = (
        (linear_coefs**2).sum(axis=1) / 50 + (betas**2).sum(axis=1) / 200 + 2 * sigma**2
    )
    prior_penalty = normal_penalty + np.abs(deltas).sum(axis=1) / 0.05
    return -len(values) * np.log(sigma) - rss / (2 * sigma**2) - prior_penalty


def test_top_vendor_forecast_covers_full_calendar_and_uses_first_vendor_name(
    filled_dir, largest
):
    days = run_sql_definition(filled_dir, "forecast_calendar").to_pandas()
    days = days.merge(get_top_vendor_extents(filled_dir))
    assert_same_rows(
        largest[[*KEY_COLUMNS, "vendor_name"]].values,
        days[[*KEY_COLUMNS, "vendor_name"]].values,
    )
    assert set(largest.target) == {"SalesDollars"}
    assert_valid_intervals(largest)


def test_all_vendor_forecast_covers_full_calendar(spark, data_dir):
    result = queries.forecast_all_vendors(spark, data_dir)
    assert_same_rows(
        result.select(*KEY_COLUMNS),
        run_sql_definition(data_dir, "forecast_calendar").select(KEY_COLUMNS),
    )
    assert_valid_intervals(result.toPandas())


def test_fits_beat_weekday_mean_baseline_and_intervals_cover_actuals(spark, sample_dir):
    assert_beats_weekday_means(
        queries.forecast_vs_actual(spark, sample_dir).toPandas(),
        sample_dir,
        "sales_dollars",
    )
    assert_beats_weekday_means(
        queries.forecast_all_vendors(spark, sample_dir).toPandas(),
        sample_dir,
        "sales_quantity",
    )


def test_components_reconstruct_forecast(spark, filled_dir, largest):
    components = queries.forecast_components(spark, filled_dir).toPandas()
    assert_same_rows(
        components[[*KEY_COLUMNS, "yhat"]].values,
        largest[[*KEY_COLUMNS, "yhat"]].values,
    )
    reconstructed = components.trend * (
        1 + components.weekly + components.yearly + components.holidays
    )
    np.testing.assert_allclose(components.yhat, reconstructed.clip(0), atol=1e-6)

    weekly = components.weekly.groupby(
        [components.vendor_no, components.ds.map(date.weekday)]
    )
    assert (weekly.nunique() == 1).all()
    np.testing.assert_allclose(weekly.first().groupby("vendor_no").sum(), 0, atol=1e-9)
    assert set(components.ds[components.holidays != 0]) <= set(
        run_sql_definition(filled_dir, "holiday_features")["ds"].to_pylist()
    )


def test_actuals_are_left_joined_to_forecast(spark, filled_dir, largest):
    actuals = {
        (row[0], row[2]): row[3]
        for row in rows_of(run_sql_definition(filled_dir, "forecast_series"))
    }
    expected = [
        (vendor, day, actual := actuals.get((vendor, day)), yhat, lower, upper)
        + (None if actual is None else not lower <= float(actual) <= upper,)
        for vendor, day, lower, yhat, upper in largest[
            KEY_COLUMNS + INTERVAL_COLUMNS
        ].values
    ]
    assert_same_rows(queries.forecast_vs_actual(spark, filled_dir), expected)


def test_summary_sums_forecast_after_global_max_sales_date(spark, filled_dir, largest):
    cutoff = max(
        run_sql_definition(filled_dir, "daily_vendor_sales")["ds"]
        .drop_null()
        .to_pylist()
    )
    totals = (
        largest[largest.ds > cutoff]
        .groupby(["vendor_no", "vendor_name"])
        .yhat.agg(["size", "sum"])
        .reset_index()
    )
    ranked = totals.sort_values(["sum", "vendor_no"], ascending=[False, True]).values
    expected = [
        (*row, rank, f"{row[-1]:,.2f}") for rank, row in enumerate(ranked, start=1)
    ]
    assert_same_rows(queries.forecast_summary(spark, filled_dir), expected)


def test_ranking_counts_fewer_forecast_days_when_history_ends_early(spark):
    rows = [
        sale
        for lag_days in (0, 10, 90)
        for sale in make_daily_sales(
            lag_days, [5] * 20, START_DATE - timedelta(lag_days)
        )
    ]
    sales = frame(spark, SALES, rows)
    totals = rank_vendors_by_forecast(
        forecast(filter_by_min_history(aggregate_vendor_days(sales))),
        SalesHistory.of(sales).latest_day,
    )
    assert_same_rows(totals.select("vendor_no", "days_counted"), [(0, 90), (10, 80)])


def test_backtest_split_and_baseline_mae_match_reference(spark, filled_dir):
    series = (
        run_sql_definition(filled_dir, "forecast_series")
        .to_pandas()
        .dropna(subset="sales_dollars")
    )
    train_mask = series.ds <= series.ds.max() - timedelta(90)
    expected = []
    for vendor, dollars in series.sales_dollars.astype(float).groupby(series.vendor_no):
        train = dollars[train_mask]
        test = dollars[~train_mask]
        if len(train) >= 14 and len(test):
            expected.append(
                (vendor, len(train), len(test), (test - train.mean()).abs().mean())
            )
    result = queries.forecast_backtest(spark, filled_dir).toArrow()
    assert_same_rows(result.select(range(4)), expected)
    assert np.isfinite(result.to_pandas().to_numpy()).all()


def test_long_histories_meet_holdout_accuracy_thresholds(spark, sample_dir):
    scores = (
        queries.forecast_backtest(spark, sample_dir)
        .where("train_days >= 730")
        .toPandas()
    )
    baseline_mae, model_mae, coverage = np.average(
        scores[["baseline_mae", "model_mae", "coverage"]], 0, scores.test_days
    )
    assert len(scores) >= 10
    assert model_mae <= 1.1 * baseline_mae
    assert coverage >= 0.85


@pytest.mark.parametrize(
    "query",
    [
        queries.forecast_fit,
        queries.vendor_sales_forecast,
        queries.forecast_csv_per_vendor,
        queries.forecast_components,
        queries.forecast_vs_actual,
        queries.forecast_summary,
        queries.forecast_ranking,
        queries.forecast_backtest,
    ],
)
def test_queries_return_no_rows_for_empty_sales(spark, empty_dir, query):
    assert query(spark, empty_dir).collect() == []


def test_job_skips_short_histories_without_substituting_other_vendors(spark, warehouse):
    invalid_date_rows = [{"vendor_no": 4, "sales_date": "soon", "sales_dollars": 9000}]
    valid_rows = (
        make_daily_sales(1, [90] * 13)
        + make_daily_sales(2, [50] * 14)
        + make_daily_sales(3, [1] * 30)
    )
    sales = frame(spark, SALES, valid_rows + invalid_date_rows)
    run = run_forecast(
        sales, warehouse, ForecastSettings(horizon_days=5), vendor_count=3
    )

    assert_same_rows(run.skipped, [(1, 13), (4, 0)])
    assert rows_of(warehouse.read(FORECAST_TABLE).groupBy("vendor_no").count()) == [
        (2, 19)
    ]
    (csv_path,) = Path(warehouse.folder(CSV_FOLDER)).glob(
        "*2_SalesDollars_forecast.csv/*.csv"
    )
    exported = pd.read_csv(csv_path)
    assert tuple(exported.columns) == FORECAST_COLUMNS
    assert exported.ds.is_monotonic_increasing
    assert_same_rows(exported.values, run.forecasts)


def test_persisted_models_reproduce_forecast_without_sales_data(
    spark, tiny_dir, warehouse
):
    run = run_forecast(
        read_source(spark, tiny_dir, SALES),
        warehouse,
        vendor_count=None,
        write_csv=False,
    )
    models = warehouse.read(f"{FORECAST_TABLE}_models")
    assert models.where("NOT converged").isEmpty()
    assert (
        len(models.inputFiles()) == 8
    ), "the fits should have been spread over all shuffle partitions"
    predictions = (
        predict_horizon(models)
        .withColumn("ds", col("ds").cast("string"))
        .select(*FORECAST_COLUMNS)
    )
    assert predictions.count() == 90 * models.count()
    assert predictions.exceptAll(run.forecasts).isEmpty()


def test_run_overwrites_only_its_own_outputs(spark, warehouse):
    def run(rows, target="SalesDollars"):
        return run_forecast(
            frame(spark, SALES, rows),
            warehouse,
            ForecastSettings(target, horizon_days=1),
        )

    run(make_daily_sales(1, [5] * 14) + make_daily_sales(2, [5] * 15))
    run(make_daily_sales(1, [5] * 16), "SalesQuantity")
    run(make_daily_sales(1, [5] * 17))
    assert run(make_daily_sales(1, [5] * 3)).forecasts.isEmpty()

    index = build_forecast_file_index(spark, warehouse.folder(CSV_FOLDER)).select(
        "output_name", "row_count"
    )
    assert dict(rows_of(index)) == {
        "1_SalesDollars_forecast.csv": 18,
        "1_SalesQuantity_forecast.csv": 17,
        "2_SalesDollars_forecast.csv": 16,
    }
    assert warehouse.read(FORECAST_TABLE).count() == 18
    for target in ("SalesDollars", "SalesQuantity"):
        ranking = warehouse.read(f"{FORECAST_TABLE}_ranking_{target}")
        assert rows_of(ranking.select("target", "rank_no", "vendor_no")) == [
            (target, 1, 1)
        ]


def test_ranking_includes_all_forecast_vendors_and_breaks_ties_by_lowest_id(
    spark, warehouse
):
    rows = [
        sale
        for vendor in range(16)
        for sale in make_daily_sales(vendor, [100 - vendor // 2] * 14)
    ]
    ranking = run_forecast(
        frame(spark, SALES, rows), warehouse, vendor_count=15, write_csv=False
    ).ranking
    assert_same_rows(
        ranking.select("rank_no", "vendor_no"), enumerate(range(15), start=1)
    )
    assert dict(ranking.dtypes)["rank_no"] == "int"


def test_rankings_cover_all_vendors_and_match_summary(spark, awkward_dir):
    extents = (
        run_sql_definition(awkward_dir, "series_extent")
        .to_pandas()
        .dropna()
        .query("days_behind < 90")
    )
    ranked = queries.forecast_ranking(spark, awkward_dir).toPandas()
    assert set(ranked.target) == {"SalesDollars", "SalesQuantity"}
    for _, ranking in ranked.sort_values(
        ["forecast_total", "vendor_no"], ascending=[False, True]
    ).groupby("target"):
        assert list(ranking.rank_no) == list(range(1, len(extents) + 1))
        expected = zip(
            extents.vendor_no,
            extents.vendor_name,
            90 - extents.days_behind,
            strict=True,
        )
        assert_same_rows(
            ranking[["vendor_no", "vendor_name", "days_counted"]].values, expected
        )
    summary = queries.forecast_summary(spark, awkward_dir).toPandas()
    joined = summary.merge(ranked[ranked.target == "SalesDollars"], "left", "vendor_no")
    np.testing.assert_allclose(joined.forecast_total, joined.forecast_dollars)


def test_unconverged_fit_is_reported_or_raises(spark, warehouse, caplog):
    sales = frame(
        spark,
        SALES,
        make_daily_sales(7, np.random.default_rng(5).gamma(3, 50, 200).tolist()),
    )
    one_step_settings = ForecastSettings(max_steps=1)
    assert rows_of(
        run_forecast(sales, warehouse, one_step_settings, write_csv=False).unconverged
    ) == [(7, "V7", False)]
    assert "1 fits have not converged" in caplog.text
    with pytest.raises(PySparkException, match="vendor 7 has not converged"):
        fit_models(aggregate_vendor_days(sales), one_step_settings).collect()


def test_tighter_seasonality_prior_improves_short_history_accuracy(spark):
    rng = np.random.default_rng(6)
    rows = [
        sale
        for vendor in range(12)
        for sale in make_daily_sales(vendor, rng.gamma(3, 50, 60 + 90).tolist())
    ]
    series = aggregate_vendor_days(frame(spark, SALES, rows))
    default_scores, tight_prior_scores = (
        backtest(series, settings).toPandas().mean()
        for settings in (
            ForecastSettings(),
            ForecastSettings(seasonality_prior_scale=0.01),
        )
    )
    assert tight_prior_scores.model_mae < min(
        0.5 * default_scores.model_mae, 1.3 * tight_prior_scores.baseline_mae
    )
    assert tight_prior_scores.coverage > max(default_scores.coverage, 0.85)


def test_csv_index_lists_outputs_for_both_targets(spark, awkward_dir):
    extents = get_top_vendor_extents(awkward_dir)
    expected = [
        (row.vendor_no, target, f"{row.vendor_no}_{target}_forecast.csv")
        + (row.day_count + 90, row.first_ds, row.forecast_end)
        for row in extents[extents.can_forecast].itertuples()
        for target in ("SalesDollars", "SalesQuantity")
    ]
    assert_same_rows(queries.forecast_csv_per_vendor(spark, awkward_dir), expected)


@pytest.mark.parametrize(
    "choice",
    [
        {"target": "Profit"},
        {"seasonality_mode": "both"},
        {"horizon_days": 0},
        {"interval_width": 95},
        {"changepoint_prior_scale": 0},
        {"seasonality_prior_scale": 0},
    ],
)
def test_invalid_settings_are_rejected(choice):
    with pytest.raises(ValueError, match=next(iter(choice))):
        ForecastSettings(**choice)


@pytest.mark.parametrize("vendor_count", [2, None])
def test_sales_history_ranks_by_total_sales_and_keeps_first_name_variant_per_day(
    spark, vendor_count
):
    rows = [(1, "A", "2021-01-01", 1)] * 2 + [
        (1, "B", "2021-01-01", 50),
        (1, None, "2021-01-02", None),
    ]
    rows += [
        (1, "A", "2021-01-02", 1),
        (2, "C", "soon", 40),
        (3, "D", "2021-01-03", 30),
    ]
    rows += [(None, "E", "9999-12-31T23:00-05:00", 99)]
    sales = frame(
        spark,
        SALES,
        rows_to_dicts("vendor_no vendor_name sales_date sales_dollars", rows),
    )
    history = SalesHistory.of(sales, vendor_count)

    top_vendor_rows = [
        (1, "A", START_DATE, 2, None),
        (1, None, date(2021, 1, 2), None, None),
        (2, "C", None, 40, None),
    ]
    other_rows = [] if vendor_count else [(3, "D", date(2021, 1, 3), 30, None)]
    assert rows_of(history.days.orderBy(*KEY_COLUMNS)) == top_vendor_rows + other_rows
    assert rows_of(spark.range(1).select(history.latest_day.cast("string"))) == [
        ("+10000-01-01",)
    ]


@pytest.mark.parametrize("vendor_count", [2, None])
def test_empty_sales_history_has_null_latest_day(spark, empty_dir, vendor_count):
    history = SalesHistory.of(read_source(spark, empty_dir, SALES), vendor_count)
    assert history.days.isEmpty()
    assert rows_of(spark.range(1).select(history.latest_day)) == [(None,)]


def test_reading_sales_history_scans_only_selected_vendors(spark):
    history = SalesHistory.of(
        frame(
            spark, SALES, make_daily_sales(1, [9] * 3) + make_daily_sales(2, [1] * 20)
        ),
        1,
    )
    assert spark.read.parquet(*history.days.inputFiles()).count() == 3
    assert "FileScan" not in get_final_plan(spark.range(1).select(history.latest_day))


def test_changepoints_skip_days_where_first_name_variant_has_null_sales(
    spark, warehouse
):
    days = [START_DATE + timedelta(offset) for offset in range(14)]
    rows = (
        make_daily_sales(1, [0, -1] * 7) * 2
        + make_daily_sales(2, [1] * 13)
        + make_daily_sales(None, [1] * 14)
    )
    rows += rows_to_dicts(
        "vendor_no vendor_name sales_date",
        [(1, None, str(days[0])), (1, "A", str(days[3])), (2, "V2", "")],
    )
    warehouse.replace(SALES, frame(spark, SALES, rows))

    expected = [
        (1, number, days[offset], (offset - 1) / 12)
        for number, offset in enumerate([2, *range(4, 11)], 1)
    ]
    assert_same_rows(queries.trend_changepoints(spark, warehouse.root), expected)


def test_changepoints_do_not_shuffle_amounts_after_daily_aggregation(
    spark, tiny_dir, capsys
):
    queries.trend_changepoints(spark, tiny_dir).explain("formatted")
    _, day_exchange, vendor_exchange = re.findall(
        r"Exchange\nInput .*\nArguments: .*", capsys.readouterr().out
    )
    assert "sales_dollars" not in day_exchange + vendor_exchange
    assert "REPARTITION_BY_NUM" in vendor_exchange
