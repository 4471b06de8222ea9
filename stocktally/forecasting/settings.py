"""Forecast configuration and defaults."""

from __future__ import annotations

from dataclasses import dataclass

from stocktally.forecasting.holidays import US_HOLIDAYS, Holidays
from stocktally.forecasting.posterior import FEATURE_PRIOR_SCALE, MAX_STEPS

# Maps each target's reported name to its column in the daily series.
TARGET_COLUMNS = {"SalesDollars": "sales_dollars", "SalesQuantity": "sales_quantity"}
MULTIPLICATIVE, ADDITIVE = SEASONALITY_MODES = ("multiplicative", "additive")

HORIZON_DAYS = 90
# Two full weeks, so that a weekly pattern can repeat.
MIN_HISTORY_DAYS = 14


@dataclass(frozen=True)
class ForecastSettings:
    """Settings for model fitting and prediction.

    Multiplicative seasonality scales with the trend and suits growing sales; additive seasonality has
    a constant amplitude. A larger ``changepoint_prior_scale`` makes the trend more flexible.
    A smaller ``seasonality_prior_scale``, such as 0.01, keeps seasonal and holiday effects from overfitting
    a short history. A fit that has not converged after ``max_steps`` iterations is reported.
    """

    target: str = "SalesDollars"
    seasonality_mode: str = MULTIPLICATIVE
    horizon_days: int = HORIZON_DAYS
    interval_width: float = 0.95
    changepoint_prior_scale: float = 0.05
    holidays: Holidays = US_HOLIDAYS
    seasonality_prior_scale: float = FEATURE_PRIOR_SCALE
    max_steps: int = MAX_STEPS

    def __post_init__(self) -> None:
        if self.target not in TARGET_COLUMNS:
            raise ValueError(
                f"target must be one of {list(TARGET_COLUMNS)}, not {self.target!r}"
            )
        if self.seasonality_mode not in SEASONALITY_MODES:
            raise ValueError(
                f"seasonality_mode must be one of {SEASONALITY_MODES}, not {self.seasonality_mode!r}"
            )
        if self.horizon_days < 1:
            raise ValueError("horizon_days must be at least 1")
        if not 0 < self.interval_width < 1:
            raise ValueError("interval_width must lie between 0 and 1")
        for name in ("changepoint_prior_scale", "seasonality_prior_scale", "max_steps"):
            if getattr(self, name) <= 0:
                raise ValueError(f"{name} must be positive")

    @property
    def target_column(self) -> str:
        """The name of the target column in the daily series."""
        return TARGET_COLUMNS[self.target]


DEFAULT_FORECAST_SETTINGS = ForecastSettings()
