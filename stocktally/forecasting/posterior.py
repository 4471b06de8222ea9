"""Maximum a posteriori (MAP) estimation of one vendor's model coefficients. This code runs on executors.

For a fixed trend, the seasonal coefficients and the noise have closed-form solutions. The optimizer
therefore updates only the trend, using Gauss-Newton steps that handle the Laplace prior exactly, and
solves for the other parameters after each step (variable projection; Golub and Pereyra, 1973).
"""

from __future__ import annotations

import sys
from dataclasses import dataclass
from typing import NamedTuple

import numpy as np
from pyspark import cloudpickle

# Standard deviations of the normal priors, for a series scaled to a maximum absolute value of 1.
TREND_PRIOR_SCALE = 5.0
FEATURE_PRIOR_SCALE = 10.0
NOISE_PRIOR_SCALE = 0.5
# Lower bound on the noise, which would otherwise go to 0 when a short series is fitted exactly.
MIN_NOISE = 0.001

# The optimizer has converged when a step improves the log posterior by less than this.
TOLERANCE = 1e-7
MAX_STEPS = 5000
# Iteration limit for the lasso solver. Hitting it is safe: every proposal is still checked against the posterior.
_PROPOSAL_STEPS = 500
_LINE_SEARCH_STEP_SIZES = 0.5 ** np.arange(20)
# Damping toward the current estimate keeps each step's linear system nonsingular and vanishes at the optimum.
_DAMPING = 1e-6


class ParameterEstimate(NamedTuple):
    """Model parameters at one iteration. ``trend`` holds the intercept, the slope and each slope change."""

    trend: np.ndarray
    effects: np.ndarray
    noise: float
    log_posterior: float


@dataclass(frozen=True)
class Posterior:
    """The posterior over model parameters, given one scaled series and its design matrices."""

    values: np.ndarray
    trend_basis: np.ndarray
    features: np.ndarray
    multiplicative: bool
    changepoint_prior_scale: float
    feature_prior_scale: float = FEATURE_PRIOR_SCALE

    def find_mode(self, max_steps: int = MAX_STEPS) -> tuple[ParameterEstimate, bool]:
        """Maximize the posterior starting from a flat trend; return the best estimate and whether it converged."""
        initial_trend = np.zeros(self.trend_basis.shape[1])
        initial_trend[0] = np.abs(self.values).sum() / max(len(self.values), 1)
        best = self._completed(initial_trend, NOISE_PRIOR_SCALE)
        for _ in range(max_steps):
            direction = self._proposed_trend(best) - best.trend
            candidates = (
                self._completed(best.trend + step_size * direction, best.noise)
                for step_size in _LINE_SEARCH_STEP_SIZES
            )
            accepted = next(
                (
                    candidate
                    for candidate in candidates
                    if candidate.log_posterior >= best.log_posterior
                ),
                best,
            )
            if accepted.log_posterior - best.log_posterior < TOLERANCE:
                return accepted, True
            best = accepted
        return best, False

    def _completed(self, trend: np.ndarray, noise: float) -> ParameterEstimate:
        """Given a trend, solve for the optimal effects at the previous noise level, then for the optimal noise."""
        trend_values = self.trend_basis @ trend
        basis = self._effect_basis(trend_values)
        ridge = (noise / self.feature_prior_scale) ** 2 * np.eye(basis.shape[1])
        effects = np.linalg.solve(
            basis.T @ basis + ridge, basis.T @ (self.values - trend_values)
        )
        residuals = self.values - trend_values - basis @ effects
        sample_count = len(residuals)
        rss = residuals @ residuals

        denominator = sample_count + np.sqrt(
            sample_count**2 + 4 * rss / NOISE_PRIOR_SCALE**2
        )
        noise = (
            max(np.sqrt(2 * rss / denominator), MIN_NOISE)
            if sample_count
            else MIN_NOISE
        )
        normal_terms = (
            rss / noise**2
            + (noise / NOISE_PRIOR_SCALE) ** 2
            + trend[:2] @ trend[:2] / TREND_PRIOR_SCALE**2
            + effects @ effects / self.feature_prior_scale**2
        )
        laplace_term = np.abs(trend[2:]).sum() / self.changepoint_prior_scale
        return ParameterEstimate(
            trend,
            effects,
            float(noise),
            -sample_count * np.log(noise) - normal_terms / 2 - laplace_term,
        )

    def _proposed_trend(self, estimate: ParameterEstimate) -> np.ndarray:
        """Linearize the model at ``estimate`` and solve for the trend, eliminating the effects by Schur complement."""
        trend_values = self.trend_basis @ estimate.trend
        effect_basis = self._effect_basis(trend_values)
        trend_basis = self.trend_basis
        if self.multiplicative:
            trend_basis = trend_basis * (1 + self.features @ estimate.effects)[:, None]
        design = np.hstack([trend_basis, effect_basis]) / estimate.noise
        response = (
            self.values - trend_values + trend_basis @ estimate.trend
        ) / estimate.noise

        trend_size = len(estimate.trend)
        precision = np.full(design.shape[1], self.feature_prior_scale**-2.0)
        precision[:2], precision[2:trend_size] = TREND_PRIOR_SCALE**-2, 0
        gram = design.T @ design + np.diag(precision)
        moment = design.T @ response
        coupling = np.linalg.solve(
            gram[trend_size:, trend_size:], gram[trend_size:, :trend_size]
        ).T
        return _solve_lasso(
            gram[:trend_size, :trend_size]
            - coupling @ gram[trend_size:, :trend_size]
            + _DAMPING * np.eye(trend_size),
            moment[:trend_size]
            - coupling @ moment[trend_size:]
            + _DAMPING * estimate.trend,
            penalty=(np.arange(trend_size) >= 2) / self.changepoint_prior_scale,
            start=estimate.trend,
        )

    def _effect_basis(self, trend_values: np.ndarray) -> np.ndarray:
        return (
            self.features * trend_values[:, None]
            if self.multiplicative
            else self.features
        )


def build_hinge_basis(times: np.ndarray, changepoints: np.ndarray) -> np.ndarray:
    """Build the trend design matrix: columns for the intercept, the slope and each changepoint's slope change."""
    return np.column_stack(
        [np.ones_like(times), times, np.maximum(times[:, None] - changepoints, 0)]
    )


def _solve_lasso(
    gram: np.ndarray, moment: np.ndarray, penalty: np.ndarray, start: np.ndarray
) -> np.ndarray:
    """Minimize ``x @ gram @ x / 2 - moment @ x + penalty @ abs(x)`` by the active-set method of Osborne et al. (2000)."""
    coefs = start.copy()
    signs = np.sign(coefs) * (penalty > 0)
    for _ in range(_PROPOSAL_STEPS):
        active_set = np.flatnonzero((penalty == 0) | (signs != 0))
        candidate = np.zeros_like(coefs)
        candidate[active_set] = np.linalg.solve(
            gram[active_set[:, None], active_set],
            (moment - penalty * signs)[active_set],
        )
        zero_crossings = np.flatnonzero(candidate * signs < 0)
        if zero_crossings.size:
            step_sizes = coefs[zero_crossings] / (
                coefs[zero_crossings] - candidate[zero_crossings]
            )
            coefs += step_sizes.min() * (candidate - coefs)
            leaving_index = zero_crossings[step_sizes.argmin()]
            coefs[leaving_index] = signs[leaving_index] = 0
            continue
        coefs = candidate
        neg_gradient = moment - gram @ coefs
        neg_gradient[active_set] = 0
        entering_index = np.argmax(np.abs(neg_gradient) - penalty)
        if abs(neg_gradient[entering_index]) <= penalty[entering_index] * (1 + 1e-9):
            break
        signs[entering_index] = np.sign(neg_gradient[entering_index])
    return coefs


# Serialize this module with each task, so the library does not need to be installed on executors.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
