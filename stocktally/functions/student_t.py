"""Tail probabilities and critical values of Student's t distribution, which Spark SQL lacks.

The column functions are intended for aggregated data, with one row per test or interval.
"""

from __future__ import annotations

import math
import sys
from collections.abc import Callable

import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import Column
from pyspark.sql.functions import arrow_udf, lit

# Above this many degrees of freedom, the normal expansion is more accurate than log-gamma differences.
_LARGE_DOF_THRESHOLD = 1e5
_MAX_FRACTION_TERMS = 10_000
_BISECTION_STEPS = 60


def two_sided_p_value(t: Column, degrees: Column) -> Column:
    """Return the two-sided p-value of the statistic ``t``, or null if either argument is null."""
    return _apply_arrow_udf(tail_probability, t, degrees)


def t_critical(confidence: float, degrees: Column) -> Column:
    """Return the two-sided critical value for a confidence level, or null if ``degrees`` is null."""
    if not 0 < confidence < 1:
        raise ValueError(f"confidence must lie between 0 and 1, not {confidence}")
    return _apply_arrow_udf(critical_value, lit(confidence), degrees)


def tail_probability(t: float, degrees: float) -> float:
    """Compute P(|T| >= |t|) as the regularised incomplete beta function I(v / (v + t^2); v/2, 1/2)."""
    ratio = t * t / degrees
    if ratio == 0 or math.isinf(ratio):
        return float(ratio == 0)
    if degrees > _LARGE_DOF_THRESHOLD:
        # Hill, "Algorithm 395: Student's t-distribution", Communications of the ACM, 1970.
        adjusted_dof = degrees - 0.5
        z_squared = adjusted_dof * math.log1p(ratio)
        return math.erfc(
            math.sqrt(z_squared / 2) * (1 + (z_squared + 3) / (48 * adjusted_dof**2))
        )
    a = degrees / 2
    b = 0.5
    x = 1 / (1 + ratio)
    one_minus_x = ratio / (1 + ratio)
    log_beta = math.lgamma(a) + math.lgamma(b) - math.lgamma(a + b)
    prefactor = math.exp(b * math.log(one_minus_x) - a * math.log1p(ratio) - log_beta)
    if x < (a + 1) / (a + b + 2):
        return prefactor / (a * _beta_continued_fraction(a, b, x))
    return 1 - prefactor / (b * _beta_continued_fraction(b, a, one_minus_x))


def critical_value(confidence: float, degrees: float) -> float:
    """Use bisection to find the t value whose two-sided tail probability is ``1 - confidence``."""
    low, high = 0.0, 1.0
    while tail_probability(high, degrees) > 1 - confidence:
        low, high = high, 2 * high
    for _ in range(_BISECTION_STEPS):
        mid = (low + high) / 2
        low, high = (
            (mid, high)
            if tail_probability(mid, degrees) > 1 - confidence
            else (low, mid)
        )
    return high


def _beta_continued_fraction(a: float, b: float, x: float) -> float:
    """Evaluate the continued fraction 1 + d1/(1 + d2/(1 + ...)) of DLMF 8.17.22 using Lentz's method."""
    value, c, d = 1.0, 1.0, 0.0
    for index in range(1, _MAX_FRACTION_TERMS):
        m = index // 2
        factor = -(a + m) * (a + b + m) if index % 2 else m * (b - m)
        term = factor * x / ((a + index - 1) * (a + index))
        d = 1 / (1 + term * d or sys.float_info.min)
        c = 1 + term / c or sys.float_info.min
        value *= c * d
        if abs(c * d - 1) < 1e-15:
            break
    return value


def _apply_arrow_udf(
    func: Callable[[float, float], float], left: Column, right: Column
) -> Column:
    def apply_to_batch(left_values, right_values):
        pairs = zip(left_values.to_pylist(), right_values.to_pylist(), strict=True)
        return pa.array(
            [None if None in pair else func(*pair) for pair in pairs], pa.float64()
        )

    return arrow_udf(apply_to_batch, "double")(
        left.cast("double"), right.cast("double")
    )


# Pickle this module by value so that the library does not need to be installed on executors.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
