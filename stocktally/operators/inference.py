"""Confidence intervals and Welch's t-test, each computed in a single aggregation."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, col, sqrt, struct, try_divide, var_samp, when

from stocktally.functions.arithmetic import finite, zero_if_negligible
from stocktally.functions.student_t import t_critical, two_sided_p_value
from stocktally.operators.variables import Variables

CONFIDENCE_LEVEL = 0.95
SIGNIFICANCE_LEVEL = 0.05
MIN_P_VALUE = 1e-300


def compute_confidence_intervals(
    variables: Variables, confidence: float = CONFIDENCE_LEVEL
) -> DataFrame:
    """Compute a t confidence interval for the mean of each variable's finite values.

    The result also includes their ``count``, ``mean`` and sample standard ``deviation``.
    """
    moments_df = variables.aggregate(
        _aggregate_moments(col("value")).alias("moments")
    ).select("variable_no", "moments.*")
    count = col("count")
    mean = col("mean")
    stddev = sqrt("variance")
    half_width = t_critical(confidence, when(count > 1, count - 1)) * try_divide(
        stddev, sqrt(count)
    )
    return moments_df.withColumn("half_width", half_width).select(
        *variables.labels(),
        count,
        mean,
        stddev.alias("deviation"),
        (mean - col("half_width")).alias("ci_lower"),
        (mean + col("half_width")).alias("ci_upper"),
    )


def welch_test(
    df: DataFrame,
    value_col: str,
    groups: Mapping[str, Column],
    significance: float = SIGNIFICANCE_LEVEL,
) -> DataFrame:
    """Test whether the finite values of two groups of rows differ in mean, without assuming equal variances.

    Returns one row. The test result columns are null if either group has fewer than two values or both
    groups are constant.
    """
    group_a, group_b = groups
    moments_df = df.agg(
        *(
            _aggregate_moments(when(condition, col(value_col))).alias(name)
            for name, condition in groups.items()
        )
    )
    counts = {name: col(name)["count"] for name in groups}
    means = {name: col(name)["mean"] for name in groups}
    mean_variances = {
        name: try_divide(col(name)["variance"], counts[name]) for name in groups
    }
    dof_terms = {
        name: try_divide(mean_variances[name] * mean_variances[name], counts[name] - 1)
        for name in groups
    }

    diff_variance = mean_variances[group_a] + mean_variances[group_b]
    stats_df = moments_df.select(
        *(count.alias(f"{name}_count") for name, count in counts.items()),
        *(mean.alias(f"{name}_mean") for name, mean in means.items()),
        try_divide(means[group_a] - means[group_b], sqrt(diff_variance)).alias(
            "t_statistic"
        ),
        try_divide(
            diff_variance * diff_variance, dof_terms[group_a] + dof_terms[group_b]
        ).alias("degrees_of_freedom"),
    )
    return (
        stats_df.withColumn(
            "p_value", two_sided_p_value(col("t_statistic"), col("degrees_of_freedom"))
        )
        .withColumn("p_value", zero_if_negligible(col("p_value"), MIN_P_VALUE))
        .withColumn("significant", col("p_value") < significance)
    )


def _aggregate_moments(value: Column) -> Column:
    """Return a struct of the count, mean and sample variance of the finite values.

    The variance of a constant is set to exactly 0, since merging partial aggregates can introduce rounding error.
    """
    value = finite(value)
    is_constant = (F.count(value) > 1) & (F.min(value) == F.max(value))
    variance = when(is_constant, 0.0).otherwise(var_samp(value))
    return struct(
        F.count(value).alias("count"),
        avg(value).alias("mean"),
        variance.alias("variance"),
    )
