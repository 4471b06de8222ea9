"""Statistics for summary tables, box plots, histograms and density curves.

Each operator collects a few statistics per variable in a first pass and then uses map-side aggregation,
so it scans its DataFrame more than once but shuffles very little data.
"""

from __future__ import annotations

import math
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    ceil,
    coalesce,
    col,
    count_if,
    exp,
    explode,
    floor,
    isnan,
    lit,
    rint,
    sequence,
    stddev_samp,
    try_divide,
    when,
)

from stocktally.functions.arithmetic import finite, sum_or_zero, zero_if_negligible
from stocktally.operators.joins import union_all
from stocktally.operators.quantiles import QUARTILES, exact_quantiles
from stocktally.operators.variables import Variables, per_variable

HISTOGRAM_BINS = 30
DENSITY_POINTS = 200
IQR_MULTIPLIER = 1.5
# Prevents rounding error from pushing a value across an outlier fence or bin edge that it lies on.
EDGE_TOLERANCE = 1e-9
MIN_DENSITY = 1e-30

# With this cell width and number of terms, the kernel's series expansion is accurate to double precision
# wherever the density is at least MIN_DENSITY. Beyond _KERNEL_RADIUS bandwidths, the kernel underflows.
_CELLS_PER_BANDWIDTH = 16
_SERIES_TERMS = 14
_KERNEL_RADIUS = 39


def describe(variables: Variables) -> DataFrame:
    """Compute the count, mean, sample standard deviation, min, max and exact quartiles of each variable.

    Infinite values are included, and NaN results are returned as null.
    """
    value, mean = col("value"), avg("value")
    stats_df = variables.aggregate(
        F.count(value).alias("value_count"),
        when(~isnan(mean), mean).alias("mean_value"),
        finite(stddev_samp(value)).alias("std_value"),
        F.min(value).alias("min_value"),
        F.max(value).alias("max_value"),
    )
    quartiles = (
        column.alias(name)
        for column, name in zip(
            _compute_quartiles(variables), ("p25", "p50", "p75"), strict=True
        )
    )
    return stats_df.select(
        *variables.labels(),
        "value_count",
        "mean_value",
        "std_value",
        "min_value",
        *quartiles,
        "max_value",
    )


def compute_box_plot_stats(variables: Variables) -> DataFrame:
    """Compute quartiles, whiskers and outlier counts for each variable with at least one finite value."""
    variables = variables.only_finite()
    q1, q2, q3 = _compute_quartiles(variables)
    side = col("side")
    inlier_value = when(side.isNull(), col("value"))
    return (
        variables.stacked()
        .withColumn("side", _classify_outlier(q1, q3))
        .groupBy("variable_no")
        .agg(
            *variables.labels(),
            F.count("*").alias("value_count"),
            q1.alias("q1"),
            q2.alias("q2"),
            q3.alias("q3"),
            F.min(inlier_value).alias("whisker_low"),
            F.max(inlier_value).alias("whisker_high"),
            count_if(side == "low").alias("low_outliers"),
            count_if(side == "high").alias("high_outliers"),
        )
        .drop("variable_no")
    )


def find_outliers(variables: Variables, keep: Sequence[str]) -> DataFrame:
    """Return one row per finite value outside its variable's IQR fences, including the ``keep`` columns."""
    variables = variables.only_finite()
    q1, _, q3 = _compute_quartiles(variables)
    return (
        variables.stacked(*keep)
        .select(
            *variables.labels(),
            *keep,
            col("value").alias("outlier_value"),
            _classify_outlier(q1, q3).alias("side"),
        )
        .filter(col("side").isNotNull())
    )


def _compute_quartiles(variables: Variables) -> list[Column]:
    return [
        per_variable(quartile)
        for quartile in zip(*exact_quantiles(variables, QUARTILES), strict=True)
    ]


def _classify_outlier(q1: Column, q3: Column) -> Column:
    value, iqr = col("value"), q3 - q1
    is_low_outlier = q1 - IQR_MULTIPLIER * iqr - value > EDGE_TOLERANCE * iqr
    is_high_outlier = value - (q3 + IQR_MULTIPLIER * iqr) > EDGE_TOLERANCE * iqr
    return when(is_low_outlier, "low").when(is_high_outlier, "high")


@dataclass(frozen=True)
class DistributionProfile:
    """Builds histograms and density curves of each variable's finite values from one shared statistics pass."""

    variables: Variables
    count: Column
    least: Column
    greatest: Column
    deviation: Column

    @classmethod
    def measure(cls, variables: Variables) -> DistributionProfile:
        """Collect the count, min, max and standard deviation of each variable in a single scan."""
        variables = variables.only_finite()
        rows = variables.aggregate(
            F.count("value"), F.min("value"), F.max("value"), stddev_samp("value")
        ).collect()
        _, *stats = zip(*sorted(rows), strict=True)
        return cls(variables, *map(per_variable, stats))

    def histograms(self, bins: int = HISTOGRAM_BINS) -> DataFrame:
        """Return the ``row_count`` of ``bins`` equal-width bins from ``range_low`` to ``range_high``.

        Empty bins are included, and a value on an edge falls in the upper bin. The range of a constant
        variable is padded by 0.5 on each side.
        """
        padding = when(self.least == self.greatest, 0.5).otherwise(0.0)
        low = self.least - padding
        high = self.greatest + padding
        # Above 2^53 the padding is lost to rounding, so fall back to the middle bin for such constants.
        position = coalesce(
            try_divide(bins * (col("value") - low), high - low), lit(bins / 2)
        )
        bin_no = F.least(floor(position + EDGE_TOLERANCE), lit(bins - 1)).cast("int")
        binned_df = self.variables.stacked().select(
            "variable_no", bin_no.alias("bin_no"), "value"
        )
        return (
            union_all([binned_df, self._grid("bin_no", bins, self.count > 0)])
            .groupBy("variable_no", "bin_no")
            .agg(F.count("value").alias("row_count"))
            .select(
                *self.variables.labels(),
                "bin_no",
                low.alias("range_low"),
                high.alias("range_high"),
                "row_count",
            )
        )

    def densities(self, num_points: int = DENSITY_POINTS) -> DataFrame:
        """Estimate the Gaussian kernel ``density`` at evenly spaced points ``x`` over each variable's range.

        Uses Scott's bandwidth and all values, without cross joining values and points. Let u and z be the
        offsets, in bandwidths, of a value and a point from the centre of the value's grid cell. The kernel
        is then exp(-z^2/2) * exp(-u^2/2) * exp(z*u), and the power series of the last factor needs only a
        few sums per cell (Greengard and Strain, "The Fast Gauss Transform", 1991). Constant variables
        produce no rows.
        """
        is_non_constant = self.greatest > self.least
        step = (self.greatest - self.least) / (num_points - 1)
        point_no = col("point_no")
        centre = col("cell_no") / _CELLS_PER_BANDWIDTH
        stride = col("stride")

        first_point = F.greatest(
            floor((centre - _KERNEL_RADIUS) / stride), lit(0)
        ).cast("int")
        last_point = F.least(
            ceil((centre + _KERNEL_RADIUS) / stride), lit(num_points - 1)
        ).cast("int")
        z, series = col("z"), lit(0.0)
        for power in reversed(range(_SERIES_TERMS)):
            series = col(f"moment_{power}") + series * z / (power + 1)
        kernels_df = (
            self._cell_moments(is_non_constant)
            .withColumn("stride", step / self._bandwidth())
            .withColumn("point_no", explode(sequence(first_point, last_point)))
            .withColumn("z", point_no * stride - centre)
            .select(
                "variable_no", "point_no", (exp(-z * z / 2) * series).alias("kernel")
            )
        )

        density = col("kernel") / (
            self.count * self._bandwidth() * math.sqrt(2 * math.pi)
        )
        x = when(point_no == num_points - 1, self.greatest).otherwise(
            self.least + point_no * step
        )
        return (
            union_all([kernels_df, self._grid("point_no", num_points, is_non_constant)])
            .groupBy("variable_no", "point_no")
            .agg(sum_or_zero("kernel").alias("kernel"))
            .select(
                *self.variables.labels(),
                "point_no",
                x.alias("x"),
                zero_if_negligible(density, MIN_DENSITY).alias("density"),
            )
        )

    def _bandwidth(self) -> Column:
        return self.deviation * F.pow(self.count, -1 / 5)

    def _cell_moments(self, condition: Column) -> DataFrame:
        """Sum exp(-u^2/2) * u^k over the values in each grid cell, for each power k in the series."""
        scaled_value, u = col("place"), col("u")
        terms = [col("weight")]
        while len(terms) < _SERIES_TERMS:
            terms.append(terms[-1] * u)
        return (
            self.variables.stacked()
            .filter(condition)
            .withColumn("place", (col("value") - self.least) / self._bandwidth())
            .withColumn(
                "cell_no", rint(scaled_value * _CELLS_PER_BANDWIDTH).cast("long")
            )
            .withColumn("u", scaled_value - col("cell_no") / _CELLS_PER_BANDWIDTH)
            .withColumn("weight", exp(-u * u / 2))
            .groupBy("variable_no", "cell_no")
            .agg(
                *(
                    F.sum(term).alias(f"moment_{power}")
                    for power, term in enumerate(terms)
                )
            )
        )

    def _grid(self, index_col: str, size: int, condition: Column) -> DataFrame:
        indices = explode(sequence(lit(0), lit(size - 1)))
        return self.variables.numbers().filter(condition).withColumn(index_col, indices)
