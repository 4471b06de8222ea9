"""Compare profit margins between top sellers and low sellers."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    avg,
    col,
    count,
    count_if,
    explode,
    inline,
    lit,
    percentile_approx,
    struct,
    when,
)

from stocktally.functions.arithmetic import finite
from stocktally.operators.distributions import HISTOGRAM_BINS, DistributionProfile
from stocktally.operators.inference import (
    CONFIDENCE_LEVEL,
    SIGNIFICANCE_LEVEL,
    compute_confidence_intervals,
    welch_test,
)
from stocktally.operators.quantiles import exact_quantiles
from stocktally.operators.variables import Variables
from stocktally.profiling.sketches import QUANTILE_ACCURACY

TOP, LOW = "top", "low"
SEGMENT_QUANTILES = {TOP: 0.75, LOW: 0.25}
_SALES_COLUMN = "total_sales_dollars"


@dataclass(frozen=True)
class Segments:
    """Materialized summary rows segmented by sales. Thresholds are inclusive, so a row can be in both segments."""

    rows: DataFrame
    thresholds: dict[str, float | None]

    @classmethod
    def by_quartiles(cls, df: DataFrame) -> Segments:
        """Split at the exact sales quartiles."""
        (quartiles,) = exact_quantiles(
            Variables.of(df, _SALES_COLUMN), list(SEGMENT_QUANTILES.values())
        )
        return cls(df, dict(zip(SEGMENT_QUANTILES, quartiles, strict=True)))

    @classmethod
    def by_estimated_quartiles(
        cls, df: DataFrame, accuracy: int = QUANTILE_ACCURACY
    ) -> Segments:
        """Split at approximate sales quartiles, computed in one pass with a rank error of at most ``2 / accuracy``."""
        approx_quartiles = percentile_approx(
            col(_SALES_COLUMN).cast("double"),
            list(SEGMENT_QUANTILES.values()),
            accuracy,
        )
        estimates = df.agg(approx_quartiles).first()[0] or [None, None]
        return cls(df, dict(zip(SEGMENT_QUANTILES, estimates, strict=True)))

    def members(self) -> DataFrame:
        """Return one row per segment and member."""
        tags = [
            when(
                is_member,
                struct(
                    lit(segment).alias("segment"),
                    self._threshold(segment).alias("threshold"),
                ),
            )
            for segment, is_member in self._conditions().items()
        ]
        return self.rows.withColumn("tag", explode(array_compact(array(*tags)))).select(
            "tag.segment",
            "vendor_number",
            "brand",
            _SALES_COLUMN,
            "profit_margin",
            "tag.threshold",
        )

    def overview(self) -> DataFrame:
        """Return each segment's row count, mean margin and ``threshold`` (min sales for top, max sales for low)."""
        threshold_aggs = {TOP: F.min, LOW: F.max}
        segment_stats = [
            struct(
                lit(segment).alias("segment"),
                count("*").alias("profitable_rows"),
                threshold_aggs[segment](when(is_member, col(_SALES_COLUMN))).alias(
                    "threshold"
                ),
                count_if(is_member).alias("row_count"),
                avg(when(is_member, finite("profit_margin"))).alias("mean_margin"),
            )
            for segment, is_member in self._conditions().items()
        ]
        segments_df = self.rows.agg(array(*segment_stats).alias("segments")).select(
            inline("segments")
        )
        return segments_df.filter(col("profitable_rows") > 0)

    def margin_curves(self, bins: int = HISTOGRAM_BINS) -> DataFrame:
        """Return the ``x`` and ``y`` points of each segment's margin histogram and density curve."""
        profile = DistributionProfile.measure(self._margins())
        low = col("range_low")
        high = col("range_high")
        histogram_df = profile.histograms(bins).select(
            "segment",
            lit("histogram").alias("curve"),
            col("bin_no").alias("point_no"),
            (low + (col("bin_no") + 0.5) * (high - low) / bins).alias("x"),
            col("row_count").cast("double").alias("y"),
        )
        density_df = (
            profile.densities()
            .withColumn("curve", lit("density"))
            .withColumnRenamed("density", "y")
        )
        return histogram_df.unionByName(density_df)

    def margin_intervals(self, confidence: float = CONFIDENCE_LEVEL) -> DataFrame:
        """Return a confidence interval for each segment's mean margin."""
        intervals_df = compute_confidence_intervals(self._margins(), confidence)
        return intervals_df.withColumnsRenamed(
            {"count": "row_count", "mean": "mean_margin", "deviation": "std_margin"}
        )

    def margin_test(self, significance: float = SIGNIFICANCE_LEVEL) -> DataFrame:
        """Run Welch's t-test on the mean margins of top and low sellers."""
        return welch_test(self.rows, "profit_margin", self._conditions(), significance)

    def _threshold(self, segment: str) -> Column:
        return lit(self.thresholds[segment]).cast("double")

    def _conditions(self) -> dict[str, Column]:
        sales = col(_SALES_COLUMN).cast("double")
        return {TOP: sales >= self._threshold(TOP), LOW: sales <= self._threshold(LOW)}

    def _margins(self) -> Variables:
        return Variables.of(self.rows, "profit_margin").split(
            "segment", self._conditions()
        )
