"""Approximate single-scan profiling of the raw tables, shuffling sketches instead of rows."""

from __future__ import annotations

import math
from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    col,
    count,
    date_format,
    explode,
    expr,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    inline,
    lit,
    percentile_approx,
    posexplode,
    spark_partition_id,
    struct,
    when,
    xxhash64,
)

from stocktally.functions.arithmetic import coalesce_zero, sum_or_zero
from stocktally.functions.dates import month_start
from stocktally.functions.text import strip
from stocktally.operators.joins import union_all

PERCENTILES = (15, 25, 50, 75, 85)
# Merged sketches can have twice the nominal 1 / accuracy error, so this bounds the rank error at 0.001.
QUANTILE_ACCURACY = 2000
# 2^15 registers give a relative standard error of 0.6%.
DISTINCT_SKETCH_BITS = 15
MIN_SUPPORT = 0.001
# Frequent-item sketches are large, so they are pre-merged in this many tasks per column before the final merge.
MERGE_TASKS = 256
ALL_MONTHS = "all"


def estimate_quantiles_by_key(
    df: DataFrame,
    key: str,
    columns: Sequence[str],
    percentiles: Sequence[int] = PERCENTILES,
    accuracy: int = QUANTILE_ACCURACY,
) -> DataFrame:
    """Estimate percentiles of each column per non-null key, with a rank error of at most ``2 / accuracy``."""
    probabilities = [percentile / 100 for percentile in percentiles]
    sketches = [
        struct(
            lit(name).alias("column_name"),
            count(name).alias("value_count"),
            percentile_approx(col(name).cast("double"), probabilities, accuracy).alias(
                "estimates"
            ),
        )
        for name in columns
    ]
    percentile_col = lit(list(percentiles))[col("position")]
    return (
        df.filter(col(key).isNotNull())
        .groupBy(key)
        .agg(array(*sketches).alias("columns"))
        .select(key, inline("columns"))
        .select("*", posexplode("estimates").alias("position", "estimate"))
        .select(
            key,
            "column_name",
            percentile_col.alias("percent_point"),
            "value_count",
            "estimate",
        )
    )


def estimate_monthly_distinct_counts(
    purchases: DataFrame, sketch_bits: int = DISTINCT_SKETCH_BITS
) -> DataFrame:
    """Estimate distinct vendors, brands and orders per month, plus a total from the merged monthly HLL sketches."""
    vendor = col("vendor_number")
    order = col("po_number")
    hll_inputs = {
        "vendor_count": vendor,
        "brand_count": col("brand"),
        "order_count": when(
            vendor.isNotNull() & order.isNotNull(), xxhash64(vendor, order)
        ),
    }
    monthly_df = purchases.groupBy(month_start("purchase_date").alias("month")).agg(
        count("*").alias("row_count"),
        *(
            hll_sketch_agg(value, sketch_bits).alias(name)
            for name, value in hll_inputs.items()
        ),
    )
    # A placeholder row ensures that the total row is emitted even for empty input.
    placeholder_df = purchases.sparkSession.range(0, 1, 1, 1).drop("id")
    labels = array_compact(array(lit(ALL_MONTHS), date_format("month", "yyyy-MM")))
    return (
        union_all([monthly_df, placeholder_df])
        .withColumn("month_label", explode(labels))
        .groupBy("month_label")
        .agg(
            sum_or_zero("row_count").alias("row_count"),
            *(
                coalesce_zero(hll_sketch_estimate(hll_union_agg(name, True))).alias(
                    name
                )
                for name in hll_inputs
            ),
        )
    )


def estimate_frequent_values(
    df: DataFrame, columns: Sequence[str], min_support: float = MIN_SUPPORT
) -> DataFrame:
    """Return each string column's trimmed values with a frequency of at least ``min_support``, with estimated counts.

    There are no false negatives. A frequent-items sketch with ``10 / min_support`` counters overestimates
    frequency by less than ``0.35 * min_support``, so no value rarer than ``0.65 * min_support`` is reported.
    """
    top_k = math.ceil(2 / min_support)
    num_counters = math.ceil(10 / min_support)
    return (
        df.unpivot([], list(columns), "column_name", "category")
        .filter(col("category").isNotNull())
        .withColumn("category", strip("category"))
        .withColumn("merge_task", spark_partition_id() % MERGE_TASKS)
        .groupBy("column_name", "merge_task")
        .agg(
            count("*").alias("values"),
            expr(f"approx_top_k_accumulate(category, {num_counters})").alias("sketch"),
        )
        .groupBy("column_name")
        .agg(
            F.sum("values").alias("value_count"),
            expr(f"approx_top_k_estimate(approx_top_k_combine(sketch), {top_k})").alias(
                "candidates"
            ),
        )
        .select(
            "column_name",
            inline("candidates").alias("category", "estimated_count"),
            "value_count",
        )
        .filter(col("estimated_count") / col("value_count") >= min_support)
    )
