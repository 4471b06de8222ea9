"""Pairwise Pearson correlation of columns, computed for each pair on the rows where both are finite.

Each task reduces its partition to a few small matrices using matrix products, and Spark merges them as in
Chan, Golub and LeVeque, "Algorithms for Computing the Sample Variance" (1983). One SQL aggregate per
pair would be too wide for code generation, and MLlib does not support pairwise deletion of missing values.

Each mean is stored as an offset from an anchor, which is one of the column's values. Large ids therefore lose
no precision, and a constant column has a variance of exactly 0.
"""

from __future__ import annotations

import sys
from collections.abc import Iterator, Sequence
from functools import reduce
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    col,
    explode,
    floor,
    signum,
    sqrt,
    try_divide,
    when,
)

from stocktally.functions.arithmetic import sum_or_zero
from stocktally.functions.literals import array_literal
from stocktally.functions.names import column_named
from stocktally.operators.joins import union_all
from stocktally.operators.variables import get_numeric_columns

_PARTIAL_MOMENTS_SCHEMA = (
    "pair_no long, count long, products double, anchor_a double, anchor_b double, "
    "mean_a double, mean_b double, squares_a double, squares_b double"
)


def compute_correlations(
    df: DataFrame, columns: Sequence[str] | None = None
) -> DataFrame:
    """Return one row per ordered column pair; ``correlation`` is null if either is constant on the pair's rows."""
    columns = get_numeric_columns(df) if columns is None else list(columns)
    numeric_df = df.select(
        *(
            column_named(name).cast("double").alias(f"c{i}")
            for i, name in enumerate(columns)
        )
    )
    all_pairs = df.sparkSession.range(0, len(columns) ** 2, 1, 1).toDF("pair_no")
    index_a = floor(col("pair_no") / len(columns))
    index_b = col("pair_no") % len(columns)
    partial_moments = union_all(
        [
            numeric_df.mapInArrow(_compute_partition_moments, _PARTIAL_MOMENTS_SCHEMA),
            all_pairs,
        ]
    ).filter(index_a <= index_b)

    name_a, name_b = (
        array_literal(columns, "string")[index] for index in (index_a, index_b)
    )
    ordered_pairs = array_distinct(array(array(name_a, name_b), array(name_b, name_a)))
    is_perfect = (index_a == index_b) | (F.abs("pearson") > 1)
    return (
        _pearson_by_pair(partial_moments)
        .withColumn("pair", explode(ordered_pairs))
        .select(
            col("pair")[0].alias("column_a"),
            col("pair")[1].alias("column_b"),
            "pair_count",
            when(is_perfect, signum("pearson"))
            .otherwise(col("pearson"))
            .alias("correlation"),
        )
    )


def _pearson_by_pair(partial_moments: DataFrame) -> DataFrame:
    # Shift each partition's means to a common anchor, then centre them on the overall mean.
    count = col("count")
    pair_window = Window.partitionBy("pair_no")
    for side in "ab":
        anchor = col(f"anchor_{side}")
        mean = col(f"mean_{side}")
        partial_moments = partial_moments.withColumn(
            f"mean_{side}", anchor - F.min(anchor).over(pair_window) + mean
        )
        partial_moments = partial_moments.withColumn(
            f"mean_{side}",
            mean
            - F.sum(count * mean).over(pair_window) / F.sum(count).over(pair_window),
        )

    mean_a, mean_b = col("mean_a"), col("mean_b")
    norm_a = sqrt(F.sum(col("squares_a") + count * mean_a * mean_a))
    norm_b = sqrt(F.sum(col("squares_b") + count * mean_b * mean_b))
    pearson = try_divide(
        F.sum(col("products") + count * mean_a * mean_b), norm_a * norm_b
    )
    return partial_moments.groupBy("pair_no").agg(
        sum_or_zero(count).alias("pair_count"), pearson.alias("pearson")
    )


class _Moments(NamedTuple):
    """Pairwise moments: entry [a, b] of each matrix describes column a on the rows where both a and b are finite."""

    count: np.ndarray
    products: np.ndarray
    anchor: np.ndarray
    mean: np.ndarray
    squares: np.ndarray


def _compute_partition_moments(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    partials = (
        moments
        for batch in batches
        if batch.num_rows
        for moments in _compute_batch_moments(batch)
    )
    first = next(partials, None)
    if first is None:
        return
    total = reduce(_merge_moments, partials, first)
    stats = {
        "pair_no": np.arange(total.count.size),
        "count": total.count,
        "products": total.products,
    }
    for name in ("anchor", "mean", "squares"):
        stats |= {
            f"{name}_a": getattr(total, name),
            f"{name}_b": getattr(total, name).T,
        }
    has_rows = total.count.ravel() > 0
    yield pa.record_batch(
        {name: matrix.ravel()[has_rows] for name, matrix in stats.items()}
    )


def _compute_batch_moments(batch: pa.RecordBatch) -> Iterator[_Moments]:
    """Yield moments for each group of rows with the same missing-value pattern; most batches have very few groups."""
    values = np.column_stack(
        [column.to_numpy(zero_copy_only=False) for column in batch.columns]
    )
    is_finite = np.isfinite(values)
    patterns = np.packbits(is_finite, axis=1)
    order = np.lexsort(patterns.T)
    starts = np.flatnonzero(np.diff(patterns[order], axis=0).any(axis=1)) + 1
    for rows in np.split(order, starts):
        block = np.where(is_finite[rows[0]], values[rows], 0.0)
        pair_mask = np.outer(is_finite[rows[0]], is_finite[rows[0]])
        anchor = block[0]
        mean = (block - anchor).mean(axis=0)
        centred = block - anchor - mean
        products = centred.T @ centred
        yield _Moments(
            pair_mask * len(block),
            products,
            *(
                pair_mask * stat[:, None]
                for stat in (anchor, mean, products.diagonal())
            ),
        )


def _merge_moments(left: _Moments, right: _Moments) -> _Moments:
    count = left.count + right.count
    anchor = np.where(left.count > 0, left.anchor, right.anchor)
    delta = right.anchor - anchor + right.mean - left.mean
    right_fraction = right.count / np.maximum(count, 1)
    weight = left.count * right_fraction
    return _Moments(
        count=count,
        products=left.products + right.products + weight * (delta * delta.T),
        anchor=anchor,
        mean=left.mean + delta * right_fraction,
        squares=left.squares + right.squares + weight * delta * delta,
    )


# Pickle this module by value so that the library does not need to be installed on executors.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
