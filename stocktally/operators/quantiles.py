"""Exact quantiles without a global sort or collecting a column into one task.

Spark's exact ``percentile`` holds every distinct value in one buffer. This module instead locates
each target rank by iterative histogram refinement. Each pass counts values in ordered bins and keeps
the bin containing the rank; the next pass subdivides only that bin. The initial bins are 1% wide on
a logarithmic scale, so they suit any value range, and each later pass narrows them by a factor of
several thousand. Once a bin is small enough, each distinct value gets its own bin.

Millions of values usually take two passes, and a hundred billion take four. Double precision limits
the number of passes to five. Tasks shuffle only per-bin aggregates, so even a value that makes up a
third of the table causes no skew.
"""

from __future__ import annotations

import math
from collections.abc import Mapping, Sequence
from fractions import Fraction
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    exists,
    get,
    inline,
    lit,
    ln,
    rint,
    signum,
    transform,
    when,
)

from stocktally.functions.arithmetic import coalesce_zero
from stocktally.functions.literals import array_literal
from stocktally.operators.variables import Variables

QUARTILES = (0.25, 0.5, 0.75)
BINS_PER_PASS = 4096
MAX_COLLECTED_VALUES = 100_000
_BINS_PER_LOG_UNIT = 100
# Upper bound on abs(ln(x)) for any positive finite double.
_LOG_RANGE = 750


class _Rank(NamedTuple):
    variable_no: int
    position: int


class _Bin(NamedTuple):
    """A bin of ``size`` values of one variable from ``low`` to ``high``, beginning at sorted position ``start``."""

    variable_no: int
    low: float
    high: float
    start: int
    size: int

    def holds(self, rank: _Rank) -> bool:
        return (
            rank.variable_no == self.variable_no
            and 0 <= rank.position - self.start < self.size
        )

    def value_at(self, position: int) -> float | None:
        """Return the value at a position in this bin, or None if the bin's bounds do not determine it."""
        if position == self.start or self.low == self.high:
            return self.low
        return self.high if position == self.start + self.size - 1 else None


def exact_quantiles(
    variables: Variables,
    probabilities: Sequence[float | Fraction],
    max_collected_values: int = MAX_COLLECTED_VALUES,
) -> list[list[float | None]]:
    """Compute each variable's quantiles, interpolating linearly at position p * (n - 1).

    Positions use exact arithmetic: 0.15 means 15/100, and one third can be passed as a ``Fraction``.
    A quantile is None if the variable has no values or it falls between -inf and +inf. The DataFrame
    is scanned several times, so it should be materialized.
    """
    exact_probs = [Fraction(str(probability)) for probability in probabilities]
    if not all(0 <= prob <= 1 for prob in exact_probs):
        raise ValueError(f"probabilities must lie between 0 and 1: {probabilities}")

    stacked_df = variables.stacked()
    bins, counts = _compute_initial_bins(stacked_df, exact_probs)
    pending_ranks = {
        _Rank(variable_no, round_fn(prob * (count - 1)))
        for variable_no, count in counts.items()
        for prob in exact_probs
        for round_fn in (math.floor, math.ceil)
    }
    values_by_rank: dict[_Rank, float | None] = {}
    while pending_ranks:
        bins_by_rank = {rank: _find_bin_for_rank(rank, bins) for rank in pending_ranks}
        values_by_rank |= {
            rank: bin_.value_at(rank.position) for rank, bin_ in bins_by_rank.items()
        }
        pending_ranks = {rank for rank in pending_ranks if values_by_rank[rank] is None}
        if pending_ranks:
            bins = _refine_bins(
                stacked_df,
                {rank: bins_by_rank[rank] for rank in pending_ranks},
                max_collected_values,
            )
    return [
        [
            (
                _interpolate_quantile(
                    values_by_rank, variable_no, prob * (counts[variable_no] - 1)
                )
                if variable_no in counts
                else None
            )
            for prob in exact_probs
        ]
        for variable_no in range(len(variables))
    ]


def _compute_initial_bins(
    stacked_df: DataFrame, probabilities: Sequence[Fraction]
) -> tuple[list[_Bin], dict[int, int]]:
    """Return the log-scale bins around each quantile and the value count of each non-empty variable."""
    value = col("value")
    bin_key = coalesce_zero(
        signum(value) * rint((ln(F.abs(value)) + _LOG_RANGE) * _BINS_PER_LOG_UNIT)
    )
    positions = transform(
        array_literal(map(float, probabilities), "double"),
        lambda prob: prob * (col("total") - 1),
    )
    bins_with_totals = _cells_near(
        stacked_df.select(
            "variable_no", lit(0).alias("offset"), bin_key.alias("cell"), value
        ),
        positions,
    )
    return [bin_ for bin_, _ in bins_with_totals], {
        bin_.variable_no: total for bin_, total in bins_with_totals
    }


def _refine_bins(
    stacked_df: DataFrame, bins_by_rank: Mapping[_Rank, _Bin], max_collected_values: int
) -> list[_Bin]:
    """Subdivide the given bins and return the sub-bins around their target ranks."""
    variable_nos = range(max(rank.variable_no for rank in bins_by_rank) + 1)
    parent_bins = [
        [
            bin_._asdict()
            for bin_ in set(bins_by_rank.values())
            if bin_.variable_no == variable_no
        ]
        for variable_no in variable_nos
    ]
    positions = [
        [rank.position for rank in bins_by_rank if rank.variable_no == variable_no]
        for variable_no in variable_nos
    ]

    value = col("value")
    low = col("low")
    high = col("high")
    equal_width_key = rint((value - low) / (high - low) * BINS_PER_PASS)
    bin_key = when(col("size") <= max_collected_values, value).otherwise(
        equal_width_key
    )
    parent_type = "struct<low double, high double, start long, size long>"
    variable_parent_bins = get(
        array_literal(parent_bins, f"array<{parent_type}>"), "variable_no"
    )
    binned_df = (
        stacked_df.select("*", inline(variable_parent_bins))
        .filter(value.between(low, high))
        .select(
            "variable_no", col("start").alias("offset"), bin_key.alias("cell"), value
        )
    )
    return [
        bin_
        for bin_, _ in _cells_near(
            binned_df, get(array_literal(positions, "array<long>"), "variable_no")
        )
    ]


def _cells_near(values: DataFrame, positions: Column) -> list[tuple[_Bin, int]]:
    """Count values by bin key (``cell``) and collect only the bins within two ranks of one of ``positions``.

    Values with the same ``variable_no`` and ``offset`` form a window partition whose positions start
    at that offset. Each bin is returned with the ``total`` value count of its partition.
    """
    window = Window.partitionBy("variable_no", "offset").orderBy("cell")
    start, size = col("start"), col("size")
    rows = (
        values.groupBy("variable_no", "offset", "cell")
        .agg(
            F.min("value").alias("low"),
            F.max("value").alias("high"),
            F.count("*").alias("size"),
        )
        .select(
            "variable_no",
            "low",
            "high",
            (col("offset") + F.sum(size).over(window) - size).alias("start"),
            size,
            F.sum(size)
            .over(
                window.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
            )
            .alias("total"),
        )
        .filter(
            exists(
                positions,
                lambda position: position.between(start - 2, start + size + 1),
            )
        )
        .collect()
    )
    return [(_Bin(*bin_fields), total) for *bin_fields, total in rows]


def _find_bin_for_rank(rank: _Rank, bins: Sequence[_Bin]) -> _Bin:
    for bin_ in bins:
        if bin_.holds(rank):
            return bin_
    raise RuntimeError(
        "the rows changed between two passes; store the frame before taking its quantiles"
    )


def _interpolate_quantile(
    values: Mapping[_Rank, float], variable_no: int, position: Fraction
) -> float | None:
    lower = values[_Rank(variable_no, math.floor(position))]
    upper = values[_Rank(variable_no, math.ceil(position))]
    if math.isinf(lower) or math.isinf(upper):
        return None if lower == -upper else lower + upper
    return lower + (upper - lower) * float(position % 1)
