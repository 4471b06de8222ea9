"""Join helpers for handling skewed keys."""

from __future__ import annotations

from collections.abc import Iterable, Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import broadcast, explode, lit, pmod, sequence, xxhash64

DEFAULT_SALT_BUCKETS = 16
MAX_BROADCAST_ROWS = 500_000
_SALT_COLUMN = "_salt"


def salted_join(
    df: DataFrame,
    lookup_df: DataFrame,
    join_keys: Sequence[str],
    how: str,
    spread_by: Sequence[str],
    salts: int = DEFAULT_SALT_BUCKETS,
    *,
    unique: bool = False,
) -> DataFrame:
    """Join to a much smaller DataFrame, distributing each key's rows across ``salts`` salt buckets.

    The salt is a hash of the ``spread_by`` columns, so partitioning is deterministic across task
    retries. ``lookup_df`` is replicated once per salt. It has no broadcast hint because it grows with
    the data; Spark broadcasts it only while it is small enough.

    Set ``unique`` only if ``lookup_df`` has one row per key. The replicated rows are then deduplicated, which adds
    no shuffle after an aggregate and lets the optimizer prune a left join and its scan when its columns are unused.
    """
    if how not in ("inner", "left", "left_semi", "left_anti"):
        raise ValueError(
            f"a {how} join would repeat the unmatched rows of the copied side"
        )
    salted_df = df.withColumn(
        _SALT_COLUMN, pmod(xxhash64(*spread_by), lit(salts)).cast("int")
    )
    replicated_df = lookup_df.withColumn(
        _SALT_COLUMN, explode(sequence(lit(0), lit(salts - 1)))
    )
    if unique:
        replicated_df = replicated_df.dropDuplicates([*join_keys, _SALT_COLUMN])
    return salted_df.join(replicated_df, [*join_keys, _SALT_COLUMN], how).drop(
        _SALT_COLUMN
    )


def adaptive_skew_join(
    df: DataFrame, aggregated_df: DataFrame, join_keys: Sequence[str], how: str
) -> DataFrame:
    """Join to an aggregate too large to replicate, letting adaptive query execution (AQE) split hot keys.

    AQE splits a skewed partition only if both sides come directly from a shuffle. An aggregate on the
    join keys reuses its own shuffle, which disables that optimization. Adding a single salt changes the
    join keys, which forces a separate shuffle on both sides without replicating any rows.
    """
    return salted_join(df, aggregated_df, join_keys, how, spread_by=join_keys, salts=1)


def broadcast_if_small(df: DataFrame, max_rows: int = MAX_BROADCAST_ROWS) -> DataFrame:
    """Add a broadcast hint if ``df`` has at most ``max_rows`` rows; otherwise leave it for a shuffle join.

    This triggers a count and ignores row width, so ``df`` should be materialized and narrow.
    """
    return broadcast(df) if df.count() <= max_rows else df


def null_safe_join_condition(
    left_df: DataFrame, right_df: DataFrame, join_keys: Sequence[str]
) -> list[Column]:
    """Build a join condition that treats null keys as equal."""
    return [left_df[key].eqNullSafe(right_df[key]) for key in join_keys]


def union_all(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union DataFrames by column name, keeping duplicates and filling missing columns with null."""
    return reduce(lambda acc, df: acc.unionByName(df, allowMissingColumns=True), dfs)
