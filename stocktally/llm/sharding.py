"""Stable sharding with jump consistent hashing (Lamping and Veach, 2014), using only column expressions.

A key's shard depends only on the key and the number of shards. Resharding from n to n + 1 shards moves
about 1 / (n + 1) of the rows, all of them to the new shard.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    broadcast,
    col,
    floor,
    lit,
    sequence,
    shiftright,
    shiftrightunsigned,
    struct,
    when,
    xxhash64,
)

from stocktally.functions.names import quoted
from stocktally.session import get_shuffle_partitions

# The published algorithm's 64-bit linear congruential generator: state * LCG_MULTIPLIER + 1.
LCG_MULTIPLIER = 2862933555777941757
# The multiplier's 32-bit halves. The low half is signed so that no product with 32 bits of state overflows a long.
MULTIPLIER_LOW = (LCG_MULTIPLIER + 2**31) % 2**32 - 2**31
MULTIPLIER_HIGH = (LCG_MULTIPLIER - MULTIPLIER_LOW) >> 32
BUCKETS_PER_PARTITION = 8


def jump_hash(key: Column, num_shards: int) -> Column:
    """Map a 64-bit key to a shard id from 0 to ``num_shards`` - 1."""
    if not 0 < num_shards < 2**31:
        raise ValueError("the number of shards must be positive and fit an int")

    def low_bits(value: Column) -> Column:
        return value.bitwiseAND(0xFFFFFFFF)

    def make_state(high: Column, low: Column, shard: Column, target: Column) -> Column:
        return struct(
            high.alias("high"),
            low.alias("low"),
            shard.alias("shard"),
            target.alias("target"),
        )

    def jump(state: Column, _: Column) -> Column:
        product = state["low"] * MULTIPLIER_LOW + 1
        cross_terms = low_bits(state["high"] * MULTIPLIER_LOW) + low_bits(
            state["low"] * MULTIPLIER_HIGH
        )
        high = low_bits(shiftright(product, 32) + cross_terms)
        target = floor(
            (state["target"] + 1) * (float(2**31) / (shiftright(high, 1) + 1))
        )
        return when(
            state["target"] < num_shards,
            make_state(high, low_bits(product), state["target"], target),
        ).otherwise(state)

    # A key needs about ln(num_shards) jumps and at most `num_shards`. F.aggregate cannot exit early, but nesting
    # two of them covers the worst case while a finished key runs only O(sqrt(num_shards)) no-op steps.
    steps = sequence(lit(0), lit(math.isqrt(num_shards)))

    def run_jumps(state: Column, _: Column) -> Column:
        return when(
            state["target"] < num_shards, aggregate(steps, state, jump)
        ).otherwise(state)

    zero = lit(0).cast("long")
    initial_state = make_state(shiftrightunsigned(key, 32), low_bits(key), zero, zero)
    return aggregate(
        steps,
        initial_state,
        run_jumps,
        lambda final_state: final_state["shard"].cast("int"),
    )


def compute_shard_id(key: Column, num_shards: int) -> Column:
    """Return the shard id for a key of any type.

    Keys are hashed as strings, so 7 and "7" map to the same shard. Null is a valid key.
    """
    return jump_hash(xxhash64(key.cast("string")), num_shards)


def assign_shards(
    df: DataFrame, num_shards: int, key: str = "doc_id", id_col: str = "doc_id"
) -> DataFrame:
    """Add ``shard``, derived from ``key``, and ``slot``, a contiguous zero-based row index within the shard.

    Slots are ordered by a hash of ``id_col``, which also randomizes the row order within each shard. Rows with
    equal or null ids get adjacent slots. All rows and columns are preserved, except that existing ``shard``
    and ``slot`` columns are replaced.

    To avoid numbering a whole shard in one task, the hash range is split into buckets, each offset by the row
    count of the preceding buckets. The result does not depend on the number of buckets.
    """
    bucket_bits = (
        BUCKETS_PER_PARTITION
        * get_shuffle_partitions(df.sparkSession)
        // max(num_shards, 1)
    ).bit_length() or 1
    sort_key = xxhash64(lit("slot"), col(quoted(id_col)).cast("string"))
    bucketed = df.select(
        struct(*map(quoted, df.drop("shard", "slot").columns)).alias("row"),
        col(quoted(id_col)).alias("id"),
        compute_shard_id(col(quoted(key)), num_shards).alias("shard"),
        shiftright(sort_key, 64 - bucket_bits).alias("stripe"),
        sort_key.alias("order"),
    )
    # Small enough to broadcast: at most two rows per shard or sixteen per shuffle partition, for any table size.
    bucket_counts = bucketed.groupBy("shard", "stripe").count()
    running_count = F.sum("count").over(Window.partitionBy("shard").orderBy("stripe"))
    bucket_offsets = bucket_counts.select(
        "shard", "stripe", (running_count - col("count")).alias("start")
    )
    row_number = F.row_number().over(
        Window.partitionBy("shard", "stripe").orderBy("order", "id")
    )
    with_offsets = bucketed.join(broadcast(bucket_offsets), ["shard", "stripe"], "left")
    return with_offsets.select(
        "row.*", "shard", (col("start") + row_number - 1).alias("slot")
    )


def find_reassigned_rows(
    df: DataFrame, num_shards: int, new_num_shards: int, key: str = "doc_id"
) -> DataFrame:
    """Return the rows that move when resharding to ``new_num_shards``, with their ``shard`` and ``new_shard``."""
    shard_counts = {"shard": num_shards, "new_shard": new_num_shards}
    with_shards = df.withColumns(
        {
            name: compute_shard_id(col(quoted(key)), count)
            for name, count in shard_counts.items()
        }
    )
    return with_shards.filter(col("shard") != col("new_shard"))


def write_shards(
    df: DataFrame,
    path: str,
    num_shards: int,
    key: str = "doc_id",
    id_col: str = "doc_id",
) -> None:
    """Write the output of :func:`assign_shards` to a new directory as Parquet, partitioned by ``shard``."""
    assign_shards(df, num_shards, key, id_col).write.partitionBy("shard").parquet(path)
