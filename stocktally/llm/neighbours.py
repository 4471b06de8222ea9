"""Find each row's previous and next row in a global sort order, with one shuffle and no single-partition stage."""

from __future__ import annotations

from bisect import bisect_left
from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from itertools import chain
from typing import TypeVar

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import spark_partition_id

from stocktally.session import get_shuffle_partitions

T = TypeVar("T")


@dataclass(frozen=True)
class KeyRanges:
    """Consecutive key ranges with roughly equal row counts, bounded inclusively by ``firsts`` and ``lasts``."""

    firsts: list[bytes]
    lasts: list[bytes]

    def places(self, key: bytes) -> Iterator[tuple[int, bool]]:
        """Yield ``(range index, is_owner)`` for a key. Boundary keys are also replicated to the adjacent range."""
        range_index = bisect_left(self.lasts, key)
        yield range_index, True
        if range_index > 0 and key == self.firsts[range_index]:
            yield range_index - 1, False
        if range_index + 1 < len(self.lasts) and key == self.lasts[range_index]:
            yield range_index + 1, False


def compute_key_ranges(df: DataFrame, key: Column) -> KeyRanges:
    """Compute one range of a binary key per shuffle partition. Shuffles only keys and collects two per range."""
    keys = df.select(key.alias("key")).repartitionByRange(
        get_shuffle_partitions(df.sparkSession), "key"
    )
    bounds = sorted(
        keys.groupBy(spark_partition_id()).agg(F.min("key"), F.max("key")).collect()
    )
    return KeyRanges(
        [bytes(min_key) for _, min_key, _ in bounds],
        [bytes(max_key) for _, _, max_key in bounds],
    )


def iter_with_neighbours(items: Iterable[T]) -> Iterator[tuple[T | None, T, T | None]]:
    """Yield ``(previous, current, next)`` for each item, using ``None`` where there is no neighbour."""
    previous = current = None
    for next_item in chain(items, [None]):
        if current is not None:
            yield previous, current, next_item
        previous, current = current, next_item
