"""Helpers for splitting Arrow batches into size-bounded chunks and for indexing ragged arrays."""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, SparkSession
from pyspark.sql.functions import arrow_udf

CHUNK_BYTES = 2 << 20
# Minimum size charged per row, which caps the row count of a chunk of very short texts.
ROW_BYTES = 1024
BATCH_SETTING = "spark.sql.execution.arrow.maxBytesPerBatch"
BATCH_BYTES = 7 << 20


def chunk_by_weight(weights: np.ndarray, max_weight: int) -> Iterator[slice]:
    """Yield slices with a total weight of at most ``max_weight``; an oversized element gets its own slice."""
    cumulative_weights = lengths_to_offsets(weights)
    start = 0
    while start < len(weights):
        stop = max(
            start + 1,
            int(
                np.searchsorted(
                    cumulative_weights, cumulative_weights[start] + max_weight, "right"
                )
            )
            - 1,
        )
        yield slice(start, stop)
        start = stop


def chunk_texts(texts: pa.Array, max_bytes: int = CHUNK_BYTES) -> Iterator[slice]:
    """Yield slices of whole texts, small enough for a task to hold several arrays with one element per byte."""
    return chunk_by_weight(np.maximum(byte_lengths(texts), ROW_BYTES), max_bytes)


def configure_arrow_batch_size(spark: SparkSession) -> None:
    """Lower the Arrow batch size from Spark's default, unless the session already sets it.

    Spark keeps several off-heap copies of each batch. The batch size does not affect results.
    """
    if spark.conf.get(BATCH_SETTING, None) is None:
        spark.conf.set(BATCH_SETTING, BATCH_BYTES)


def make_text_udf(
    func: Callable[[pa.Array], pa.Array], return_type: str
) -> Callable[[Column | str], Column]:
    """Build an Arrow UDF that applies ``func`` to texts in chunks. Also calls :func:`configure_arrow_batch_size`."""
    configure_arrow_batch_size(SparkSession.active())

    def apply_in_chunks(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for texts in batches:
            for chunk in chunk_texts(texts):
                yield func(texts[chunk])
        # Python workers are reused, so Arrow's pool would otherwise retain this task's memory.
        pa.default_memory_pool().release_unused()

    return arrow_udf(apply_in_chunks, return_type)


def byte_lengths(texts: pa.Array) -> np.ndarray:
    """Return the UTF-8 byte length of each text, or 0 for null."""
    return pc.binary_length(texts).fill_null(0).to_numpy().astype(np.int64)


def lengths_to_offsets(lengths: np.ndarray) -> np.ndarray:
    """Return the start offset of each segment, followed by the end offset of the last one."""
    return np.concatenate([[0], np.cumsum(lengths, dtype=np.int64)])


def lengths_to_segment_ids(lengths: np.ndarray) -> np.ndarray:
    """Return the segment index of each element, given the segment lengths."""
    return np.repeat(np.arange(len(lengths)), lengths)


def concat_ranges(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Concatenate the ranges ``start, start + 1, ...`` of the given lengths."""
    offsets = lengths_to_offsets(lengths)
    return np.repeat(starts - offsets[:-1], lengths) + np.arange(offsets[-1])


def sum_segments(values: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Sum the rows of each segment; empty segments sum to zero."""
    sums = np.zeros((len(lengths), *values.shape[1:]), values.dtype)
    non_empty = lengths > 0
    sums[non_empty] = np.add.reduceat(
        values, lengths_to_offsets(lengths)[:-1][non_empty]
    )
    return sums


def sorted_distinct(values: np.ndarray) -> np.ndarray:
    """Return the distinct values in ascending order; faster than ``np.unique`` on integers."""
    sorted_values = np.sort(values)
    return np.concatenate(
        [sorted_values[:1], sorted_values[1:][sorted_values[1:] != sorted_values[:-1]]]
    )


def count_distinct_per_segment(values: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Count the distinct 32-bit values in each segment."""
    packed_pairs = sorted_distinct(
        lengths_to_segment_ids(lengths) << 32 | values.astype(np.uint32)
    )
    return np.bincount(packed_pairs >> 32, minlength=len(lengths))


def to_list_array(values: np.ndarray | pa.Array, lengths: np.ndarray) -> pa.ListArray:
    """Build an Arrow list array from flat values and list lengths."""
    return pa.ListArray.from_arrays(
        pa.array(lengths_to_offsets(lengths), pa.int32()), values
    )


def flat_values(lists: pa.Array | pa.ChunkedArray) -> tuple[np.ndarray, np.ndarray]:
    """Return the flattened values of a list column and the length of each list."""
    values = pc.list_flatten(lists).to_numpy(zero_copy_only=False)
    return values, pc.list_value_length(lists).to_numpy().astype(np.int64)
