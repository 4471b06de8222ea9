"""Multiply one block of a sparse binary matrix by the transpose of another."""

from __future__ import annotations

import numpy as np
import pyarrow as pa

from stocktally.llm.arrays import (
    lengths_to_offsets,
    lengths_to_segment_ids,
    concat_ranges,
    chunk_by_weight,
)

# Dense multiplication is cheaper for columns that contribute to more than this fraction of the output cells.
DENSE_COLUMN_THRESHOLD = 1 / 128
# Maximum number of dense matrix cells or sparse increments held in memory at once.
MAX_PANEL_CELLS = 1 << 20


class _CscBlock:
    """A matrix block in compressed sparse column (CSC) format."""

    def __init__(
        self, columns: np.ndarray, row_lengths: np.ndarray, num_columns: int
    ) -> None:
        self.height = len(row_lengths)
        self.rows = lengths_to_segment_ids(row_lengths)[
            np.argsort(columns, kind="stable")
        ]
        self.counts = np.bincount(columns, minlength=num_columns)
        self.starts = lengths_to_offsets(self.counts)

    def rows_of(self, columns: np.ndarray) -> np.ndarray:
        return self.rows[concat_ranges(self.starts[columns], self.counts[columns])]

    def panel(self, columns: np.ndarray) -> np.ndarray:
        dense = np.zeros((self.height, len(columns)), np.float32)
        dense[self.rows_of(columns), lengths_to_segment_ids(self.counts[columns])] = 1
        return dense


def overlap_counts(
    left: tuple[np.ndarray, np.ndarray], right: tuple[np.ndarray, np.ndarray]
) -> np.ndarray:
    """Count the columns that each row of ``left`` shares with each row of ``right``.

    Each block is a tuple of its column ids, flattened in row order, and its row lengths.
    """
    encoded = pa.array(np.concatenate([left[0], right[0]])).dictionary_encode()
    unique_ids = encoded.dictionary
    indices = encoded.indices.to_numpy()
    a = _CscBlock(indices[: len(left[0])], left[1], len(unique_ids))
    b = _CscBlock(indices[len(left[0]) :], right[1], len(unique_ids))
    overlaps = np.zeros((a.height, b.height), np.int64)
    pair_counts = a.counts * b.counts
    is_dense = pair_counts > DENSE_COLUMN_THRESHOLD * overlaps.size

    dense_columns = np.flatnonzero(is_dense)
    for chunk in chunk_by_weight(
        np.full(len(dense_columns), a.height + b.height), MAX_PANEL_CELLS
    ):
        overlaps += (
            a.panel(dense_columns[chunk]) @ b.panel(dense_columns[chunk]).T
        ).astype(np.int64)

    sparse_columns = np.flatnonzero(~is_dense & (pair_counts > 0))
    for chunk in chunk_by_weight(pair_counts[sparse_columns], MAX_PANEL_CELLS):
        columns = np.repeat(sparse_columns[chunk], a.counts[sparse_columns[chunk]])
        flat_indices = np.repeat(
            a.rows_of(sparse_columns[chunk]), b.counts[columns]
        ) * b.height + b.rows_of(columns)
        overlaps += np.bincount(flat_indices, minlength=overlaps.size).reshape(
            overlaps.shape
        )
    return overlaps
