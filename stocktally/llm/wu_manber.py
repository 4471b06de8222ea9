"""Wu-Manber multi-pattern search (1994) over integer sequences, used here for the words of texts.

A shift table maps the block of symbols at a cursor to how far the cursor can advance before any
pattern could end. Where the shift is 0, the block's hash selects the candidate patterns with that suffix, a
prefix hash filters them, and a direct comparison verifies each match.
"""

from __future__ import annotations

import numpy as np

from stocktally.llm.arrays import lengths_to_segment_ids, concat_ranges
from stocktally.llm.words import HASH_MULTIPLIER

MAX_BLOCK = 3
MAX_TABLE_BITS = 24
# The input is split into lanes of this many symbols, whose cursors all advance in one vectorised step.
LANE_LENGTH = 256


class PatternSet:
    """Finds all occurrences of distinct, equal-length patterns, given as the rows of a matrix."""

    def __init__(self, patterns: np.ndarray) -> None:
        self.patterns = patterns
        self.length = patterns.shape[1]
        self.block = min(MAX_BLOCK, (self.length + 1) // 2)
        self.bits = min(MAX_TABLE_BITS, (4 * patterns.size).bit_length() + 2)

        symbols = patterns.ravel()
        ends = np.arange(self.length - 1, patterns.size, self.length)
        max_shift = self.length - self.block + 1
        self.shifts = np.full(1 << self.bits, max_shift, np.min_scalar_type(max_shift))
        for shift in reversed(range(max_shift)):
            self.shifts[_hash_blocks(symbols, ends - shift, self.block, self.bits)] = (
                shift
            )

        keys = self._bucket_keys(symbols, ends)
        self.by_key = np.argsort(keys).astype(np.int32)
        self.keys = keys[self.by_key]

    def search(self, symbols: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return the start position and pattern row index of every match, including overlapping ones."""
        ends = self._possible_ends(symbols)
        keys = self._bucket_keys(symbols, ends)
        bucket_starts = np.searchsorted(self.keys, keys, "left")
        counts = np.searchsorted(self.keys, keys, "right") - bucket_starts
        starts = ends[lengths_to_segment_ids(counts)] - self.length + 1
        pattern_ids = self.by_key[concat_ranges(bucket_starts, counts)]
        for offset in range(self.length):
            is_match = symbols[starts + offset] == self.patterns[pattern_ids, offset]
            starts = starts[is_match]
            pattern_ids = pattern_ids[is_match]
        return starts, pattern_ids

    def _possible_ends(self, symbols: np.ndarray) -> np.ndarray:
        cursors = np.arange(self.length - 1, len(symbols), LANE_LENGTH)
        limits = np.minimum(cursors + LANE_LENGTH, len(symbols))
        candidates = [cursors[:0]]
        while len(cursors):
            shifts = self.shifts[_hash_blocks(symbols, cursors, self.block, self.bits)]
            candidates.append(cursors[shifts == 0])
            cursors = cursors + np.maximum(shifts, 1)
            is_active = cursors < limits
            cursors = cursors[is_active]
            limits = limits[is_active]
        return np.concatenate(candidates)

    def _bucket_keys(self, symbols: np.ndarray, ends: np.ndarray) -> np.ndarray:
        """Pack the suffix hash (bucket id) into the high bits and the prefix hash (sort key) into the low 32 bits."""
        prefix_hashes = _hash_blocks(
            symbols, ends - self.block, self.length - self.block, 32
        )
        return _hash_blocks(symbols, ends, self.block, self.bits) << 32 | prefix_hashes


def _hash_blocks(
    symbols: np.ndarray, ends: np.ndarray, length: int, bits: int
) -> np.ndarray:
    """Hash the block of ``length`` symbols ending at each of ``ends`` (inclusive)."""
    hashes = np.zeros(len(ends), np.uint64)
    for offset in range(length):
        hashes = (hashes + symbols[ends - offset]) * HASH_MULTIPLIER
    return (hashes >> np.uint64(64 - bits)).astype(np.int64)
