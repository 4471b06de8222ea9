"""Hilbert curve indexing (Skilling, "Programming the Hilbert curve", 2004)."""

from __future__ import annotations

import numpy as np


def compute_hilbert_keys(points: np.ndarray, bits: int) -> np.ndarray:
    """Return the Hilbert index of each row of ``bits``-bit coordinates; consecutive indices are adjacent cells."""
    if points.shape[1] * bits > 63:
        raise ValueError("a key has at most 63 bits")
    axes = points.T.astype(np.int64)
    for level in range(bits - 1, 0, -1):
        low_mask = (1 << level) - 1
        for axis in axes:
            # Invert or swap the low-order bits so the curve has the same orientation in every sub-cube.
            is_bit_set = (axis >> level & 1).astype(bool)
            swap_mask = np.where(is_bit_set, 0, (axes[0] ^ axis) & low_mask)
            axes[0] ^= np.where(is_bit_set, low_mask, swap_mask)
            axis ^= swap_mask

    # The bits, interleaved level by level, now form the Gray code of the Hilbert index.
    keys = np.zeros(len(points), np.int64)
    for level in reversed(range(bits)):
        for axis in axes:
            keys = keys << 1 | (keys ^ axis >> level) & 1
    return keys
