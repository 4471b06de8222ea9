"""Longest common subsequence (LCS) in linear space (Hirschberg, 1975)."""

from __future__ import annotations

from collections.abc import Hashable, Sequence

import numpy as np


def find_lcs_positions(
    source: Sequence[Hashable], target: Sequence[Hashable]
) -> list[int]:
    """Return the ascending indices in ``source`` of a longest common subsequence with ``target``."""
    target_items = set(target)
    positions = [
        position for position, item in enumerate(source) if item in target_items
    ]
    item_to_id = {source[position]: position for position in positions}
    source_ids = [item_to_id[source[position]] for position in positions]
    target_ids = [item_to_id[item] for item in target if item in item_to_id]
    return [positions[index] for index in _align(source_ids, target_ids, 0)]


def common_prefix_length(first: Sequence, second: Sequence) -> int:
    """Return the length of the common prefix of two sequences."""
    mismatches = (
        position
        for position, (a, b) in enumerate(zip(first, second, strict=False))
        if a != b
    )
    return next(mismatches, min(len(first), len(second)))


def _align(source: list[int], target: list[int], offset: int) -> list[int]:
    """Align two sequences, matching their common prefix and suffix first.

    These always belong to some optimal alignment, and make up most of it for pages from the same site.
    """
    prefix_len = common_prefix_length(source, target)
    suffix_len = common_prefix_length(
        source[prefix_len:][::-1], target[prefix_len:][::-1]
    )
    middle = _align_halves(
        source[prefix_len : len(source) - suffix_len],
        target[prefix_len : len(target) - suffix_len],
        offset + prefix_len,
    )
    return [
        *range(offset, offset + prefix_len),
        *middle,
        *range(offset + len(source) - suffix_len, offset + len(source)),
    ]


def _align_halves(source: list[int], target: list[int], offset: int) -> list[int]:
    if len(source) <= 1 or not target:
        return [offset] if source and source[0] in target else []
    mid = len(source) // 2
    split = int(
        np.argmax(
            _compute_lcs_lengths(source[:mid], target)
            + _compute_lcs_lengths(source[mid:][::-1], target[::-1])[::-1]
        )
    )
    return _align(source[:mid], target[:split], offset) + _align(
        source[mid:], target[split:], offset + mid
    )


def _compute_lcs_lengths(source: list[int], target: list[int]) -> np.ndarray:
    """Return the LCS length of ``source`` and each prefix of ``target``."""
    target_ids = np.array(target)
    row = np.zeros(len(target) + 1, np.int32)
    for source_id in source:
        row[1:] = np.maximum.accumulate(
            np.where(target_ids == source_id, row[:-1] + 1, row[1:])
        )
    return row
