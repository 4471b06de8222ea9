"""Language-independent character, word, line and repetition statistics that distinguish prose from junk text."""

from __future__ import annotations

import string

import numpy as np
import pyarrow as pa

from stocktally.llm.arrays import (
    byte_lengths,
    count_distinct_per_segment,
    lengths_to_segment_ids,
    sum_segments,
)
from stocktally.llm.lexicon import NUM_LEXICON_FEATURES, Lexicon
from stocktally.llm.words import (
    NON_WHITESPACE,
    TokenizedTexts,
    split_words,
    get_text_bytes,
)

# Byte classes whose ratios are computed; the first includes the leading bytes of non-ASCII characters.
BYTE_CLASSES = (
    bytes(range(0xC0, 0x100)) + string.ascii_lowercase.encode(),
    string.ascii_uppercase.encode(),
    string.digits.encode(),
    b" \t\r",
    b"\n",
    b".",
    b",;:",
    b"!?",
    b"'\"()-",
    b"<>[]{}=/\\_",
    b"#$%&*+@^`~",
    b"|",
    bytes(set(range(0x20)) - set(b"\t\r\n")),
)
NUM_STATISTICS = len(BYTE_CLASSES) + 10 + NUM_LEXICON_FEATURES

_BYTE_TO_CLASS = bytes(
    next(
        (class_id for class_id, members in enumerate(BYTE_CLASSES) if byte in members),
        len(BYTE_CLASSES),
    )
    for byte in range(256)
)
_NOT_LINE_BREAK = bytes(byte != ord("\n") for byte in range(256))


def compute_text_statistics(texts: pa.Array, lexicon: Lexicon) -> np.ndarray:
    """Return one row of ``NUM_STATISTICS`` finite values per text; all are 0 for a null or empty text."""
    words = split_words(texts, NON_WHITESPACE)
    word_statistics = [*_compute_word_statistics(words), *lexicon.statistics(words)]
    return np.column_stack(
        [
            _compute_char_class_ratios(texts),
            *word_statistics,
            *_compute_line_statistics(texts),
        ]
    )


def _compute_char_class_ratios(texts: pa.Array) -> np.ndarray:
    data, offsets = get_text_bytes(texts)
    num_classes = len(BYTE_CLASSES) + 1
    bin_ids = lengths_to_segment_ids(np.diff(offsets)) * num_classes + np.frombuffer(
        data.translate(_BYTE_TO_CLASS), np.uint8
    )
    counts = np.bincount(bin_ids, minlength=len(texts) * num_classes).reshape(
        -1, num_classes
    )[:, :-1]
    return _safe_divide(counts, counts.sum(axis=1, keepdims=True))


def _compute_word_statistics(words: TokenizedTexts) -> list[np.ndarray]:
    lengths = byte_lengths(words.vocabulary)[words.codes]
    text_ids = lengths_to_segment_ids(words.counts)
    is_consecutive_repeat = (np.diff(words.codes, prepend=-1) == 0) & (
        np.diff(text_ids, prepend=-1) == 0
    )
    masks = (lengths < 4, lengths > 24, is_consecutive_repeat)
    shingles, shingle_counts = words.shingles(3)
    return [
        np.log1p(words.counts),
        np.log1p(_safe_divide(sum_segments(lengths, words.counts), words.counts)),
        *(
            _safe_divide(np.bincount(text_ids, mask, len(words.counts)), words.counts)
            for mask in masks
        ),
        _safe_divide(
            words.counts - count_distinct_per_segment(words.codes, words.counts),
            words.counts,
        ),
        _safe_divide(
            shingle_counts - count_distinct_per_segment(shingles >> 32, shingle_counts),
            shingle_counts,
        ),
    ]


def _compute_line_statistics(texts: pa.Array) -> list[np.ndarray]:
    lines = split_words(texts, _NOT_LINE_BREAK)
    lengths = byte_lengths(lines.vocabulary)[lines.codes]
    total_bytes = sum_segments(lengths, lines.counts)
    return [
        np.log1p(_safe_divide(total_bytes, lines.counts)),
        _safe_divide(sum_segments(lengths * (lengths < 30), lines.counts), total_bytes),
        _safe_divide(
            lines.counts - count_distinct_per_segment(lines.codes, lines.counts),
            lines.counts,
        ),
    ]


def _safe_divide(numerator: np.ndarray, denominator: np.ndarray) -> np.ndarray:
    return numerator / np.maximum(denominator, 1)
