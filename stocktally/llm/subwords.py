"""Word and character n-gram features, the two network inputs that represent a word.

The n-grams let a model recognise inflections and misspellings of words that it was trained on.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from functools import cached_property

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash

from stocktally.llm.arrays import (
    lengths_to_offsets,
    lengths_to_segment_ids,
    concat_ranges,
    sum_segments,
    chunk_by_weight,
    sorted_distinct,
)
from stocktally.llm.words import HASH_MULTIPLIER, TokenizedTexts

NGRAM_SIZES = (4, 5, 6)
FEATURE_TYPES = ("word", "character")
# Number of words per batch when building or counting features.
WORD_BATCH_SIZE = 20_000
# A stem in several distinct words of a text is stronger evidence than in one; the cap stops one text from dominating.
MAX_VOTES_PER_TEXT = 4


@dataclass(frozen=True)
class Features:
    """A ragged array of word features: ``values`` is flattened in word order, with ``counts`` entries per word."""

    values: np.ndarray
    counts: np.ndarray

    @classmethod
    def joined(cls, parts: list[Features]) -> Features:
        """Concatenate the features of all parts."""
        return cls(
            np.concatenate([part.values for part in parts]),
            np.concatenate([part.counts for part in parts]),
        )

    @cached_property
    def _offsets(self) -> np.ndarray:
        return lengths_to_offsets(self.counts)

    def take(self, indices: np.ndarray) -> Features:
        """Return the features of the words at the given indices."""
        return Features(
            self.values[concat_ranges(self._offsets[indices], self.counts[indices])],
            self.counts[indices],
        )

    def positions_in(self, known: np.ndarray) -> Features:
        """Map each feature to its index in ``known``, dropping unknown features."""
        positions = pc.index_in(self.values, pa.array(known)).fill_null(-1).to_numpy()
        return Features(
            positions[positions >= 0],
            sum_segments((positions >= 0).astype(np.int32), self.counts),
        )


def extract_word_features(vocabulary: pa.Array) -> dict[str, Features]:
    """Return case-insensitive word and n-gram hashes for each word. N-grams include the word boundaries."""
    batches = list(_iter_hashed_batches(vocabulary))
    return {
        kind: Features.joined([batch[kind] for batch in batches])
        for kind in FEATURE_TYPES
    }


def lookup_known_features(
    vocabulary: pa.Array, known: dict[str, np.ndarray]
) -> dict[str, Features]:
    """Return the indices in ``known`` of each word's features (see :func:`extract_word_features`).

    Unknown features are dropped batch by batch, so they are never all in memory at once.
    """
    batches = [
        {kind: batch[kind].positions_in(known[kind]) for kind in batch}
        for batch in _iter_hashed_batches(vocabulary)
    ]
    return {
        kind: Features.joined([batch[kind] for batch in batches])
        for kind in FEATURE_TYPES
    }


def _iter_hashed_batches(vocabulary: pa.Array) -> Iterator[dict[str, Features]]:
    for start in range(0, len(vocabulary) + 1, WORD_BATCH_SIZE):
        yield _hash_words(vocabulary[start : start + WORD_BATCH_SIZE])


def _hash_words(vocabulary: pa.Array) -> dict[str, Features]:
    words = (
        b" ".join(vocabulary.to_numpy(zero_copy_only=False))
        .decode(errors="replace")
        .casefold()
    )
    words = words.split(" ")[: len(vocabulary)]
    word_hashes = np.fromiter(map(xxhash.xxh3_64_intdigest, words), np.uint64)

    padded_lengths = np.fromiter(map(len, words), np.int64) + 2
    code_points = np.frombuffer(f" {'  '.join(words)} ".encode("utf-32-le"), np.uint32)[
        : padded_lengths.sum()
    ]
    remaining_chars = np.repeat(np.cumsum(padded_lengths), padded_lengths) - np.arange(
        len(code_points)
    )
    hashes = np.zeros(len(code_points), np.uint64)
    ngram_hashes = []
    for size in range(1, max(NGRAM_SIZES) + 1):
        hashes = (hashes + np.roll(code_points, 1 - size)) * HASH_MULTIPLIER
        if size in NGRAM_SIZES:
            ngram_hashes.append(hashes)
    counts = np.maximum(padded_lengths[:, None] - NGRAM_SIZES + 1, 0).sum(axis=1)
    return {
        "word": Features(word_hashes, np.ones(len(words), np.int64)),
        "character": Features(
            np.column_stack(ngram_hashes)[remaining_chars[:, None] >= NGRAM_SIZES],
            counts,
        ),
    }


def select_features(
    features: Features,
    texts: TokenizedTexts,
    is_positive: np.ndarray,
    num_common: int,
    max_discriminative: int,
) -> tuple[np.ndarray, np.ndarray]:
    """Select the features to embed: the ``num_common`` most frequent and up to ``max_discriminative`` others.

    A feature is discriminative if significantly more of its votes come from positive texts than expected by
    chance, correcting for text length and multiple testing. Dropping the rest keeps a network from
    memorising the rare words of its training texts. Each feature is returned with an association score,
    which is 0 at the base rate and approaches 1 if it occurs only in positive texts.
    """
    encoded = pa.array(features.values).dictionary_encode()
    unique_hashes = encoded.dictionary.to_numpy()
    feature_ids = Features(encoded.indices.to_numpy(), features.counts)
    positive_votes = _count_votes(
        feature_ids, texts, np.flatnonzero(is_positive), len(unique_hashes)
    )
    negative_votes = _count_votes(
        feature_ids, texts, np.flatnonzero(~is_positive), len(unique_hashes)
    )
    total_votes = positive_votes + negative_votes
    base_rate = (positive_votes.sum() + 1) / (total_votes.sum() + 2)
    positive_rate = np.clip(
        positive_votes / np.maximum(total_votes, 1), base_rate, 1 - 1e-12
    )
    log_likelihood_ratio = positive_votes * np.log(
        positive_rate / base_rate
    ) + negative_votes * np.log((1 - positive_rate) / (1 - base_rate))
    candidates = np.argsort(-log_likelihood_ratio, kind="stable")[:max_discriminative]
    significant = candidates[
        log_likelihood_ratio[candidates] > np.log1p(np.count_nonzero(total_votes > 3))
    ]
    selected = np.union1d(
        significant, np.argsort(-total_votes, kind="stable")[:num_common]
    )
    return unique_hashes[selected], (positive_rate[selected] - base_rate) / (
        1 - base_rate
    )


def _count_votes(
    features: Features,
    texts: TokenizedTexts,
    text_indices: np.ndarray,
    num_features: int,
) -> np.ndarray:
    """Count votes per feature id in the given texts: one per distinct word with the feature, capped per text."""
    counts = np.zeros(num_features, np.int64)
    for chunk in chunk_by_weight(texts.counts[text_indices], WORD_BATCH_SIZE):
        batch = texts.take(text_indices[chunk])
        text_word_keys = sorted_distinct(
            lengths_to_segment_ids(batch.counts) << 32 | batch.codes
        )
        word_features = features.take(text_word_keys & 0xFFFFFFFF)
        text_feature_keys, word_counts = np.unique(
            np.repeat(text_word_keys >> 32, word_features.counts) << 32
            | word_features.values,
            return_counts=True,
        )
        np.add.at(
            counts,
            text_feature_keys & 0xFFFFFFFF,
            np.minimum(word_counts, MAX_VOTES_PER_TEXT),
        )
    return counts
