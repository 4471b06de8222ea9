"""Vectorised splitting of texts into words and shingles, without creating a Python object per word."""

from __future__ import annotations

from dataclasses import dataclass
from functools import cached_property

import numpy as np
import pyarrow as pa
import xxhash

from stocktally.llm.arrays import lengths_to_offsets, concat_ranges

# Lookup tables of the bytes that can be part of a word. Both include all bytes of non-ASCII characters.
NON_WHITESPACE = bytes(not bytes([byte]).isspace() for byte in range(256))
ALPHANUMERIC = bytes(byte > 0x7F or bytes([byte]).isalnum() for byte in range(256))
# 2^64 divided by the golden ratio, the usual odd multiplier of multiplicative hashing.
HASH_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)


@dataclass(frozen=True)
class TokenizedTexts:
    """Dictionary-encoded texts: ``codes`` holds each word's index in ``vocabulary``, with ``counts`` words per text."""

    vocabulary: pa.Array
    codes: np.ndarray
    counts: np.ndarray

    @classmethod
    def cut(
        cls, data: np.ndarray, starts: np.ndarray, counts: np.ndarray
    ) -> TokenizedTexts:
        """Split bytes into words at the given start offsets and dictionary-encode them."""
        offsets = np.append(starts, len(data))
        words = pa.Array.from_buffers(
            pa.large_binary(),
            len(starts),
            [None, pa.py_buffer(offsets), pa.py_buffer(data)],
        )
        encoded = words.dictionary_encode()
        return cls(encoded.dictionary, encoded.indices.to_numpy(), counts)

    @classmethod
    def joined(cls, parts: list[TokenizedTexts]) -> TokenizedTexts:
        """Concatenate the texts of all parts and merge their vocabularies."""
        encoded = pa.concat_arrays(
            [part.vocabulary for part in parts]
        ).dictionary_encode()
        code_maps = np.split(
            encoded.indices.to_numpy(),
            np.cumsum([len(part.vocabulary) for part in parts[:-1]]),
        )
        codes = [
            code_map[part.codes]
            for code_map, part in zip(code_maps, parts, strict=True)
        ]
        return cls(
            encoded.dictionary,
            np.concatenate(codes),
            np.concatenate([part.counts for part in parts]),
        )

    def take(self, indices: np.ndarray) -> TokenizedTexts:
        """Return the texts at the given indices."""
        counts = self.counts[indices]
        return TokenizedTexts(
            self.vocabulary,
            self.codes[concat_ranges(lengths_to_offsets(self.counts)[indices], counts)],
            counts,
        )

    @cached_property
    def vocabulary_hashes(self) -> np.ndarray:
        """A 64-bit hash of each distinct word, stable across tasks."""
        return np.fromiter(
            map(
                xxhash.xxh3_64_intdigest, self.vocabulary.to_numpy(zero_copy_only=False)
            ),
            np.uint64,
        )

    def shingles(self, width: int) -> tuple[np.ndarray, np.ndarray]:
        """Return 64-bit hashes of all shingles of ``width`` words, and the shingle count per text.

        A text with fewer than ``width`` words forms a single shingle; one without words has none.
        """
        starts = lengths_to_offsets(self.counts + width)
        padded = np.zeros(starts[-1] + width, np.uint64)
        padded[concat_ranges(starts[:-1], self.counts)] = self.vocabulary_hashes[
            self.codes
        ]
        hashes = np.zeros(starts[-1], np.uint64)
        for offset in range(width):
            hashes += padded[offset : offset + starts[-1]]
            hashes *= HASH_MULTIPLIER
        counts = np.maximum(self.counts - width + 1, self.counts > 0)
        return hashes[concat_ranges(starts[:-1], counts)].view(np.int64), counts


def get_text_bytes(texts: pa.Array) -> tuple[bytes, np.ndarray]:
    """Return the concatenated UTF-8 bytes of all texts and their offsets. Nulls are treated as empty."""
    filled = texts.cast(pa.large_binary()).fill_null(b"")
    _, offset_buffer, data = filled.buffers()
    offsets = np.frombuffer(offset_buffer, np.int64, len(filled) + 1, 8 * filled.offset)
    return data[offsets[0] : offsets[-1]].to_pybytes(), offsets - offsets[0]


def lookup_byte_flags(data: bytes, table: bytes) -> np.ndarray:
    """Map bytes to a boolean mask using a lookup table of 256 zeros and ones."""
    return np.frombuffer(data.translate(table), np.bool_)


def split_words(texts: pa.Array, word_bytes: bytes) -> TokenizedTexts:
    """Split each text into maximal runs of word bytes, lowercasing ASCII letters."""
    data, offsets = get_text_bytes(texts)
    is_word_byte = lookup_byte_flags(data, word_bytes)
    follows_word_byte = np.concatenate([[False], is_word_byte])
    follows_word_byte[offsets] = False
    is_word_start = is_word_byte & ~follows_word_byte[:-1]
    counts = np.diff(np.searchsorted(np.flatnonzero(is_word_start), offsets))
    return TokenizedTexts.cut(
        np.frombuffer(data.lower(), np.uint8)[is_word_byte],
        np.flatnonzero(is_word_start[is_word_byte]),
        counts,
    )
