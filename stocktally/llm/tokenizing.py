"""Batch tokenization with a ``tokenizers`` vocabulary file, encoding each distinct word only once."""

from __future__ import annotations

import json
import os
import re
import string
from array import array
from codecs import charmap_build, charmap_decode, charmap_encode
from collections.abc import Iterable, Iterator
from functools import cached_property
from itertools import chain
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from tokenizers import Tokenizer
from tokenizers.pre_tokenizers import ByteLevel

from stocktally.llm.arrays import lengths_to_offsets, sum_segments
from stocktally.llm.words import TokenizedTexts, lookup_byte_flags, get_text_bytes

DEFAULT_VOCABULARY = "byte_bpe_50k.json"
MAX_CACHED_PIECES = 600_000


def _build_byte_table(members: bytes) -> bytes:
    return bytes(byte in members for byte in range(256))


_ALPHANUMERIC = _build_byte_table((string.ascii_letters + string.digits).encode())
_PUNCTUATION = _build_byte_table(string.punctuation.encode())
_WHITESPACE = _build_byte_table(string.whitespace.encode())
# UTF-8 leading bytes, excluding those that can start a whitespace character.
_VISIBLE_CHAR_LEAD_BYTES = _build_byte_table(
    bytes(set(range(0xC2, 0xF5)) - {0xC2, 0xE1, 0xE2, 0xE3})
)
# A Latin-script word, which the byte-level regex does not split.
_PLAIN_WORD = re.compile(" ?[A-Za-zÀ-ÖØ-öø-ɏ]+")
# An added token that never contains a split point.
_PLAIN_ADDED_TOKEN = re.compile(r"<\|[A-Za-z_]+\|>")


def _build_byte_to_char_map() -> str:
    """Map each byte to its byte-level vocabulary character: itself if printable, else the next from U+0100."""
    printable = set(ByteLevel.alphabet())
    substitutes = map(chr, range(0x100, 0x200))
    return "".join(
        chr(byte) if chr(byte) in printable else next(substitutes)
        for byte in range(256)
    )


_BYTE_TO_CHAR = _build_byte_to_char_map()


def read_tokenizer(path: str | None = None) -> str:
    """Read a tokenizer's JSON definition, by default the byte-level one in ``TOKENIZER_DIR``.

    The definition is serialised with the tasks, so only the driver needs the file.
    """
    return Path(
        path or Path(os.environ["TOKENIZER_DIR"], DEFAULT_VOCABULARY)
    ).read_text(encoding="utf-8")


def load_tokenizer(definition: str) -> Tokenizer:
    """Load a tokenizer with truncation and padding disabled, leaving parallelism to Spark."""
    os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
    tokenizer = Tokenizer.from_str(definition)
    tokenizer.no_truncation()
    tokenizer.no_padding()
    return tokenizer


class Encoder:
    """Produces the same ids as ``tokenizer.encode(text, add_special_tokens=False)``, several times faster.

    A plain byte-level tokenizer never merges across certain boundaries, such as between a letter and a
    space. Texts are split there and each distinct piece is encoded once. The tokens concatenate to the original
    text, so their offsets are a cumulative sum of their lengths. Other tokenizers encode whole texts.
    """

    def __init__(self, definition: str, id_type: type[np.unsignedinteger]) -> None:
        self.definition = definition
        self.id_type = np.dtype(id_type)
        self._is_byte_level = _is_plain_byte_level(json.loads(definition))
        self._known_pieces = self._known_ids = pa.array([], pa.large_binary())

    @cached_property
    def tokenizer(self) -> Tokenizer:
        """The underlying tokenizer, loaded lazily."""
        return load_tokenizer(self.definition)

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return the concatenated token ids and the token count per text. Nulls are treated as empty."""
        data, offsets = get_text_bytes(texts)
        is_start = (
            _find_safe_split_points(data)
            if self._is_byte_level
            else np.zeros(len(data), bool)
        )
        is_start[offsets[offsets < len(data)]] = True
        starts = np.flatnonzero(is_start)
        pieces = TokenizedTexts.cut(
            np.frombuffer(data, np.uint8),
            starts,
            np.diff(np.searchsorted(starts, offsets)),
        )
        encoded, piece_offsets = get_text_bytes(
            self._encode_pieces(pieces.vocabulary).take(pieces.codes)
        )
        counts = (
            np.diff(piece_offsets[lengths_to_offsets(pieces.counts)])
            // self.id_type.itemsize
        )
        return np.frombuffer(encoded, self.id_type), counts

    def encode_with_offsets(
        self, texts: list[str]
    ) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Like :meth:`encode`, but also return each token's start and end character offsets in the concatenated texts."""
        if self._is_byte_level:
            ids, counts = self.encode(pa.array(texts, pa.large_string()))
            chars_started, chars_spanned = self._character_counts
            ends = np.cumsum(chars_started[ids], dtype=np.int64)
            return ids, counts, np.stack([ends - chars_spanned[ids], ends])
        encodings = self.tokenizer.encode_batch(texts, add_special_tokens=False)
        ids = np.fromiter(
            chain.from_iterable(encoding.ids for encoding in encodings), self.id_type
        )
        offsets = np.fromiter(
            chain.from_iterable(encoding.offsets for encoding in encodings),
            (np.int64, 2),
        )
        counts = np.fromiter(map(len, encodings), np.int64)
        return (
            ids,
            counts,
            offsets.T
            + np.repeat(lengths_to_offsets(list(map(len, texts)))[:-1], counts),
        )

    def decode(self, ids: np.ndarray) -> str:
        """Decode token ids to text, including added tokens."""
        if self._is_byte_level:
            return b"".join(self._spellings[ids].tolist()).decode(errors="replace")
        return self.tokenizer.decode(ids.tolist(), skip_special_tokens=False)

    @cached_property
    def _spellings(self) -> np.ndarray:
        """The bytes of each token in a byte-level vocabulary, indexed by token id."""
        vocabulary = self.tokenizer.get_vocab()
        char_to_byte = charmap_build(_BYTE_TO_CHAR)
        token_bytes = np.full(max(vocabulary.values()) + 1, b"", object)
        for token, token_id in vocabulary.items():
            token_bytes[token_id], _ = charmap_encode(token, "replace", char_to_byte)
        return token_bytes

    @cached_property
    def _character_counts(self) -> tuple[np.ndarray, np.ndarray]:
        """The number of characters each token starts and the number it spans (one more if it begins mid-character)."""
        data, offsets = get_text_bytes(pa.array(self._spellings, pa.large_binary()))
        is_continuation = np.frombuffer(data, np.uint8) >> 6 == 0b10
        chars_started = sum_segments(
            (~is_continuation).astype(np.int32), np.diff(offsets)
        )
        return chars_started, chars_started + is_continuation[offsets[:-1]]

    def _encode_pieces(self, pieces: pa.Array) -> pa.Array:
        """Return the token ids of distinct pieces as bytes. The cache uses Arrow arrays, a fifth the size of a dict."""
        if len(self._known_pieces) > MAX_CACHED_PIECES or not self._is_byte_level:
            self._known_pieces = self._known_ids = pa.array([], pa.large_binary())
        # Build the hash table on the pieces and probe it with the cache, since the pieces are the smaller side.
        piece_indices = pc.index_in(self._known_pieces, pieces).fill_null(-1).to_numpy()
        cache_indices = np.full(len(pieces), -1)
        cache_indices[piece_indices[piece_indices >= 0]] = np.flatnonzero(
            piece_indices >= 0
        )
        new_pieces = pieces.filter(cache_indices < 0)
        cache_indices[cache_indices < 0] = len(piece_indices) + np.arange(
            len(new_pieces)
        )
        new_ids = pa.array(
            self._encode_new(new_pieces.to_numpy(zero_copy_only=False)),
            pa.large_binary(),
        )
        self._known_pieces = pa.concat_arrays([self._known_pieces, new_pieces])
        self._known_ids = pa.concat_arrays([self._known_ids, new_ids])
        return self._known_ids.take(cache_indices)

    def _encode_new(self, pieces: Iterable[bytes]) -> Iterator[bytes]:
        tokenize_word = self.tokenizer.model.tokenize
        type_code = self.id_type.char
        for piece in pieces:
            text = piece.decode(errors="replace")
            if self._is_byte_level and _PLAIN_WORD.fullmatch(text):
                byte_level_text, _ = charmap_decode(piece, None, _BYTE_TO_CHAR)
                ids = [token.id for token in tokenize_word(byte_level_text)]
            else:
                ids = self.tokenizer.encode(text, add_special_tokens=False).ids
            yield array(type_code, ids).tobytes()


def _is_plain_byte_level(definition: dict) -> bool:
    """Check that tokens preserve a text's bytes, split only by the byte-level regex and at tokens like ``<|name|>``."""
    pre_tokenizer = definition.get("pre_tokenizer") or {}
    model = definition["model"]
    added_token_checks = (
        _PLAIN_ADDED_TOKEN.fullmatch(token["content"])
        and not (token["lstrip"] or token["rstrip"] or token["single_word"])
        for token in definition["added_tokens"]
    )
    return (
        pre_tokenizer.get("type") == "ByteLevel"
        and pre_tokenizer.get("use_regex", True)
        and not pre_tokenizer["add_prefix_space"]
        and not definition.get("normalizer")
        and not (
            model.get("continuing_subword_prefix") or model.get("end_of_word_suffix")
        )
        and all(character in model["vocab"] for character in _BYTE_TO_CHAR)
        and all(added_token_checks)
    )


def _find_safe_split_points(data: bytes) -> np.ndarray:
    """Return a mask of the positions where the byte-level regex starts a new match regardless of context."""
    raw = np.frombuffer(data, np.uint8)
    is_alnum, is_punct, is_space = (
        lookup_byte_flags(data, table)
        for table in (_ALPHANUMERIC, _PUNCTUATION, _WHITESPACE)
    )
    is_split = np.zeros(len(data), bool)
    is_split[1:] = (is_alnum | is_punct)[:-1] & is_space[1:]
    # A pipe or an underscore after a letter may belong to an added token.
    is_split[1:] |= (
        is_alnum[:-1] & is_punct[1:] & (raw[1:] != ord("|")) & (raw[1:] != ord("_"))
    )
    is_split[:-1] |= (raw[:-1] == ord(" ")) & (
        is_alnum | lookup_byte_flags(data, _VISIBLE_CHAR_LEAD_BYTES)
    )[1:]
    return is_split
