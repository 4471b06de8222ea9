"""Tokenize conversations and build a loss mask that covers exactly the assistant's messages.

Each conversation is rendered to a single string and encoded once. The mask is built by intersecting the
turns' character spans with the token offsets using binary search. The ids therefore match what a model
sees at inference, which encoding each turn separately does not guarantee.

A turn is rendered as ``<|im_start|>role<|im_sep|>text<|im_end|>``. Each marker is a single special token, so
no token crosses a message boundary. Roles and texts are escaped by inserting a backslash between ``<`` and
``|`` (in addition to any already there), so message content cannot inject a special token.
"""

from __future__ import annotations

import json
import re
from collections.abc import Iterable, Iterator, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrow_udf,
    call_function,
    coalesce,
    col,
    collect_list,
    lit,
    make_valid_utf8,
    monotonically_increasing_id,
    octet_length,
    sort_array,
    struct,
)

from stocktally.llm.arrays import (
    CHUNK_BYTES,
    ROW_BYTES,
    to_list_array,
    concat_ranges,
    chunk_by_weight,
    configure_arrow_batch_size,
)
from stocktally.llm.tokenizing import Encoder, load_tokenizer, read_tokenizer
from stocktally.operators.joins import broadcast_if_small
from stocktally.operators.ranking import with_running_totals
from stocktally.sources.scratch import materialize

SPECIAL_TOKENS = START, SEPARATOR, END = "<|im_start|>", "<|im_sep|>", "<|im_end|>"
ENCODED_TYPE = "text string, input_ids array<int>, loss_mask array<boolean>"

Turn = tuple[str, str]


@dataclass(frozen=True)
class ChatSettings:
    """Settings for loss masking and for splitting long conversations.

    The loss mask covers messages from ``trained_roles``, plus their end tokens if ``train_on_end`` is set.
    Each output row holds at most ``part_turns`` turns, so no task has to load an unbounded conversation.
    """

    trained_roles: tuple[str, ...] = ("assistant",)
    train_on_end: bool = False
    part_turns: int = 1024


def escape(text: str) -> str:
    """Escape special-token syntax in the text. Reversible with :func:`unescape`."""
    return re.sub(r"<(\\*)\|", r"<\\\1|", text)


def unescape(text: str) -> str:
    """Reverse :func:`escape`."""
    return re.sub(r"<\\(\\*)\|", r"<\1|", text)


class ChatTemplate:
    """Renders, encodes and decodes conversations. Special tokens are appended to the tokenizer's vocabulary."""

    def __init__(
        self, settings: ChatSettings | None = None, tokenizer_path: str | None = None
    ) -> None:
        self.settings = settings or ChatSettings()
        # Disable the post-processor, which could trim whitespace from the offsets.
        tokenizer = load_tokenizer(
            json.dumps(
                json.loads(read_tokenizer(tokenizer_path)) | {"post_processor": None}
            )
        )
        tokenizer.add_special_tokens(list(SPECIAL_TOKENS))
        self.marker_ids = np.array(
            [tokenizer.token_to_id(token) for token in SPECIAL_TOKENS]
        )
        self.encoder = Encoder(tokenizer.to_str(), np.uint32)

    def render(self, turns: Sequence[Turn]) -> tuple[str, list[tuple[int, int]]]:
        """Return the rendered conversation and the character spans to train on, in ascending order."""
        fragments, spans, length = [], [], 0
        for role, text in turns:
            header = START + escape(role) + SEPARATOR
            body = escape(text)
            start = length + len(header)
            length = length + len(header) + len(body) + len(END)
            if role in self.settings.trained_roles:
                spans.append(
                    (start, length if self.settings.train_on_end else start + len(body))
                )
            fragments += [header, body, END]
        return "".join(fragments), spans

    def encode(self, conversations: Iterable[Sequence[Turn]]) -> pa.StructArray:
        """Return the ``text``, ``input_ids`` and ``loss_mask`` of each conversation."""
        texts, spans, length = [], [], 0
        for text, local_spans in map(self.render, conversations):
            texts.append(text)
            spans += [(length + start, length + stop) for start, stop in local_spans]
            length += len(text)
        ids, token_counts, offsets = self.encoder.encode_with_offsets(texts)
        fields = {
            "text": pa.array(texts, pa.string()),
            "input_ids": to_list_array(ids.astype(np.int32), token_counts),
            "loss_mask": to_list_array(
                _build_overlap_mask(
                    offsets, np.array(spans, np.int64).reshape(-1, 2).T
                ),
                token_counts,
            ),
        }
        return pa.StructArray.from_arrays(fields.values(), fields)

    def read_turns(self, ids: np.ndarray) -> list[Turn]:
        """Decode token ids into (role, text) turns. The round trip is exact if the tokenizer is lossless."""
        marker_positions = np.flatnonzero((ids == self.marker_ids[:, None]).any(axis=0))
        return [
            (
                self._read(ids[start + 1 : separator]),
                self._read(ids[separator + 1 : end]),
            )
            for start, separator, end in marker_positions.reshape(
                -1, len(SPECIAL_TOKENS)
            )
        ]

    def read_masked(self, ids: np.ndarray, mask: np.ndarray) -> list[str]:
        """Decode each contiguous span of tokens selected by the loss mask."""
        spans = np.flatnonzero(np.diff(mask, prepend=False, append=False)).reshape(
            -1, 2
        )
        return [self._read(ids[start:stop]) for start, stop in spans]

    def _read(self, ids: np.ndarray) -> str:
        return unescape(self.encoder.decode(ids))


def format_conversations(
    turns_df: DataFrame, template: ChatTemplate | None = None
) -> DataFrame:
    """Return one row per ``conv_id`` and ``part`` with the rendered ``text``, ``input_ids`` and ``loss_mask``.

    A conversation within the turn limit has only part 0, with ``whole`` set to true. Longer ones are split at
    special tokens, so concatenating their parts in order gives the full encoding. Rows are ordered by ``turn``
    (nulls last), with ties broken by role and text. Duplicate rows are all rendered. A null role or text is
    treated as empty, rows with a null ``conv_id`` form one conversation, and other columns are ignored.
    """
    template = template or ChatTemplate()
    role, text = (
        coalesce(make_valid_utf8(name), lit("")).alias(name)
        for name in ("role", "text")
    )
    turn = struct(col("turn").isNull().alias("unnumbered"), "turn", role, text)
    assigned_df = _with_parts(
        turns_df.select("conv_id", turn.alias("turn")), template.settings.part_turns
    )
    # Repartition first: map-side aggregation would not reduce the amount of text shuffled.
    parts = assigned_df.repartition("conv_id", "part").groupBy(
        "conv_id", "part", "whole"
    )
    size = F.sum(octet_length("turn.text")).alias("size")
    parts = parts.agg(sort_array(collect_list("turn")).alias("turns"), size)

    def encode_batches(
        batches: Iterator[tuple[pa.Array, pa.Array, pa.Array]],
    ) -> Iterator[pa.Array]:
        for roles, texts, sizes in batches:
            for chunk in chunk_by_weight(
                np.maximum(sizes.to_numpy(), ROW_BYTES), CHUNK_BYTES
            ):
                conversations = zip(
                    roles[chunk].to_pylist(), texts[chunk].to_pylist(), strict=True
                )
                yield template.encode(
                    list(zip(*conversation, strict=True))
                    for conversation in conversations
                )

    configure_arrow_batch_size(turns_df.sparkSession)
    encoded = arrow_udf(encode_batches, ENCODED_TYPE)(
        "turns.role", "turns.text", "size"
    )
    return parts.withColumn("encoded", encoded).select(
        "conv_id", "part", "whole", "encoded.*"
    )


def _with_parts(df: DataFrame, part_turns: int) -> DataFrame:
    """Add each row's ``part`` number and a ``whole`` flag that is true for unsplit conversations.

    Turn numbers can be null, sparse or all equal, so long conversations are split by row rank using a
    range-partitioned sort. Other conversations skip the sort.
    """
    long_counts_df = (
        df.groupBy(col("conv_id").alias("long_id"))
        .count()
        .filter(col("count") > part_turns)
    )
    long_counts_df = materialize(long_counts_df)
    is_long = col("conv_id").eqNullSafe(col("long_id"))
    unsplit_df = df.withColumns({"part": lit(0).cast("long"), "whole": lit(True)})
    if long_counts_df.isEmpty():
        return unsplit_df

    first_rank = (col("running_total") - col("count") + 1).alias("first_rank")
    first_ranks_df = broadcast_if_small(
        materialize(
            with_running_totals(long_counts_df, ["long_id"], "count").select(
                "long_id", first_rank
            )
        )
    )
    # A materialized unique row id lets the sort spread duplicate rows across partitions.
    numbered_df = df.join(first_ranks_df, is_long).withColumns(
        {"row": monotonically_increasing_id(), "one": lit(1)}
    )
    ranked_df = with_running_totals(
        materialize(numbered_df), ["conv_id", "turn", "row"], "one"
    )
    part = call_function("div", col("rank_no") - col("first_rank"), lit(part_turns))
    split_df = ranked_df.select(
        *df.columns, part.alias("part"), lit(False).alias("whole")
    )
    return unsplit_df.join(first_ranks_df, is_long, "left_anti").unionByName(split_df)


def _build_overlap_mask(token_offsets: np.ndarray, spans: np.ndarray) -> np.ndarray:
    """Flag tokens that overlap a span. Both inputs are sorted (starts, stops), so two binary searches per span suffice."""
    (token_starts, token_stops), (span_starts, span_stops) = token_offsets, spans
    lower = np.searchsorted(token_stops, span_starts, "right")
    upper = np.searchsorted(token_starts, span_stops, "left")
    mask = np.zeros(len(token_starts), bool)
    mask[concat_ranges(lower, np.maximum(upper - lower, 0))] = True
    return mask
