"""Compute digests of formatted conversations to verify that every turn is preserved and the loss mask is correct."""

from __future__ import annotations

import hashlib
from collections.abc import Iterable, Iterator
from functools import partial
from itertools import groupby, islice
from operator import itemgetter

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import arrow_udf, asc_nulls_last, length
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from stocktally.llm.arrays import flat_values
from stocktally.llm.chat import ChatTemplate

DECODED_SCHEMA = "n_turns long, turns string, loss string, formatted_chars long"
DIGEST_SCHEMA = "n_turns long, turns_sha256 string, loss_chars long, loss_sha256 string, formatted_chars long"
BATCH_ROWS = 4096


def decode_and_digest(formatted_df: DataFrame, template: ChatTemplate) -> DataFrame:
    """Decode the output of ``format_conversations`` and return counts and SHA-256 digests per ``conv_id``.

    ``turns_sha256`` hashes role, newline, text, newline for every turn, and ``loss_sha256`` hashes the text
    selected by the loss mask, with no separators. Single-part conversations are hashed in the task that decodes
    them. Only the text of multi-part conversations is shuffled, and it is hashed incrementally, part by part.
    """
    decoded_type = (
        StructType()
        .add("digests", StructType.fromDDL(DIGEST_SCHEMA))
        .add("reading", StructType.fromDDL(DECODED_SCHEMA))
    )
    result_type = StructType([formatted_df.schema["conv_id"], decoded_type["digests"]])
    decoded_schema = to_arrow_schema(decoded_type)
    result_schema = to_arrow_schema(result_type)

    def decode_batch(
        whole_flags: pa.Array, ids: pa.Array, masks: pa.Array, text_lengths: pa.Array
    ) -> pa.Array:
        decoded_parts = map(
            partial(_reading, template),
            _lists(ids),
            _lists(masks),
            text_lengths.to_pylist(),
        )
        rows = [
            (
                {"digests": _compute_digests([decoded_part])}
                if is_whole
                else {"reading": decoded_part}
            )
            for is_whole, decoded_part in zip(
                whole_flags.to_pylist(), decoded_parts, strict=True
            )
        ]
        return pa.array(rows, pa.struct(decoded_schema))

    def finalize_digests(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows = _per_conversation(
            part for batch in batches for part in batch.to_pylist()
        )
        while batch_rows := list(islice(rows, BATCH_ROWS)):
            yield pa.RecordBatch.from_pylist(batch_rows, result_schema)

    decoded = arrow_udf(decode_batch, decoded_type)(
        "whole", "input_ids", "loss_mask", length("text")
    )
    parts_df = formatted_df.select("conv_id", "part", decoded.alias("decoded"))
    sorted_df = parts_df.repartition("conv_id").sortWithinPartitions(
        "conv_id", asc_nulls_last("part")
    )
    return (
        sorted_df.select("conv_id", "decoded.*")
        .mapInArrow(finalize_digests, result_type)
        .select("conv_id", "digests.*")
    )


def _lists(column: pa.Array) -> list[np.ndarray]:
    values, lengths = flat_values(column)
    return np.split(values, np.cumsum(lengths))[:-1]


def _reading(
    template: ChatTemplate, ids: np.ndarray, mask: np.ndarray, formatted_chars: int
) -> dict:
    turns = template.read_turns(ids)
    return {
        "n_turns": len(turns),
        "turns": "".join(f"{role}\n{text}\n" for role, text in turns),
        "loss": "".join(template.read_masked(ids, mask)),
        "formatted_chars": formatted_chars,
    }


def _per_conversation(parts: Iterable[dict]) -> Iterator[dict]:
    for (conv_id, precomputed_digests), group in groupby(
        parts, itemgetter("conv_id", "digests")
    ):
        yield {
            "conv_id": conv_id,
            "digests": precomputed_digests
            or _compute_digests(part["reading"] for part in group),
        }


def _compute_digests(decoded_parts: Iterable[dict]) -> dict:
    turns_hash = hashlib.sha256()
    loss_hash = hashlib.sha256()
    counts = {"n_turns": 0, "loss_chars": 0, "formatted_chars": 0}
    for part in decoded_parts:
        turns_hash.update(part["turns"].encode())
        loss_hash.update(part["loss"].encode())
        counts["n_turns"] += part["n_turns"]
        counts["loss_chars"] += len(part["loss"])
        counts["formatted_chars"] += part["formatted_chars"]
    return counts | {
        "turns_sha256": turns_hash.hexdigest(),
        "loss_sha256": loss_hash.hexdigest(),
    }
