"""Pack documents into training sequences, placing similar documents next to each other.

Each document's hashed token counts are projected to a few dimensions, and the Hilbert curve index of that
point is its sort key. Documents are concatenated in key order and split every ``sequence_tokens`` tokens,
so only the last sequence needs padding. Each text is tokenized once. The range sort shuffles only keys and
lengths, and the tokens are shuffled once, in the join with their positions.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_repeat,
    call_function,
    col,
    collect_list,
    concat,
    explode,
    flatten,
    greatest,
    least,
    lit,
    monotonically_increasing_id,
    sequence,
    sort_array,
    struct,
    substring,
)

from stocktally.llm.arrays import (
    to_list_array,
    lengths_to_offsets,
    lengths_to_segment_ids,
    make_text_udf,
)
from stocktally.llm.hilbert import compute_hilbert_keys
from stocktally.llm.tokenizing import Encoder, load_tokenizer, read_tokenizer
from stocktally.llm.words import get_text_bytes
from stocktally.operators.ranking import with_running_totals
from stocktally.sources.scratch import materialize

BUCKET_BITS = 10
# 2^32 divided by the golden ratio, for multiplicative hashing of token ids.
ID_MULTIPLIER = np.uint32(0x9E3779B1)
KEY_BITS = 60


@dataclass(frozen=True)
class PackingSettings:
    """Settings for sequence packing.

    ``separator_id`` is appended to every document and pads the last sequence. ``dimensions`` is the number
    of dimensions of the Hilbert curve.
    """

    sequence_tokens: int = 1024
    separator_id: int = 0
    dimensions: int = 6
    seed: int = 0

    def __post_init__(self) -> None:
        if (
            self.sequence_tokens < 1
            or self.separator_id < 0
            or not 2 <= self.dimensions <= KEY_BITS
        ):
            raise ValueError(
                f"need a positive sequence length, a token id and 2 to {KEY_BITS} dimensions"
            )


def pack_documents(
    docs: DataFrame,
    settings: PackingSettings | None = None,
    tokenizer_path: str | None = None,
) -> DataFrame:
    """Tokenize documents, split them into chunks and assign each chunk to a sequence.

    Each output row holds the token ``ids`` of one chunk: ``length`` tokens from index ``start`` of document
    ``doc_id`` (``doc_tokens`` tokens in total), placed at ``offset`` in sequence ``sequence_id``. Every token
    belongs to exactly one chunk. A null or empty text produces only the separator. Ties in ``curve_key`` are
    broken by id, nulls first. Duplicate rows are packed separately, and other columns are ignored.
    """
    settings = settings or PackingSettings()
    tokenizer_definition = read_tokenizer(tokenizer_path)
    max_token_id = max(
        settings.separator_id,
        *load_tokenizer(tokenizer_definition).get_vocab().values(),
    )
    encoder = Encoder(
        tokenizer_definition, np.uint16 if max_token_id < 2**16 else np.uint32
    )

    result_type = "curve_key long, doc_tokens long, ids binary"
    encode_udf = make_text_udf(
        lambda texts: _encode(texts, encoder, settings), result_type
    )
    encoded = docs.select("doc_id", encode_udf("text").alias("encoded")).select(
        "doc_id", "encoded.*"
    )
    encoded = materialize(encoded.withColumn("row", monotonically_increasing_id()))

    ordered = with_running_totals(
        encoded.drop("ids"), ["curve_key", "doc_id", "row"], "doc_tokens"
    )
    positions = ordered.select(
        "row", (col("running_total") - col("doc_tokens")).alias("position")
    )
    # Use a shuffle hash join with the narrow positions table as the build side to avoid sorting the tokens.
    return _split_at_sequence_boundaries(
        encoded.join(positions.hint("shuffle_hash"), "row"),
        settings.sequence_tokens,
        encoder.id_type,
    )


def assemble_sequences(
    chunks: DataFrame, settings: PackingSettings | None = None
) -> DataFrame:
    """Aggregate chunks into one row per ``sequence_id``.

    Each row has padded ``input_ids``, ``n_tokens`` (excluding padding), ``doc_ids`` and ``offsets``.
    """
    settings = settings or PackingSettings()
    sorted_chunks = sort_array(collect_list(struct("offset", "doc_id", "ids")))
    sequences = chunks.groupBy("sequence_id").agg(
        sorted_chunks.alias("pieces"), F.sum("length").alias("n_tokens")
    )
    padding = array_repeat(
        lit(settings.separator_id),
        (settings.sequence_tokens - col("n_tokens")).cast("int"),
    )
    return sequences.select(
        "sequence_id",
        concat(flatten("pieces.ids"), padding).alias("input_ids"),
        "n_tokens",
        col("pieces.doc_id").alias("doc_ids"),
        col("pieces.offset").alias("offsets"),
    )


def _encode(texts: pa.Array, encoder: Encoder, settings: PackingSettings) -> pa.Array:
    """Return each text's sort key, token count and token ids, including the trailing separator.

    The ids are serialized as binary, which Spark transfers much faster than arrays.
    """
    ids, lengths = encoder.encode(texts)
    ids = np.insert(ids, np.cumsum(lengths), settings.separator_id)
    lengths = lengths + 1
    buffers = [
        None,
        pa.py_buffer(lengths_to_offsets(lengths) * ids.itemsize),
        pa.py_buffer(ids),
    ]
    packed = pa.Array.from_buffers(pa.large_binary(), len(lengths), buffers).cast(
        pa.binary()
    )
    keys = _compute_document_sort_keys(ids, lengths, settings)
    return pa.StructArray.from_arrays(
        [pa.array(keys), pa.array(lengths), packed], ["curve_key", "doc_tokens", "ids"]
    )


def _compute_document_sort_keys(
    ids: np.ndarray, lengths: np.ndarray, settings: PackingSettings
) -> np.ndarray:
    bin_indices = lengths_to_segment_ids(lengths) << BUCKET_BITS | (
        ids * ID_MULTIPLIER
    ) >> (32 - BUCKET_BITS)
    histograms = np.bincount(
        bin_indices, minlength=len(lengths) << BUCKET_BITS
    ).reshape(len(lengths), -1)
    projection = np.random.default_rng(settings.seed).standard_normal(
        (1 << BUCKET_BITS, settings.dimensions)
    )
    # The square roots of the relative frequencies form a unit vector, so each projected coordinate is
    # approximately normal, and tanh spreads it over (-1, 1).
    points = np.tanh(
        np.sqrt(histograms / lengths[:, None]) @ (projection - projection.mean(axis=0))
    )
    bits = KEY_BITS // settings.dimensions
    return compute_hilbert_keys(
        np.minimum((points + 1) * 2 ** (bits - 1), 2**bits - 1), bits
    )


def _split_at_sequence_boundaries(
    docs: DataFrame, sequence_tokens: int, id_type: np.dtype
) -> DataFrame:
    """Split documents at sequence boundaries, given each document's ``position`` in the global token stream."""

    def to_sequence_id(position: Column) -> Column:
        return call_function("div", position, lit(sequence_tokens))

    def unpack_ids(packed_ids: pa.Array) -> pa.Array:
        data, offsets = get_text_bytes(packed_ids)
        return to_list_array(
            np.frombuffer(data, id_type).astype(np.int32),
            np.diff(offsets) // id_type.itemsize,
        )

    position = col("position")
    end = col("position") + col("doc_tokens")
    chunks = docs.withColumn(
        "sequence_id",
        explode(sequence(to_sequence_id(position), to_sequence_id(end - 1))),
    )
    sequence_start = col("sequence_id") * sequence_tokens
    chunk_position = greatest(position, sequence_start)
    start = chunk_position - position
    length = least(end, sequence_start + sequence_tokens) - chunk_position
    return chunks.select(
        "doc_id",
        start.alias("start"),
        length.alias("length"),
        substring("ids", start * id_type.itemsize + 1, length * id_type.itemsize).alias(
            "ids"
        ),
        "doc_tokens",
        "sequence_id",
        (chunk_position - sequence_start).alias("offset"),
        "curve_key",
    ).withColumn("ids", make_text_udf(unpack_ids, "array<int>")("ids"))
