"""Tests that text UDFs receive their input in chunks of bounded size."""

import pyarrow as pa

from stocktally.llm.arrays import (
    BATCH_BYTES,
    BATCH_SETTING,
    CHUNK_BYTES,
    byte_lengths,
    make_text_udf,
)
from stocktally.session import session_settings
from tests.llm.support import documents


def test_only_single_text_chunks_can_exceed_size_limit(spark):
    docs = documents(
        spark, [*["x" * 300_000] * 30, None, "y" * 3 * CHUNK_BYTES]
    ).coalesce(1)
    chunk_size_udf = make_text_udf(
        lambda texts: pa.array([byte_lengths(texts).sum()] * len(texts)), "long"
    )
    *regular_sizes, oversized = (
        size
        for _, size in sorted(docs.select("doc_id", chunk_size_udf("text")).collect())
    )
    assert len(regular_sizes) == 31
    assert max(regular_sizes) <= CHUNK_BYTES
    assert oversized == 3 * CHUNK_BYTES
    assert spark.conf.get(BATCH_SETTING) == str(BATCH_BYTES)


def test_preserves_configured_batch_size(spark):
    with session_settings(spark, {BATCH_SETTING: "1m"}):
        make_text_udf(byte_lengths, "long")
        assert spark.conf.get(BATCH_SETTING) == "1m"
