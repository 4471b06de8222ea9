"""Deterministic, bounded-size training samples that are independent of input partitioning."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, col, crc32, lit, xxhash64


def is_held_out() -> Column:
    """Return whether a row's ``doc_id`` is in the evaluation holdout, which covers a third of all ids."""
    return crc32(col("doc_id").cast("string").cast("binary")) % 3 == 1


def sample_doc_ids(df: DataFrame, limit: int, seed: int) -> DataFrame:
    """Sample at most ``limit`` distinct ``doc_id`` values by hash. Each task emits only its top ``limit`` ids."""
    return (
        df.select("doc_id")
        .dropna()
        .distinct()
        .orderBy(xxhash64("doc_id", lit(seed)), "doc_id")
        .limit(limit)
    )


def join_document_text(docs: DataFrame, sampled_ids: DataFrame) -> DataFrame:
    """Join each document's ``text`` to the ids returned by :func:`sample_doc_ids`.

    The sample is bounded, so the ids are broadcast and no text outside the sample is shuffled. Duplicate
    documents produce one row, and ids with no matching document are dropped.
    """
    matched = docs.select("doc_id", "text").join(broadcast(sampled_ids), "doc_id")
    return matched.groupBy(*sampled_ids.columns).agg(F.max("text").alias("text"))
