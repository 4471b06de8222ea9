"""Queries that run each operator on its full input table, given a Spark session and a corpus directory."""

from __future__ import annotations

import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    array_join,
    arrow_udf,
    coalesce,
    col,
    crc32,
    length,
    lit,
    sha2,
    size,
)

from stocktally.llm.arrays import flat_values
from stocktally.llm.decontamination import find_contamination
from stocktally.llm.extraction import extract_main_text
from stocktally.llm.jaccard import JaccardSettings, cluster_by_jaccard
from stocktally.llm.license_training import fit_license_model
from stocktally.llm.licenses import scan_licenses
from stocktally.llm.packing import pack_documents
from stocktally.llm.quality import QUALITY_THRESHOLD, fit_quality_model
from stocktally.llm.range_join import cluster_embeddings
from stocktally.llm.sampling import is_held_out
from stocktally.llm.sharding import assign_shards, compute_shard_id
from stocktally.llm.tables import read_table, read_training_labels, read_trusted_ids
from stocktally.llm.toxicity import TOXICITY_THRESHOLD, fit_toxicity

SHARDS = 24


def quality_scores(spark: SparkSession, corpus_dir: str) -> DataFrame:
    """Score each document's quality with a model trained on the trusted documents and the unlabelled corpus."""
    docs = read_table(spark, corpus_dir, "documents")
    return _predict_labels(
        docs,
        fit_quality_model(docs, read_trusted_ids(spark, corpus_dir)).score("text"),
        QUALITY_THRESHOLD,
    )


def toxicity_scores(spark: SparkSession, corpus_dir: str) -> DataFrame:
    """Score each document's toxicity as the maximum over its windows."""
    docs = read_table(spark, corpus_dir, "documents")
    return _predict_labels(
        docs,
        fit_toxicity(docs, read_training_labels(spark, corpus_dir)).score("text"),
        TOXICITY_THRESHOLD,
    )


def embedding_duplicates(spark: SparkSession, corpus_dir: str) -> DataFrame:
    """Return each vector's match count and cluster within its label, at a cosine similarity threshold of 0.98."""
    return cluster_embeddings(read_table(spark, corpus_dir, "embeddings"))


def document_licenses(spark: SparkSession, corpus_dir: str) -> DataFrame:
    """Detect the licence families stated in each document's paragraphs."""
    docs = read_table(spark, corpus_dir, "documents")
    return scan_licenses(docs, fit_license_model(docs))


def packed_pieces(spark: SparkSession, corpus_dir: str) -> DataFrame:
    """Pack documents into 1,024-token sequences and return each chunk's position and token id checksum."""
    chunks = pack_documents(read_table(spark, corpus_dir, "documents"))
    checksum = arrow_udf(_compute_id_checksums, "long")("ids").alias("ids_crc32")
    return chunks.select(
        "doc_id", "start", "length", checksum, "doc_tokens", "sequence_id", "offset"
    )


def page_texts(spark: SparkSession, corpus_dir: str) -> DataFrame:
    """Extract the main text of each web page."""
    return extract_main_text(read_table(spark, corpus_dir, "pages"))


def document_shards(spark: SparkSession, corpus_dir: str) -> DataFrame:
    """Return each document's size, checksum, shard and slot with 24 shards, and its shard after resharding to 25."""
    text_bytes = coalesce("text", lit("")).cast("binary")
    return assign_shards(
        read_table(spark, corpus_dir, "documents").select("doc_id", "text"), SHARDS
    ).select(
        "doc_id",
        (length(text_bytes).cast("long") + 8).alias("size"),
        crc32(text_bytes).alias("text_crc32"),
        lit("key").alias("law"),
        "shard",
        "slot",
        compute_shard_id(col("doc_id"), SHARDS + 1).alias("grown_shard"),
    )


def benchmark_contamination(spark: SparkSession, corpus_dir: str) -> DataFrame:
    """Count each document's words covered by benchmark 10-grams, and summarise the matching benchmark items."""
    contamination = find_contamination(
        read_table(spark, corpus_dir, "documents"),
        read_table(spark, corpus_dir, "benchmark"),
    )
    return contamination.select(
        "doc_id",
        "n_words",
        "n_hit",
        size("item_ids").cast("long").alias("n_items"),
        sha2(array_join("item_ids", ","), 256).alias("items_sha256"),
        "contaminated",
    )


def near_duplicate_groups(spark: SparkSession, corpus_dir: str) -> DataFrame:
    """Cluster near-duplicate documents at a Jaccard similarity threshold of 85% on four-word shingles."""
    return cluster_by_jaccard(
        read_table(spark, corpus_dir, "documents"),
        JaccardSettings(shingle_words=4, percent=85),
    )


def _predict_labels(docs: DataFrame, score: Column, threshold: float) -> DataFrame:
    scored = docs.select(
        "doc_id", is_held_out().alias("held_out"), score.alias("score")
    )
    return scored.withColumn("predicted", (col("score") >= threshold).cast("int"))


def _compute_id_checksums(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
    """Compute the CRC-32 of each list of token ids, serialized as little-endian 32-bit integers.

    This is an iterator UDF, like the one that produces the lists, so Spark runs both in one Python worker.
    """
    for ids, lengths in map(flat_values, batches):
        yield pa.array(
            map(zlib.crc32, np.split(ids.astype("<u4"), np.cumsum(lengths))[:-1]),
            pa.int64(),
        )
