"""Build packed training sequences from raw documents: quality and toxicity filters, dedup, decontamination, packing.

Each stage reads the previous stage's output from Parquet in the shared checkpoint directory, so executor loss
never recomputes an earlier stage. All stages except the last only filter rows and do not modify them.
"""

from __future__ import annotations

from contextlib import ExitStack

from pyspark.sql import DataFrame, SparkSession

from stocktally.llm.decontamination import drop_contaminated
from stocktally.llm.jaccard import drop_near_duplicates
from stocktally.llm.packing import pack_documents
from stocktally.llm.quality import fit_quality_model, filter_by_quality
from stocktally.llm.tables import read_table, read_training_labels, read_trusted_ids
from stocktally.llm.toxicity import drop_toxic, fit_toxicity
from stocktally.sources.scratch import Workspace, materialize


def filter_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents with a quality score below 0.5 against the trusted set. Keep all if that set is empty."""
    return filter_by_quality(
        docs, fit_quality_model(docs, read_trusted_ids(spark, sf_dir))
    )


def filter_toxicity(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents with a toxicity score of 0.7 or higher. Null and empty texts are kept."""
    return drop_toxic(docs, fit_toxicity(docs, read_training_labels(spark, sf_dir)))


def remove_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Deduplicate at 0.8 Jaccard similarity of 5-word shingles, keeping one row with each group's smallest id.

    Rows with a null id are dropped.
    """
    return drop_near_duplicates(docs)


def decontaminate(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that share a word 10-gram with a benchmark item. Null and empty texts are kept."""
    return drop_contaminated(docs, read_table(spark, sf_dir, "benchmark"))


def pack(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Pack documents into 1,024-token sequences, one row per chunk. A null text yields only its separator token."""
    return pack_documents(docs)


STAGES = [
    ("quality", filter_quality),
    ("toxicity", filter_toxicity),
    ("near_duplicates", remove_near_duplicates),
    ("decontamination", decontaminate),
    ("packing", pack),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the documents in a corpus directory and return the packed chunks.

    Each intermediate table is released once the next is written, so at most two copies of the corpus are stored.
    """
    docs = read_table(spark, sf_dir, "documents")
    *filter_stages, final_stage = (stage for _, stage in STAGES)
    with ExitStack() as stack:
        for stage in filter_stages:
            with stack.pop_all():
                docs = stack.enter_context(Workspace(spark)).store(
                    stage(spark, docs, sf_dir)
                )
        return materialize(final_stage(spark, docs, sf_dir))
