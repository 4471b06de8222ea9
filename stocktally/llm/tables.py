"""Readers for the training corpus tables, which are stored in a regular warehouse folder.

``documents`` (doc_id, text), ``labels`` (doc_id, quality, toxic), ``benchmark`` (item_id, text),
``embeddings`` (vec_id, embedding, label), ``pages`` (page_id, url, html) and ``conversations``
(conv_id, turn, role, text). Each may have additional columns.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from stocktally.llm.sampling import is_held_out
from stocktally.sources.warehouse import Warehouse


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Read a corpus table from ``folder``."""
    return Warehouse(spark, folder).read(name)


def read_training_labels(spark: SparkSession, folder: str) -> DataFrame:
    """Read the training split of the labels, which excludes the held-out third."""
    return read_table(spark, folder, "labels").filter(~is_held_out())


def read_trusted_ids(spark: SparkSession, folder: str) -> DataFrame:
    """Read the ids of documents labelled high quality in the training split."""
    return (
        read_training_labels(spark, folder).filter(col("quality") == 1).select("doc_id")
    )
