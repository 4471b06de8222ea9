"""Test corpus builders and brute-force reference helpers. All texts are synthetic."""

from __future__ import annotations

import random
from collections.abc import Iterable, Sequence

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

DOCUMENTS_SCHEMA = "doc_id long, text string"
SYLLABLES = "ba de fi go hu ka le mi no pu ra se ti vo wu ya".split()
EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\n",
    "?!",
    "one",
    "Éé ß İ 酒 \N{WINE GLASS}\0\N{NO-BREAK SPACE}x",
    "x" * 200_000,
]
# Column names that the operators use internally.
CONFLICTING_COLUMN_NAMES = "row hits node size value score ids set position part family words id order stripe a.b".split()


def table(spark: SparkSession, schema: str, rows: Iterable[Sequence]) -> DataFrame:
    """Create a DataFrame via Arrow so that reading it does not need a Python worker."""
    spark_schema = StructType.fromDDL(schema)
    records = [dict(zip(spark_schema.names, row, strict=True)) for row in rows]
    return spark.createDataFrame(
        pa.Table.from_pylist(records, to_arrow_schema(spark_schema)), spark_schema
    )


def documents(spark: SparkSession, texts: Iterable[str | None]) -> DataFrame:
    """Create a documents DataFrame with IDs from 0 and extra columns that conflict with internal column names."""
    return with_conflicting_columns(table(spark, DOCUMENTS_SCHEMA, enumerate(texts)))


def with_conflicting_columns(df: DataFrame) -> DataFrame:
    """Add columns with conflicting names, which operators must tolerate and ignore."""
    return df.withColumns(dict.fromkeys(CONFLICTING_COLUMN_NAMES, lit("extra")))


def generate_words(rng: random.Random, count: int) -> list[str]:
    """Generate random words of one to four syllables."""
    return ["".join(rng.choices(SYLLABLES, k=rng.randint(1, 4))) for _ in range(count)]


def prose(rng: random.Random, num_sentences: int = 8) -> str:
    """Generate a paragraph of random sentences."""
    return " ".join(
        " ".join(generate_words(rng, rng.randint(5, 14))).capitalize() + "."
        for _ in range(num_sentences)
    )


def find_connected_components(
    nodes: Iterable[int], edges: Iterable[tuple[int, int]]
) -> dict[int, tuple[int, int]]:
    """Map each node to its degree and the smallest node in its connected component."""
    neighbours = {node: set() for node in nodes}
    for src, dst in edges:
        neighbours[src].add(dst)
        neighbours[dst].add(src)
    component_ids = {}
    for root in sorted(neighbours):
        stack = [root]
        while stack:
            if (node := stack.pop()) not in component_ids:
                component_ids[node] = root
                stack += neighbours[node]
    return {node: (len(neighbours[node]), component_ids[node]) for node in neighbours}
