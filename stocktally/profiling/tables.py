"""Exact table-level and column-level profiling."""

from __future__ import annotations

import math
from collections import defaultdict
from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql.functions import (
    array,
    col,
    count,
    count_distinct,
    count_if,
    desc,
    get,
    inline,
    isnull,
    lit,
    pmod,
    posexplode,
    row_number,
    spark_partition_id,
    struct,
    to_json,
    when,
    xxhash64,
)

from stocktally.functions.arithmetic import sum_or_zero
from stocktally.functions.literals import array_literal
from stocktally.functions.names import column_named
from stocktally.operators.joins import union_all
from stocktally.operators.ranking import DEFAULT_TOP_N

PREVIEW_ROWS = 5
ROWS_PER_TASK = 500_000
SAMPLES_PER_TASK = 100


def count_table_rows(tables: Mapping[str, DataFrame]) -> DataFrame:
    """Return each table's row and column counts. Row counts come from Parquet metadata, so no column is scanned."""
    return union_all(
        df.agg(
            lit(name).alias("table_name"),
            count("*").alias("row_count"),
            lit(len(df.columns)).alias("column_count"),
        )
        for name, df in tables.items()
    )


def table_sizes(
    tables: Mapping[str, DataFrame], rows_per_task: int = ROWS_PER_TASK
) -> DataFrame:
    """Extend :func:`count_table_rows` with exact distinct row counts, which requires a full shuffle of each table.

    Most rows are unique, so map-side aggregation would only make each task buffer its entire input.
    Row counts are collected eagerly, then rows are aggregated in partitions of about ``rows_per_task``.
    """
    row_counts = {
        row.table_name: row.row_count for row in count_table_rows(tables).collect()
    }

    def compute_table_size(name: str, df: DataFrame) -> DataFrame:
        columns = [f"column_{index}" for index in range(len(df.columns))]
        partitioned_df = _repartition_by_row_hash(
            df.toDF(*columns), row_counts[name], rows_per_task
        )
        counts_df = partitioned_df.groupBy("share", "is_spread", *columns).agg(
            count("*").alias("copies")
        )
        skewed_row = when(col("is_spread"), struct(*columns))
        return counts_df.agg(
            lit(name).alias("table_name"),
            sum_or_zero("copies").alias("row_count"),
            lit(len(columns)).alias("column_count"),
            (count_if(~col("is_spread")) + count_distinct(skewed_row)).alias(
                "distinct_rows"
            ),
        )

    return union_all(compute_table_size(name, df) for name, df in tables.items())


def _repartition_by_row_hash(
    df: DataFrame, row_count: int, rows_per_task: int
) -> DataFrame:
    """Hash-partition rows to co-locate duplicates, storing the partition ID in ``share``.

    Heavily duplicated rows would cause a straggler task, so they are flagged ``is_spread`` and
    distributed by input partition instead.
    """
    num_partitions = max(
        math.ceil(row_count / rows_per_task),
        df.sparkSession.sparkContext.defaultParallelism,
    )
    # Skip maps and collated strings, whose equal values may hash differently.
    hash_columns = [
        name
        for name, data_type in df.dtypes
        if "map<" not in data_type and "collate" not in data_type
    ]
    row_hash = xxhash64(lit(0), *hash_columns)
    skewed_hashes = (
        _find_skewed_hashes(df, row_hash, rows_per_task)
        if row_count > rows_per_task
        else []
    )
    partition_id = pmod(
        when(col("is_spread"), spark_partition_id()).otherwise(row_hash),
        lit(num_partitions),
    )
    flagged_df = df.withColumn("is_spread", row_hash.isin(skewed_hashes))
    return flagged_df.withColumn("share", partition_id.cast("int")).repartitionById(
        num_partitions, "share"
    )


def _find_skewed_hashes(
    df: DataFrame, row_hash: Column, rows_per_task: int
) -> list[int]:
    """Return hashes with roughly ``rows_per_task / 5`` rows or more. Sampling error only affects load balancing."""
    sample_df = df.sample(fraction=min(SAMPLES_PER_TASK / rows_per_task, 1.0), seed=0)
    counts_df = sample_df.groupBy(row_hash.alias("row_hash")).count()
    return [
        row.row_hash
        for row in counts_df.filter(col("count") >= SAMPLES_PER_TASK / 5).collect()
    ]


def preview_tables(
    tables: Mapping[str, DataFrame], num_rows: int = PREVIEW_ROWS
) -> DataFrame:
    """Return up to ``num_rows`` rows of each table as JSON, so that different schemas fit in one DataFrame."""
    row_json = to_json(struct("*"), {"ignoreNullFields": "false"})
    return union_all(
        df.limit(num_rows).select(
            lit(name).alias("table_name"), row_json.alias("row_json")
        )
        for name, df in tables.items()
    )


def profile_columns(tables: Mapping[str, DataFrame]) -> DataFrame:
    """Return the position, data type, null count and exact distinct count of every column.

    Columns of the same type are unpivoted to (column ID, value) pairs and aggregated together. This scans
    each column once and is about twice as fast as multiple ``count_distinct`` calls in one aggregation,
    which expands every value to a full-width row.
    """
    column_metadata = []
    column_ids_by_type = defaultdict(lambda: defaultdict(dict))
    for name, df in tables.items():
        for position, (column, data_type) in enumerate(df.dtypes, start=1):
            column_ids_by_type[data_type][name][column] = len(column_metadata)
            column_metadata.append(
                {
                    "table_name": name,
                    "column_name": column,
                    "column_position": position,
                    "data_type": data_type,
                }
            )

    def unpivot_columns(name: str, column_ids: Mapping[str, int]) -> DataFrame:
        long_df = tables[name].select(
            posexplode(array(*map(column_named, column_ids))).alias("place", "value")
        )
        return long_df.select(
            get(array_literal(column_ids.values(), "int"), "place").alias("column_no"),
            "value",
        )

    value_count_dfs = [
        union_all(
            unpivot_columns(name, column_ids)
            for name, column_ids in column_ids_by_table.items()
        )
        .groupBy("column_no", "value")
        .count()
        .select("column_no", isnull("value").alias("is_null"), "count")
        for column_ids_by_table in column_ids_by_type.values()
    ]
    column_ids_df = (
        value_count_dfs[0]
        .sparkSession.range(0, len(column_metadata), 1, 1)
        .toDF("column_no")
    )
    metadata_array = array_literal(
        column_metadata,
        "struct<table_name string, column_name string, column_position int, data_type string>",
    )
    return (
        union_all([*value_count_dfs, column_ids_df])
        .groupBy("column_no")
        .agg(
            get(metadata_array, "column_no").alias("column"),
            sum_or_zero("count").alias("row_count"),
            sum_or_zero(when(col("is_null"), col("count"))).alias("null_count"),
            count_if(~col("is_null")).alias("distinct_count"),
        )
        .select("column.*", "row_count", "null_count", "distinct_count")
    )


def count_nulls(df: DataFrame) -> DataFrame:
    """Return the null count of each column along with the total row count."""
    null_counts = [
        struct(
            lit(name).alias("column_name"),
            count_if(column_named(name).isNull()).alias("null_count"),
        )
        for name in df.columns
    ]
    counts_df = df.agg(
        array(*null_counts).alias("columns"), count("*").alias("row_count")
    )
    return counts_df.select(inline("columns"), "row_count")


def get_most_frequent_values(
    df: DataFrame, columns: Sequence[str], top_n: int = DEFAULT_TOP_N
) -> DataFrame:
    """Return the ``top_n`` most frequent non-null values of each string column, breaking ties by code point order.

    Spark applies the rank limit per partition before the shuffle, so no task receives all of a column's values.
    """
    counts_df = (
        df.unpivot([], list(columns), "column_name", "category")
        .filter(col("category").isNotNull())
        .groupBy("column_name", "category")
        .agg(count("*").alias("row_count"))
    )
    rank_no = row_number().over(
        Window.partitionBy("column_name").orderBy(desc("row_count"), "category")
    )
    ranked_df = counts_df.select(
        "column_name", rank_no.alias("rank_no"), "category", "row_count"
    )
    return ranked_df.filter(col("rank_no") <= top_n)
