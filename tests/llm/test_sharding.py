"""Tests for jump consistent hashing, checked against the published reference algorithm."""

import random
import re
import zlib

import pytest
from pyspark.sql.functions import col, lit, spark_partition_id

from stocktally.llm.queries import SHARDS, document_shards
from stocktally.llm.sharding import (
    assign_shards,
    jump_hash,
    find_reassigned_rows,
    write_shards,
)
from stocktally.session import session_settings
from tests.llm.support import (
    DOCUMENTS_SCHEMA,
    EDGE_CASE_TEXTS,
    documents,
    table,
    with_conflicting_columns,
)
from tests.support import assert_same_rows, get_final_plan, rows_of, run_sql


def reference_jump_hash(key, num_shards):
    shard, next_shard = -1, 0
    while next_shard < num_shards:
        shard = next_shard
        key = (key * 2862933555777941757 + 1) % 2**64
        next_shard = int((shard + 1) * (2**31 / ((key >> 33) + 1)))
    return shard


def assert_contiguous_positions(sharded_df):
    slots_by_shard = {}
    for shard, slot in rows_of(sharded_df.select("shard", "slot")):
        slots_by_shard.setdefault(shard, []).append(slot)
    assert all(
        sorted(slots) == list(range(len(slots))) for slots in slots_by_shard.values()
    )


def test_jump_hash_matches_reference_implementation(spark):
    rng = random.Random(1)
    keys = [
        0,
        1,
        -1,
        2**63 - 1,
        -(2**63),
        *(rng.getrandbits(64) - 2**63 for _ in range(2000)),
    ]
    shard_counts = [1, 2, 3, 24, 25, 100_000]
    result_df = table(spark, "key long", zip(keys)).select(
        "key", *(jump_hash(col("key"), n) for n in shard_counts)
    )
    assert_same_rows(
        result_df,
        [(key, *(reference_jump_hash(key, n) for n in shard_counts)) for key in keys],
    )


def test_shards_are_balanced_and_adding_a_shard_moves_minimal_rows(spark):
    ids_df = spark.range(50_000).toDF("doc_id")
    shard_sizes = [
        count
        for _, count in assign_shards(ids_df, 24).groupBy("shard").count().collect()
    ]
    assert shard_sizes == pytest.approx([50_000 / 24] * 24, rel=0.1)
    reassigned_counts_df = (
        find_reassigned_rows(ids_df, 24, 25).groupBy("new_shard").count()
    )
    assert rows_of(reassigned_counts_df) == [(24, pytest.approx(50_000 / 25, rel=0.1))]


def test_write_shards_preserves_edge_case_rows_and_assigns_contiguous_slots(
    spark, tmp_path
):
    df = with_conflicting_columns(
        table(
            spark,
            DOCUMENTS_SCHEMA,
            [*enumerate(EDGE_CASE_TEXTS), *[(None, "no id"), (3, "again")] * 2],
        )
    )
    write_shards(df.withColumn("slot", lit("old")), str(tmp_path / "shards"), 3)
    written_df = spark.read.parquet(str(tmp_path / "shards"))
    assert_same_rows(written_df.drop("shard", "slot"), df)
    assert_contiguous_positions(written_df)


def test_hot_key_slot_assignment_is_parallel_and_deterministic(spark):
    skewed_df = spark.range(3000).toDF("doc_id").withColumn("source", lit("hot"))
    sharded_df = assign_shards(skewed_df, 24, key="source")
    expected = rows_of(sharded_df)
    assert_contiguous_positions(sharded_df)
    with session_settings(
        spark,
        {"spark.sql.shuffle.partitions": "40", "spark.sql.adaptive.enabled": "false"},
    ):
        actual = (
            assign_shards(skewed_df, 24, key="source")
            .withColumn("task", spark_partition_id())
            .toArrow()
        )
    assert_same_rows(actual.drop_columns("task"), expected)
    assert len(set(actual["shard"].to_pylist())) == 1
    assert len(set(actual["task"].to_pylist())) >= 8


def test_sample_corpus_is_sharded_without_python_udfs(spark, tiny_dir):
    sharded_df = document_shards(spark, tiny_dir)
    encoded_texts = rows_of(
        run_sql(tiny_dir, "SELECT doc_id, encode(text) FROM documents")
    )
    expected = [
        (doc_id, len(text_bytes) + 8, zlib.crc32(text_bytes))
        for doc_id, text_bytes in encoded_texts
    ]
    assert_same_rows(sharded_df.select("doc_id", "size", "text_crc32"), expected)
    assert all(row.grown_shard in (row.shard, SHARDS) for row in sharded_df.collect())
    assert_contiguous_positions(sharded_df)
    assert not re.search("Python|Pandas|Arrow|RDD", get_final_plan(sharded_df))


def test_assign_shards_accepts_empty_input_and_rejects_zero_shards(spark):
    assert assign_shards(documents(spark, []), 4).collect() == []
    with pytest.raises(ValueError, match="positive"):
        assign_shards(documents(spark, []), 0)
