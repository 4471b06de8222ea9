"""Test that job results are unchanged when all shuffle output and cached blocks are lost before each write."""

import pytest
from pyspark.sql import DataFrameWriter

from stocktally.catalog import discover_queries
from stocktally.plans.load import load_and_summarise
from stocktally.summary.build import SUMMARY_TABLE
from tests.support import assert_same_table, run_sql_definition, export_sources


@pytest.fixture
def lose_executors(spark, monkeypatch):
    """Simulate executor loss before every Parquet write, and return a function that triggers it on demand."""
    spark_env = spark._jvm.org.apache.spark.SparkEnv.get()
    original_write = DataFrameWriter.parquet

    def simulate_executor_loss():
        spark_env.mapOutputTracker().removeOutputsOnExecutor(spark_env.executorId())
        for rdd_id in list(spark._jsc.getPersistentRDDs()):
            spark_env.blockManager().master().removeRdd(rdd_id, True)

    def write_after_executor_loss(*args):
        simulate_executor_loss()
        original_write(*args)

    monkeypatch.setattr(DataFrameWriter, "parquet", write_after_executor_loss)
    return simulate_executor_loss


@pytest.mark.parametrize("name", ["cumulative_contribution", "promotion_candidates"])
def test_query_result_is_readable_after_executor_loss(
    spark, tiny_dir, lose_executors, name
):
    result = discover_queries()[name](spark, tiny_dir)
    for _ in range(2):
        lose_executors()
        assert_same_table(result, run_sql_definition(tiny_dir, name))


def test_load_recovers_from_executor_loss_without_leaking_cached_rdds(
    spark, tiny_dir, tmp_path, warehouse, lose_executors
):
    cached_before = set(spark._jsc.getPersistentRDDs())
    summary = load_and_summarise(export_sources(tiny_dir, tmp_path), warehouse)
    assert_same_table(summary.rows, run_sql_definition(tiny_dir, SUMMARY_TABLE))
    assert set(spark._jsc.getPersistentRDDs()) <= cached_before
