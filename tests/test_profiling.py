"""Tests for table profiles and sketches against exact counts computed in pandas."""

import json
import uuid

import pandas as pd
import pyarrow.parquet as pq
import pytest
from pyspark.sql.functions import col, concat, floor, lit, sqrt, when

from stocktally.plans.profile import (
    PREVIEWS_TABLE,
    SIZES_TABLE,
    discover_tables,
    store_overview,
    store_summary_profile,
)
from stocktally.profiling import queries, sketches
from stocktally.profiling.tables import table_sizes
from stocktally.session import session_settings
from stocktally.sources.tables import PURCHASES, SALES, SOURCE_SCHEMAS
from stocktally.summary.build import SUMMARY_TABLE, summary_of
from tests.support import (
    assert_same_rows,
    assert_same_table,
    run_sql_definition,
    rows_of,
    run_sql,
)


def stored(data_dir, table_name):
    return pq.read_table(f"{data_dir}/{table_name}.parquet")


def run_with_task_metrics(spark, action):
    """Run an action and return its result along with the metrics of every task it launched."""
    sc, job_tag = spark.sparkContext, uuid.uuid4().hex
    sc.addJobTag(job_tag)
    try:
        result = action()
    finally:
        sc.removeJobTag(job_tag)
    jvm_sc = sc._jsc.sc()
    jvm_sc.listenerBus().waitUntilEmpty()
    jobs = map(
        sc.statusTracker().getJobInfo, jvm_sc.statusTracker().getJobIdsForTag(job_tag)
    )
    stage_tasks = [
        jvm_sc.statusStore().taskList(stage_id, 0, 1000)
        for job in jobs
        for stage_id in job.stageIds
    ]
    return result, [
        tasks.apply(i).taskMetrics().get()
        for tasks in stage_tasks
        for i in range(tasks.size())
    ]


def test_column_profile_is_exact(spark, data_dir):
    expected = [
        (name, field.name, i + 1, field.dataType.simpleString())
        + (len(values), values.null_count, len(values.drop_null().unique()))
        for name, schema in SOURCE_SCHEMAS.items()
        for i, (field, values) in enumerate(
            zip(schema, stored(data_dir, name).columns, strict=True)
        )
    ]
    assert_same_rows(queries.raw_column_profile(spark, data_dir), expected)


def test_overview_discovers_tables_and_previews_five_rows(spark, warehouse):
    warehouse.replace("long", spark.range(100))
    warehouse.replace(
        "short", spark.range(2).withColumn("note", lit(None).cast("string"))
    )
    for _ in range(2):
        previews = rows_of(
            store_overview(discover_tables(warehouse), warehouse)[PREVIEWS_TABLE]
        )
    assert sorted(name for name, _ in previews) == ["long"] * 5 + ["short"] * 2
    assert {"id": 0, "note": None} in [json.loads(row) for _, row in previews]


def test_distinct_count_task_memory_does_not_grow_with_table_size(spark):
    def measure_peak_memory(row_count):
        df = spark.range(0, row_count, 1, 1)
        sizes, task_metrics = run_with_task_metrics(
            spark, lambda: rows_of(table_sizes({"sales": df}, rows_per_task=50_000))
        )
        assert sizes == [("sales", row_count, 1, row_count)]
        return max(metrics.peakExecutionMemory() for metrics in task_metrics)

    baseline_row_count = (
        50_000 * spark.sparkContext.defaultParallelism
    )  # One task per core.
    assert measure_peak_memory(4 * baseline_row_count) <= 1.2 * measure_peak_memory(
        baseline_row_count
    )


def test_distinct_count_deduplicates_frequent_row_without_shuffle_skew(spark):
    df = spark.range(0, 40_000, 1, 20).select(
        when(col("id") % 2 == 0, col("id")).alias("brand")
    )
    sizes, task_metrics = run_with_task_metrics(
        spark, lambda: rows_of(table_sizes({"sales": df}, rows_per_task=2000))
    )
    assert sizes == [("sales", 40_000, 1, 20_001)]
    assert (
        max(metrics.shuffleReadMetrics().recordsRead() for metrics in task_metrics)
        < 3000
    )


@pytest.mark.parametrize("rows_per_task", [100, 100_000])
def test_distinct_count_compares_rows_by_value_not_hash(spark, rows_per_task):
    pairs = [(1, None)] * 200 + [(None, 1), (None, None), (None, None), (1, 1)]
    texts = ["é"] * 200 + ["e\u0301", "É", "é ", "", None]
    amounts = [0.0, -0.0, float("nan"), -float("nan")] * 50 + [None]
    unhashable_exprs = [
        "if(id % 2 = 0, map(1, 2, 3, 4), map(3, 4, 1, 2))",
        "collate(if(id < 9, 'a', 'A'), 'UTF8_LCASE')",
    ]
    tables = {
        "pairs": spark.createDataFrame(pairs, "share long, `unit.price` long"),
        "texts": spark.createDataFrame(texts, "string"),
        "amounts": spark.createDataFrame(amounts, "double"),
        "unhashable": spark.range(200).selectExpr(*unhashable_exprs),
        "empty": spark.range(0),
    }
    assert_same_rows(
        table_sizes(tables, rows_per_task).drop("column_count"),
        [
            ("pairs", 204, 4),
            ("texts", 205, 6),
            ("amounts", 201, 3),
            ("unhashable", 200, 1),
            ("empty", 0, 0),
        ],
    )


@pytest.mark.parametrize("chosen, used", [(None, "32m"), ("4m", "4m")])
def test_overview_reads_small_splits_and_restores_config(
    spark, warehouse, monkeypatch, chosen, used
):
    config_key = "spark.sql.files.maxPartitionBytes"
    monkeypatch.setattr(
        "stocktally.plans.profile.table_sizes",
        lambda _: spark.range(1).select(lit(spark.conf.get(config_key))),
    )
    with session_settings(spark, {config_key: chosen} if chosen else {}):
        assert rows_of(
            store_overview({"sales": spark.range(3)}, warehouse)[SIZES_TABLE]
        ) == [(used,)]
        assert spark.conf.get(config_key, None) == chosen


def test_drilldown_is_empty_for_unknown_vendor(spark, tiny_dir):
    assert queries.vendor_drilldown(spark, tiny_dir, vendor=-1).isEmpty()


def test_profile_job_stores_every_result(spark, awkward_dir, warehouse):
    results = store_summary_profile(
        warehouse.replace(SUMMARY_TABLE, summary_of(spark, awkward_dir)), warehouse
    )
    assert len(results) == 7
    for name in results:
        assert_same_table(warehouse.read(name), run_sql_definition(awkward_dir, name))


def test_approx_quantiles_are_observed_values_within_rank_tolerance(spark, data_dir):
    sales_pdf = stored(data_dir, SALES).to_pandas()
    values_by_group = {
        (vendor, column): vendor_pdf[column].dropna().astype(float)
        for vendor, vendor_pdf in sales_pdf.groupby("vendor_no")
        for column in ("sales_price", "sales_quantity", "sales_dollars")
    }
    estimates = queries.approx_raw_quantiles(spark, data_dir).collect()
    assert len(estimates) == 5 * sum(
        not values.empty for values in values_by_group.values()
    )
    for vendor, column, percentile, count, estimate in estimates:
        values = values_by_group[vendor, column]
        assert count == len(values)
        assert (values == estimate).any()
        assert (
            (values < estimate).mean() - 0.005
            <= percentile / 100
            <= (values <= estimate).mean() + 0.005
        )


def test_approx_distinct_counts_are_within_tolerance(spark, data_dir):
    counts_sql = """
        count(*), count(DISTINCT vendor_number), count(DISTINCT brand),
        count(DISTINCT vendor_number || '/' || po_number)
        FROM purchases
    """
    monthly_sql = f"SELECT strftime(purchase_date, '%Y-%m'), {counts_sql} WHERE purchase_date IS NOT NULL GROUP BY 1"
    exact = sorted(
        rows_of(
            run_sql(data_dir, f"SELECT 'all', {counts_sql} UNION ALL {monthly_sql}")
        )
    )
    estimated = sorted(rows_of(queries.approx_distinct_counts(spark, data_dir)))
    assert [row[:2] for row in estimated] == [row[:2] for row in exact]
    for estimated_row, exact_row in zip(estimated, exact, strict=True):
        assert estimated_row[2:] == pytest.approx(exact_row[2:], rel=0.05)


def assert_frequent_values(estimates, values: pd.Series):
    counts, total = values.value_counts(), len(values)
    assert set(counts[counts >= 0.001 * total].index) <= {
        row.category for row in estimates
    }
    for row in estimates:
        assert row.value_count == total
        assert counts[row.category] >= 0.0005 * total
        assert abs(row.estimated_count - counts[row.category]) <= 0.0005 * total


@pytest.mark.parametrize("column", ["vendor_name", "description"])
def test_approx_frequent_purchase_values_are_within_tolerance(spark, data_dir, column):
    estimates = (
        queries.approx_frequent_values(spark, data_dir)
        .where(col("column_name") == column)
        .collect()
    )
    values = pd.Series(
        stored(data_dir, PURCHASES)[column].drop_null().to_pylist(), dtype=str
    )
    assert_frequent_values(estimates, values.str.strip())


def test_frequent_values_when_cardinality_exceeds_sketch_capacity(spark):
    row_id = col("id")
    value = when(row_id % 3 == 0, "").when(
        row_id % 3000 < 60, concat(lit("n"), floor(sqrt(row_id % 3000)))
    )
    df = spark.range(0, 600_000, 1, 6).select(
        value.otherwise(row_id.cast("string")).alias("text")
    )
    assert_frequent_values(
        sketches.estimate_frequent_values(df, ["text"]).collect(),
        df.toArrow()["text"].to_pandas(),
    )
