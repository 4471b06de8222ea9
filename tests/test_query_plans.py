"""Tests for the physical plan properties that the queries need in order to scale."""

import re

import pytest
from pyspark.sql.functions import col, lit, md5, when

from stocktally.catalog import discover_queries
from stocktally.functions.arithmetic import MONEY
from stocktally.session import session_settings
from stocktally.sources.tables import (
    INVOICES,
    PRICES,
    PURCHASES,
    SALES,
    SOURCE_SCHEMAS,
    Sources,
)
from stocktally.summary.build import summary_of, build_vendor_summary
from tests.support import (
    AGGRESSIVE_SKEW_JOIN_CONF,
    get_final_plan,
    frame,
    rows_to_dicts,
    rows_of,
    count_shuffled_rows,
)

QUERIES = discover_queries()


@pytest.fixture
def plan_of(spark, tiny_dir):
    """Yield a function that returns a query's final physical plan with automatic broadcast joins disabled."""
    settings = {
        "spark.sql.autoBroadcastJoinThreshold": "-1",
        "spark.sql.maxMetadataStringLength": "999",
    }
    with session_settings(spark, settings):
        yield lambda query: get_final_plan(query(spark, tiny_dir))


@pytest.mark.parametrize(
    "name",
    [
        "profitable_rows",
        "summary_reconciliation",
        "vendor_contribution",
        "forecast_backtest",
        "kernel_density",
        "purchase_plan",
    ],
)
def test_plan_has_no_broadcast_or_cartesian_product(plan_of, name):
    assert not re.search("Broadcast|CartesianProduct", plan_of(QUERIES[name]))


def test_summary_scans_each_table_once_with_predicate_pushdown(plan_of):
    plan = plan_of(summary_of)
    assert plan.count("FileScan") == 4
    assert "GreaterThan(purchase_price,0.00)" in plan
    assert not re.search("sales_date|SinglePartition|Python", plan)


def test_summary_joins_handle_skewed_product_key(spark):
    skewed_key = when(col("id") % 3 == 0, 0).otherwise(col("id"))
    amount = lit(1).cast(MONEY)
    exprs_by_type = {
        "bigint": skewed_key,
        "string": md5(col("id").cast("string")),
        MONEY.simpleString(): amount,
    }

    def make_skewed_table(name):
        columns = (
            exprs_by_type.get(field.dataType.simpleString(), lit(None))
            for field in SOURCE_SCHEMAS[name]
        )
        return (
            spark.range(0, 12_000, 1, 8)
            .select(*columns)
            .toDF(*SOURCE_SCHEMAS[name].names)
        )

    prices_df = make_skewed_table(PRICES).withColumn("volume", lit("750"))
    summary_df = build_vendor_summary(
        Sources(
            make_skewed_table(SALES),
            make_skewed_table(PURCHASES),
            prices_df,
            make_skewed_table(INVOICES),
        )
    )
    with session_settings(
        spark,
        AGGRESSIVE_SKEW_JOIN_CONF
        | {"spark.sql.adaptive.coalescePartitions.enabled": "false"},
    ):
        joins = re.findall(
            r"SortMergeJoin(\(skew=true\))? \[(.*?)\]", get_final_plan(summary_df)
        )

    skew_by_join_keys = {re.sub(r"#\w+", "", keys): bool(skew) for skew, keys in joins}
    assert set(skew_by_join_keys) == {
        "brand",
        "vendor_number, _salt",
        "vendor_number, brand, _salt",
    }
    assert (
        skew_by_join_keys["brand"] and skew_by_join_keys["vendor_number, brand, _salt"]
    )


def test_query_prunes_unused_amount_columns(plan_of):
    plan = plan_of(QUERIES["top_vendors_by_sales"])
    assert "TakeOrderedAndProject" in plan
    assert not re.search("excise_tax|sales_price", plan)


@pytest.mark.parametrize(
    "name", ["top_vendors_by_sales", "brand_performance", "unsold_capital_total"]
)
def test_query_without_freight_does_not_scan_invoices(plan_of, name):
    assert INVOICES not in plan_of(QUERIES[name])


@pytest.mark.parametrize(
    "name",
    [
        "purchase_plan",
        "product_demand_forecast",
        "forecast_summary",
        "vendor_sales_forecast",
    ],
)
def test_job_scans_sales_once(spark, tiny_dir, scans, name):
    QUERIES[name](spark, tiny_dir).collect()
    assert sum(SALES in scan or "sales_date" in scan for scan in scans) == 1


def test_drilldown_pushes_vendor_filter_into_all_four_scans(plan_of):
    assert (
        len(
            re.findall(
                r"EqualTo\(vendor_n\w+,4466\)", plan_of(QUERIES["vendor_drilldown"])
            )
        )
        == 4
    )


def test_top_values_are_limited_before_the_shuffle(plan_of):
    assert re.search(
        r"WindowGroupLimit .* Partial", plan_of(QUERIES["top_value_counts"])
    )


@pytest.mark.parametrize("name", ["invoice_reconciliation", "daily_vendor_sales"])
def test_aggregations_shuffle_once(plan_of, name):
    assert plan_of(QUERIES[name]).count("Exchange") == 1


@pytest.mark.parametrize("name", ["forecast_series"])
def test_date_filter_does_not_duplicate_parsing(plan_of, name):
    assert plan_of(QUERIES[name]).count("RLIKE") == 1


def test_calendar_prunes_vendor_name_and_shuffles_twice(plan_of):
    plan = plan_of(QUERIES["forecast_calendar"])
    assert plan.count("Exchange") == 2
    assert "vendor_name" not in plan


def test_stock_position_does_not_shuffle_daily_sales_rows(spark, warehouse):
    sales = rows_to_dicts(
        "vendor_no brand sales_date sales_quantity",
        [(1, 10, f"2024-01-{day}", 1) for day in range(10, 30)],
    )
    warehouse.replace(SALES, frame(spark, SALES, sales).coalesce(1))
    warehouse.replace(PURCHASES, frame(spark, PURCHASES, []))
    position_df = QUERIES["stock_position"](spark, warehouse.root)
    assert count_shuffled_rows(position_df) <= 3
    assert rows_of(position_df) == [(1, 10, 0, 0, 20, -20, 0)]


def test_csv_lines_are_split_once_and_never_shuffled(plan_of):
    plan = plan_of(QUERIES["csv_sales_scan"])
    assert plan.count("split(") == 1
    assert not re.search("Exchange|Python", plan)
