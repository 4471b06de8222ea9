"""Tests for the vendor summary and its downstream jobs, using a small dataset with hand-computed results."""

import math
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from stocktally.analysis import brands, stock, vendors
from stocktally.analysis.order_sizes import with_order_size
from stocktally.plans.summary import (
    DUPLICATE_KEYS_TABLE,
    TYPED_TABLE,
    publish_typed_summary,
    store_summary,
)
from stocktally.summary.build import (
    SUMMARY_COLUMNS,
    SUMMARY_TABLE,
    profitable,
    summary_of,
    build_vendor_summary,
)
from stocktally.summary.declared import TYPED_SUMMARY_SCHEMA
from tests.support import assert_same_rows, rows_to_dicts, rows_of, make_sources


def make_purchase_lines(*rows):
    return rows_to_dicts(
        "vendor_number vendor_name brand description purchase_price quantity dollars",
        rows,
    )


def listings(*rows):
    return rows_to_dicts("vendor_number brand price volume", rows)


PURCHASES = make_purchase_lines(
    (1, "ACME  ", 10, " Gin ", 10, 6, 60),
    (1, "ACME  ", 10, " Gin ", 10, 4, 40),
    (1, "ACME  ", 11, "Rum", 5, 4, 20),
    (2, "BOLT", 20, "Gin", 20, 2, 40),
    (2, "BOLT", 21, "Sample", 0, 9, 0),
    (3, "CORK", 30, "Ale", 4, 10, 40),
    (3, "CORK", 99, "Unlisted", 1, 1, 1),
)
PRICES = listings(
    (1, 10, 15, "750"),
    (1, 11, 8, "1750"),
    (2, 20, 30, "162.5"),
    (2, 21, 5, "x"),
    (3, 30, 3, "a pint"),
)
SALES = rows_to_dicts(
    "vendor_no brand sales_quantity sales_price sales_dollars excise_tax",
    [
        (1, 10, 5, 15, 75, 0.5),
        (1, 10, 3, 15, 45, 0.5),
        (2, 20, 5, 30, 150, 2),
        (3, 30, 10, 3, 30, 3),
        (3, 77, 1, 9, 9, 1),
    ],
)
INVOICES = rows_to_dicts(
    "vendor_number po_number freight", [(1, 100, 3.5), (1, 101, 1.5), (3, 300, 2)]
)


@pytest.fixture
def shop(spark):
    """Return a factory that builds the source tables above, with optional extra purchase and price rows."""
    return lambda purchases=(), prices=(): make_sources(
        spark, SALES, [*PURCHASES, *purchases], [*PRICES, *prices], INVOICES
    )


def test_store_summary_preserves_infinities_and_counts_unparseable_volumes(
    shop, warehouse
):
    result = store_summary(shop(), warehouse)
    assert result.unreadable_volumes == 1
    assert tuple(result.rows.columns) == SUMMARY_COLUMNS
    assert rows_of(warehouse.read(SUMMARY_TABLE).orderBy("brand")) == [
        (
            1,
            "ACME",
            10,
            "Gin",
            10,
            15,
            750,
            10,
            100,
            8,
            120,
            30,
            1,
            5,
            20,
            pytest.approx(100 / 6),
            0.8,
            1.2,
        ),
        (1, "ACME", 11, "Rum", 5, 8, 1750, 4, 20, 0, 0, 0, 0, 5, -20, -math.inf, 0, 0),
        (
            2,
            "BOLT",
            20,
            "Gin",
            20,
            30,
            162.5,
            2,
            40,
            5,
            150,
            30,
            2,
            0,
            110,
            pytest.approx(220 / 3),
            2.5,
            3.75,
        ),
        (
            3,
            "CORK",
            30,
            "Ale",
            4,
            3,
            0,
            10,
            40,
            10,
            30,
            3,
            3,
            2,
            -10,
            pytest.approx(-100 / 3),
            1,
            0.75,
        ),
    ]


def test_rerun_overwrites_summary(spark, shop, warehouse):
    store_summary(shop(), warehouse)
    result = store_summary(make_sources(spark), warehouse)
    assert (result.rows.count(), result.unreadable_volumes) == (0, 0)


def test_duplicate_listing_from_another_vendor_doubles_purchase_totals(shop):
    gin_df = build_vendor_summary(shop(prices=listings((2, 10, 15, "750")))).filter(
        "brand = 10"
    )
    assert rows_of(
        gin_df.select("total_purchase_quantity", "total_purchase_dollars")
    ) == [(20, 200)]


def test_sales_and_freight_totals_repeat_for_each_price_variant(shop):
    gin_df = build_vendor_summary(
        shop(make_purchase_lines((1, "ACME  ", 10, " Gin ", 11, 1, 11)))
    ).filter("brand = 10")
    assert rows_of(gin_df.select("total_sales_dollars", "freight_cost")) == [
        (120, 5),
        (120, 5),
    ]


def test_analysis_results_match_hand_computed_values(shop):
    profitable_df = profitable(build_vendor_summary(shop()))
    assert_same_rows(
        brands.aggregate_product_performance(profitable_df),
        [("Gin", Decimal(270), 45.0)],
    )
    assert rows_of(vendors.build_pareto_table(profitable_df)) == [
        (1, "ACME", "100.0", "20.0", "120.0", 71.43, 71.43),
        (2, "BOLT", "40.0", "110.0", "150.0", 28.57, 100.0),
    ]
    assert rows_of(
        vendors.compute_vendor_concentration(
            vendors.build_pareto_table(profitable_df, count=1)
        )
    ) == [
        (1, "ACME", 71.43, 71.43, "71.43%"),
        (2, "Other Vendors", 28.57, 71.43, "71.43%"),
    ]
    assert rows_of(stock.compute_unsold_inventory_value(profitable_df)) == [
        (2, -40, "-40.0")
    ]
    assert rows_of(stock.get_lowest_turnover_vendors(profitable_df)) == [
        (1, "ACME", 0.8)
    ]


@pytest.mark.parametrize(
    ("quantities", "sizes"),
    [([1, 2, 2, 2, 3, 4, 5], "SSSSMLL"), ([1, 1, 1, 1, 2], "SSSSL")],
)
def test_equal_quantities_share_an_order_size(spark, quantities, sizes):
    schema = "total_purchase_quantity long, total_purchase_dollars long"
    df = spark.createDataFrame([(quantity, 1) for quantity in quantities], schema)
    assert "".join(row.order_size[0] for row in with_order_size(df).collect()) == sizes


def test_union_of_typed_and_quarantined_rows_equals_summary(
    spark, awkward_dir, warehouse
):
    summary_df = warehouse.replace(SUMMARY_TABLE, summary_of(spark, awkward_dir))
    for _ in range(2):
        outcomes_df = publish_typed_summary(summary_df, warehouse)

    typed_df = warehouse.read(TYPED_TABLE)
    quarantined_df = warehouse.quarantine.read(TYPED_TABLE)
    assert typed_df.schema == TYPED_SUMMARY_SCHEMA
    assert spark.read.parquet(warehouse.path(TYPED_TABLE)).dtypes == typed_df.dtypes
    assert {row.outcome for row in quarantined_df.collect()} == {
        "too_long",
        "too_large",
    }
    assert_same_rows(typed_df.unionByName(quarantined_df.drop("outcome")), summary_df)
    duplicate_row_count = (
        warehouse.read(DUPLICATE_KEYS_TABLE).agg(F.sum("row_count")).first()[0]
    )
    assert duplicate_row_count == outcomes_df.filter("key_repeats").count()
