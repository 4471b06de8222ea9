"""Tests for accounting, audit and stock queries on small datasets with hand-calculated expected results."""

import math
from datetime import date, datetime, timedelta

import pytest
from pyspark.sql.functions import lit

from stocktally.analysis import brands, stock
from stocktally.forecasting.series import (
    compute_sales_coverage,
    summarize_vendor_history,
)
from stocktally.ledger import orders
from stocktally.ledger.days import closing_day, aggregate_daily_product_sales
from stocktally.ledger.supply import (
    compute_delivery_performance,
    compute_stock_positions,
)
from stocktally.plans.profile import store_vendor_drilldown
from stocktally.summary import audit
from stocktally.summary.build import profitable, build_vendor_summary
from tests.support import (
    rows_to_dicts,
    rows_of,
    count_shuffled_rows,
    make_sources,
    make_supply,
)

JAN = date(2023, 1, 1)
FEB = date(2023, 2, 1)
NEXT_JAN = date(2024, 1, 1)


def day(offset):
    return JAN + timedelta(offset)


def collect_sorted_rows(df):
    return rows_of(df.orderBy(*df.columns))


@pytest.fixture(scope="module")
def shop(spark):
    return make_sources(
        spark,
        sales=rows_to_dicts(
            "vendor_no brand sales_date sales_quantity sales_price sales_dollars",
            [
                (1, 10, "2023-01-31", 4, 15, 60),
                (1, 10, "2023-01-31T23:30-01:00", 2, 15, 30),
                (1, 10, "2024-01-05", 6, 15, 90),
                (1, 11, "someday", 1, 20, 20),
                (2, 20, "2023-02-01", 3, 10, 30),
                (None, 10, "2023-01-02", 1, 7, 7),
            ],
        ),
        purchases=rows_to_dicts(
            "vendor_number brand purchase_date purchase_price quantity dollars",
            [
                (1, 10, day(4), 10, 8, 80),
                (1, 10, day(40), 12, 2, 24),
                (1, 10, day(41), 12, -1, -12),
                (1, 10, day(42), 0, 1, 0),
                (2, 20, None, 5, 4, 20),
                (2, 21, day(35), 3, 2, 6),
            ],
        ),
        prices=rows_to_dicts(
            "vendor_number brand price purchase_price",
            [(1, 10, 15, 11), (1, 10, 15, 9), (3, 20, 10, 4)],
        ),
        invoices=rows_to_dicts(
            "vendor_number po_number invoice_date freight",
            [
                (1, 7, day(9), 3),
                (1, 7, day(45), 5),
                (1, None, None, 15),
                (3, None, day(0), 2),
                (3, None, day(0), None),
            ],
        ),
    )


def test_price_variance_uses_lowest_list_price_from_same_vendor(shop):
    assert collect_sorted_rows(
        orders.compute_price_variances(shop.purchases, shop.prices)
    ) == [
        (1, 10, 9, 10, 12, 9, 8 * 1 + 2 * 3 - 1 * 3),
        (2, 20, 4, 5, 5, None, None),
        (2, 21, 2, 3, 3, None, None),
    ]


def test_key_violations_report_duplicates_and_ignore_null_keys(shop):
    assert collect_sorted_rows(audit.find_key_violations(shop)) == [
        ("invoice_key", 1, None, 7, 2),
        ("price_brand", None, 10, None, 2),
        ("price_key", 1, 10, None, 2),
        ("summary_key", 1, 10, None, 2),
    ]


def test_source_coverage_reconciles_with_summary_totals(shop):
    assert collect_sorted_rows(
        audit.compute_source_coverage(shop.purchases, shop.prices, shop.sales)
    ) == [
        ("purchases", "once", 1, 20, 20),
        ("purchases", "repeatedly", 3, 92, 184),
        ("purchases", "unmatched", 1, 6, 0),
        ("purchases", "unpriced", 1, 0, 0),
        ("store_sales", "once", 1, 30, 30),
        ("store_sales", "repeatedly", 3, 180, 360),
        ("store_sales", "unmatched", 2, 27, 0),
    ]
    assert rows_of(
        build_vendor_summary(shop)
        .groupBy()
        .sum("total_purchase_dollars", "total_sales_dollars")
    ) == [(204, 390)]


def test_vendor_drilldown_writes_detail_and_rollup_tables(shop, warehouse):
    assert collect_sorted_rows(store_vendor_drilldown(shop, 1, warehouse)) == [
        ("orders", None, None, None, None, None, 1),
        ("purchases", 10, 0, 1, 0, None, None),
        ("purchases", 10, 10, 8, 80, None, None),
        ("purchases", 10, 12, 1, 12, None, None),
        ("sales", 10, None, 12, 180, 45, None),
        ("sales", 11, None, 1, 20, 20, None),
    ]
    assert warehouse.names() == ["vendor_1", "vendor_1_rollups"]
    assert rows_of(store_vendor_drilldown(shop, 9, warehouse)) == [
        ("orders", None, None, None, None, None, 0)
    ]


def products(spark, rows):
    """Build a vendor summary from (cost, units sold, revenue) rows, with one ten-unit purchase per product."""
    keyed_rows = [
        ({"vendor_number": 1, "vendor_no": 1, "brand": brand}, *row)
        for brand, row in enumerate(rows)
    ]
    defaults = {"purchase_price": 2, "quantity": 10}
    return build_vendor_summary(
        make_sources(
            spark,
            sales=[
                key | {"sales_quantity": units, "sales_dollars": revenue}
                for key, _, units, revenue in keyed_rows
            ],
            purchases=[
                key | defaults | {"description": f"p{key['brand']}", "dollars": cost}
                for key, cost, _, _ in keyed_rows
            ],
            prices=[key for key, *_ in keyed_rows],
        )
    )


def test_unprofitable_products_get_first_matching_reason(spark):
    summary_df = products(
        spark, [(20, 0, 0), (20, -1, 30), (20, 4, 12), (20, 12, 20), (20, 10, 21)]
    )
    assert collect_sorted_rows(stock.unprofitable(summary_df)) == [
        (1, 0, "p0", -20, "not_sold", 20),
        (1, 1, "p1", 10, "not_sold", 22),
        (1, 2, "p2", -8, "loss", 12),
        (1, 3, "p3", 0, "no_margin", -4),
    ]


def test_promotion_thresholds_are_inclusive_and_sales_cap_is_exclusive(spark):
    # Sales of 100, 100, 100, 200, 9,999 and 10,000 at margins of 75, 75, 50, 75, 33 and 10 percent.
    cost_revenue_pairs = [
        (25, 100),
        (25, 100),
        (50, 100),
        (50, 200),
        (6666, 9999),
        (9000, 10_000),
    ]
    profitable_df = profitable(
        products(spark, [(cost, 1, revenue) for cost, revenue in cost_revenue_pairs])
    )
    assert rows_of(brands.get_promotion_candidates(profitable_df)) == [
        ("p0", 100, 75, 100, 75),
        ("p1", 100, 75, 100, 75),
    ]
    low_sales_df = brands.get_low_sales_products(profitable_df).select(
        "description", "is_candidate"
    )
    assert collect_sorted_rows(low_sales_df) == [
        ("p0", True),
        ("p1", True),
        ("p2", False),
        ("p3", False),
        ("p4", False),
    ]


def test_series_requires_fourteen_days_and_coverage_reports_excluded_sales(spark):
    rows = [(1, "B", str(day(offset)), 10, 1) for offset in range(14)]
    rows += [(2, "C", str(day(offset)), 1, 1) for offset in [*range(13), 12]]
    rows += [
        (1, "A", str(day(0)), 3, 2),
        (1, "B", "?", 50, 5),
        (None, "D", str(day(20)), 7, 1),
    ]
    sales_df = make_sources(
        spark,
        rows_to_dicts(
            "vendor_no vendor_name sales_date sales_dollars sales_quantity", rows
        ),
    ).sales
    assert collect_sorted_rows(summarize_vendor_history(sales_df)) == [
        (1, "A", day(0), day(13), 14, True, day(103), 7),
        (2, "C", day(0), day(12), 13, False, None, 8),
    ]
    assert collect_sorted_rows(compute_sales_coverage(sales_df)) == [
        (None, "no_vendor", 7, 1),
        (1, "no_day", 50, 5),
        (1, "other_spelling", 10, 1),
        (1, "used", 133, 15),
        (2, "short_history", 14, 14),
    ]


@pytest.mark.parametrize(
    ("sales", "expected"),
    [
        ([(day(i % 30), None) for i in range(900)] + [(day(9000), None)] * 3, day(29)),
        ([(day(0), None)] * 2 + [(day(3), datetime(2023, 1, 1))] * 9, day(0)),
        ([(day(0), None), (day(50), None)], day(50)),
        ([("never", None)], day(7)),
    ],
)
def test_closing_day_is_latest_valid_transaction_date(spark, sales, expected):
    rows = [
        {"vendor_no": 1, "brand": 1, "sales_date": str(sold_on), "loaded_at": loaded_at}
        for sold_on, loaded_at in sales
    ]
    sources = make_sources(spark, rows, [{"purchase_date": day(7)}])
    assert rows_of(
        spark.range(1).select(
            closing_day(aggregate_daily_product_sales(sources.sales), sources.purchases)
        )
    ) == [(expected,)]


@pytest.fixture(scope="module")
def ordering(spark):
    """Return source and supply tables with one product's orders and deliveries, for reports as of day 50."""
    lines = [
        (1, day(0), 10),
        (1, day(2), -1),
        (2, day(10), 10),
        (3, day(30), 10),
        (None, day(0), 4),
        (4, day(51), 9),
    ]
    receipts = [
        (1, day(5), 12, 0),
        (2, day(20), 4, 2),
        (2, day(30), 4, None),
        (2, day(31), -1, 0),
    ]
    receipts += [
        (3, day(29), 1, 0),
        (3, day(51), 9, 0),
        (9, day(9), 2, 5),
        (2, None, 1, 0),
    ]
    sources = make_sources(
        spark,
        rows_to_dicts(
            "vendor_no brand sales_date sales_quantity",
            [(1, 10, str(day(50)), 30), (1, 10, str(day(51)), 1)],
        ),
        rows_to_dicts(
            "vendor_number brand po_number purchase_date quantity",
            [(1, 10, *line) for line in lines],
        ),
    )
    supply = make_supply(
        spark,
        rows_to_dicts(
            "vendor_number brand counted_on quantity",
            [(1, 10, day(-1), 3)] * 2 + [(2, 20, day(-1), None)],
        ),
        rows_to_dicts(
            "vendor_number brand po_number received_date quantity cancelled",
            [(1, 10, *row) for row in receipts],
        ),
    )
    return sources, supply


def test_overdelivery_does_not_offset_other_open_orders(ordering):
    sources, supply = ordering
    positions_df = compute_stock_positions(
        aggregate_daily_product_sales(sources.sales),
        sources.purchases,
        supply,
        lit(day(50)),
    )
    assert collect_sorted_rows(positions_df) == [
        (1, 10, 6, 22, 30, -2, 0 + 1 + 9),
        (2, 20, 0, 0, 0, 0, 0),
    ]


def test_open_orders_require_po_number_and_purchase_line(spark):
    lines = [(1, 10, 1, JAN, 5)] * 2 + [
        (1, 10, 2, JAN, None),
        (1, 10, None, JAN, 7),
        (None, 10, 1, JAN, 9),
    ]
    receipts = [(1, 10, 1, JAN, None, 3)] * 2 + [
        (1, 10, 2, JAN, -2, None),
        (1, 10, 3, JAN, -8, -1),
    ]
    receipts += [
        (1, 10, None, JAN, 1, 0),
        (1, None, 1, JAN, 9, 0),
        (3, 30, 1, JAN, None, None),
    ]
    sources = make_sources(
        spark,
        purchases=rows_to_dicts(
            "vendor_number brand po_number purchase_date quantity", lines
        ),
    )
    deliveries = rows_to_dicts(
        "vendor_number brand po_number received_date quantity cancelled", receipts
    )
    positions_df = compute_stock_positions(
        aggregate_daily_product_sales(sources.sales),
        sources.purchases,
        make_supply(spark, deliveries=deliveries),
        lit(JAN),
    )
    assert collect_sorted_rows(positions_df) == [
        (1, 10, 0, -9, 0, -9, 4 + 2),
        (3, 30, 0, 0, 0, 0, 0),
    ]


def test_opening_stock_skips_order_level_shuffle(spark):
    opening_stock = rows_to_dicts(
        "vendor_number brand counted_on quantity",
        [(1, brand, JAN, 1) for brand in range(10)],
    )
    sources = make_sources(spark)
    positions_df = compute_stock_positions(
        aggregate_daily_product_sales(sources.sales),
        sources.purchases,
        make_supply(spark, opening_stock),
        lit(JAN),
    )
    assert count_shuffled_rows(positions_df) == len(opening_stock)


def test_earlier_sales_dates_are_clamped_to_first_day_and_null_dates_are_preserved(
    spark,
):
    sales = [(1, 10, str(day(0)), 2)] * 2 + [
        (1, 10, str(day(3)), -1),
        (1, 10, str(day(5)), 4),
        (1, 10, str(day(6)), 8),
    ]
    sales += [(1, 10, None, 16), (1, 10, "soon", 32), (2, 20, str(day(1)), None)]
    sales += [(None, 10, str(day(1)), 64), (1, None, str(day(1)), 64)]
    sources = make_sources(
        spark, rows_to_dicts("vendor_no brand sales_date sales_quantity", sales)
    )
    daily_df = aggregate_daily_product_sales(
        sources.sales, first_day=lit(day(5))
    ).select("vendor_number", "brand", "ds", "units")
    assert collect_sorted_rows(daily_df) == [
        (1, 10, None, 48),
        (1, 10, day(5), 7),
        (1, 10, day(6), 8),
        (2, 20, day(5), 0),
    ]


def test_lead_times_are_weighted_by_matched_delivery_quantity(ordering):
    sources, supply = ordering
    performance_df = compute_delivery_performance(
        sources.purchases, supply.deliveries, lit(day(50))
    )
    assert rows_of(performance_df) == [
        (
            1,
            30,
            20,
            2,
            2,
            pytest.approx(200 / 3),
            (12 * 5 + 4 * 10 + 4 * 20) / 20,
            5,
            20,
        )
    ]
