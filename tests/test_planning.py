"""Tests for order recommendations against hand-computed values, and the demand forecast against holdout data."""

import math
import shutil
from dataclasses import replace
from datetime import date, datetime, timedelta
from decimal import Decimal

import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.sql.functions import col, lit

from stocktally.functions.dates import parse_day
from stocktally.ledger.days import aggregate_daily_product_sales
from stocktally.ledger.queries import YEAR_END
from stocktally.planning.demand import (
    DemandSettings,
    forecast_demand_with_backtest,
    forecast_product_demand,
)
from stocktally.planning.orders import OrderPolicy, plan_purchases, recommend_orders
from stocktally.planning.queries import product_demand_forecast, purchase_plan
from stocktally.sources.tables import SALES, read_source, read_sources, read_supply
from stocktally.sql_definitions import statement
from tests.support import (
    SCHEMAS,
    make_arrow_table,
    assert_same_rows,
    run_sql_definition,
    frame,
    rows_to_dicts,
    rows_of,
    run_sql,
    make_sources,
    make_supply,
)

DEFAULT_POSITION = {
    "vendor_number long": 1,
    "brand long": 1,
    "forecast_units double": 40.0,
    "forecast_deviation double": 6.0,
    "unsold_units long": 10,
    "on_order long": 0,
    "regular_price decimal(15,2)": Decimal(10),
    "list_price decimal(15,2)": Decimal(15),
    "freight_rate double": 0.05,
}
OFFERS_SCHEMA = "vendor_number long, brand long, min_quantity long, unit_cost decimal(15,2), is_quoted boolean"
# Each case: position overrides, offers as (minimum quantity, unit cost), and the expected quantity, costs and advice.
RECOMMENDATION_CASES = [
    ({}, [(1000, "9")], (40, 400, 20, "order")),
    ({}, [(40, "9")], (40, 360, 18, "order")),
    ({}, [(60, "9")], (60, 540, 27, "order_in_bulk")),
    ({}, [(60, "9.99")], (40, 400, 20, "order")),
    (
        {},
        [(20, "9.5"), (30, "11"), (60, "9"), (5000, "8")],
        (60, 540, 27, "order_in_bulk"),
    ),
    ({"list_price": None}, [], (40, 400, 20, "order")),
    ({"on_order": 30}, [], (10, 100, 5, "order")),
    ({"unsold_units": 50}, [(1000, "9")], (0, 0, 0, "enough_stock")),
    ({"forecast_units": 0.0}, [(1000, "9")], (0, 0, 0, "no_demand")),
    ({"freight_rate": 0.5}, [(1000, "9")], (0, 0, 0, "unprofitable")),
    ({"regular_price": None}, [], (0, 0, 0, "no_price")),
]
TODAY = date(2024, 9, 30)


def make_sale(sales_date, quantity, vendor=1, brand=1):
    return {
        "vendor_no": vendor,
        "brand": brand,
        "sales_date": str(sales_date),
        "sales_quantity": quantity,
    }


def forecast_demand_by_product(spark, rows, as_of=TODAY, **settings):
    forecast_df = forecast_product_demand(
        aggregate_daily_product_sales(frame(spark, SALES, rows)),
        lit(as_of),
        DemandSettings(**settings),
    )
    return {
        (row.vendor_number, row.brand): row.forecast_units
        for row in forecast_df.collect()
    }


def test_recommendations_match_hand_computed_values(spark):
    positions, offers = [], []
    for brand, (overrides, price_breaks, _) in enumerate(RECOMMENDATION_CASES):
        overrides = overrides | {"brand": brand}
        positions.append(
            [
                overrides.get(column.split()[0], value)
                for column, value in DEFAULT_POSITION.items()
            ]
        )
        offers += [
            (1, brand, quantity, Decimal(cost), True) for quantity, cost in price_breaks
        ]
    plan_df = recommend_orders(
        spark.createDataFrame(positions, ", ".join(DEFAULT_POSITION)),
        spark.createDataFrame(offers, OFFERS_SCHEMA),
    )
    actual_df = plan_df.orderBy("brand").select(
        "order_quantity", "goods_cost", "freight_cost", "advice"
    )
    assert rows_of(actual_df) == [expected for _, _, expected in RECOMMENDATION_CASES]


def test_stock_and_price_breaks_use_supply_tables_or_fall_back_to_purchases(spark):
    product = {"vendor_number": 1, "brand": 1, "po_number": 5}
    start_date = date(2024, 1, 1)
    lines = [(10, 6), (10, 12), (9, 48), (9, 96), (0, 1), (-5, 1), (8, -4)]
    sources = make_sources(
        spark,
        sales=[make_sale(start_date + timedelta(offset), 2) for offset in range(30)],
        purchases=[
            product | {"purchase_date": start_date} | line
            for line in rows_to_dicts("purchase_price quantity", lines)
        ],
        prices=[product | {"price": 15}] * 2,
        invoices=[
            product | {"invoice_date": start_date} | invoice
            for invoice in rows_to_dicts("dollars freight", [(200, 4), (900, None)])
        ],
    )
    supply = make_supply(
        spark,
        opening_stock=[product | {"counted_on": start_date, "quantity": 7}],
        deliveries=[
            product | {"received_date": start_date, "quantity": 100, "cancelled": 20}
        ],
        price_breaks=[
            product | {"min_quantity": 100, "unit_cost": cost} for cost in (9.5, 0)
        ],
    )
    demand = (1, 1, 180.0, 1.6448536269514722 * 360**0.5)
    as_of = date(2024, 1, 30)
    expected_from_purchases = (100, 0, 112, Decimal(9), Decimal(1008), Decimal("20.16"))
    expected_from_supply = (
        47,
        40,
        125,
        Decimal("9.5"),
        Decimal("1187.5"),
        Decimal("23.75"),
    )
    assert_same_rows(
        plan_purchases(sources), [(*demand, *expected_from_purchases, "order", as_of)]
    )
    assert_same_rows(
        plan_purchases(sources, supply=supply),
        [(*demand, *expected_from_supply, "order", as_of)],
    )


def test_forecast_accounts_for_seasonality_and_zero_sales_days(spark):
    days = [date(2022, 1, 1) + timedelta(offset) for offset in range(0, 1004, 2)]
    rows = [make_sale(day, 30 if day.month > 9 else 10) for day in days]
    assert forecast_demand_by_product(spark, rows, days[-1]) == {
        (1, 1): pytest.approx(45 * 30, rel=0.1)
    }


def test_forecast_is_stable_when_history_grows_by_one_day(spark):
    history_lengths = [14, 15, 89, 90, 364, 365, 366, 729, 730, 731, 3649, 3650, 3651]
    days = [TODAY - timedelta(days_ago) for days_ago in range(max(history_lengths))]
    rows = [
        make_sale(day, 30 if day.month > 9 else 10, vendor=length)
        for length in history_lengths
        for day in days[:length]
    ]
    forecasts = forecast_demand_by_product(spark, rows)
    for length in history_lengths:
        assert forecasts.get((length + 1, 1), forecasts[length, 1]) == pytest.approx(
            forecasts[length, 1], rel=0.02
        ), length


def test_half_life_controls_how_fast_forecast_adapts(spark):
    rows = [
        make_sale(TODAY - timedelta(days_ago), 20 if days_ago < 30 else 10)
        for days_ago in range(300)
    ]
    assert forecast_demand_by_product(spark, rows, half_life_days=3) == {
        (1, 1): pytest.approx(90 * 20, rel=0.01)
    }
    assert forecast_demand_by_product(spark, rows, half_life_days=1e6) == {
        (1, 1): pytest.approx(90 * 11, rel=0.01)
    }


def test_discontinued_products_and_vendors_have_zero_demand(spark):
    days = [date(2024, 1, 1) + timedelta(offset) for offset in range(300)]
    rows = [make_sale(day, 1, brand=i // 200) for i, day in enumerate(days)]
    rows += [make_sale(day, 1, vendor=2, brand=2) for day in days[:200]]
    assert forecast_demand_by_product(spark, rows, days[-1]) == pytest.approx(
        {(1, 0): 0, (1, 1): 90, (2, 2): 0}
    )


def test_forecast_is_robust_to_outlier_dates(spark):
    rows = [make_sale(f"2024-01-{day:02}", 1) for day in range(1, 31)] + [
        make_sale("0001-01-01", 1),
        make_sale("9999-12-31", 1),
    ]
    assert forecast_demand_by_product(spark, rows, date(2024, 1, 30)) == {
        (1, 1): pytest.approx(90, rel=0.02)
    }


def test_backtest_does_not_leak_future_data(spark):
    rows = [
        make_sale(TODAY - timedelta(days_ago), 3 if days_ago < 90 else 1)
        for days_ago in range(-5, 200)
    ]
    rows += [
        make_sale(TODAY, None, vendor=2),
        make_sale("soon", 1, vendor=3),
        make_sale(TODAY + timedelta(1), 1, vendor=4),
    ]
    actual_df = forecast_demand_with_backtest(
        aggregate_daily_product_sales(frame(spark, SALES, rows)), lit(TODAY)
    )
    assert_same_rows(
        actual_df.drop("demand_units"), [(1, 1, 90.0, 270, 90), (2, 1, 0.0, 0, 0)]
    )


def test_forecast_beats_last_quarter_baseline_on_holdout(spark, sample_dir):
    backtest_pdf = product_demand_forecast(spark, sample_dir).toPandas()
    forecast_error, baseline_error = (
        (backtest_pdf[name] - backtest_pdf.actual_units).abs().sum()
        for name in ("backtest_units", "baseline_units")
    )
    assert forecast_error < 0.9 * baseline_error
    assert backtest_pdf.backtest_units.sum() == pytest.approx(
        backtest_pdf.actual_units.sum(), rel=0.1
    )

    daily_sales_df = aggregate_daily_product_sales(
        read_source(spark, sample_dir, SALES)
    )
    active_pdf = (
        forecast_product_demand(daily_sales_df, lit(date(2024, 10, 2)))
        .where("forecast_units > 0")
        .toPandas()
        .merge(backtest_pdf)
    )
    target_stock = (
        active_pdf.forecast_units + 1.645 * active_pdf.forecast_deviation
    ).map(math.ceil)
    assert (active_pdf.actual_units <= target_stock).mean() > 0.9


def test_mistyped_dates_do_not_change_recommendations(spark, tiny_dir, tmp_path):
    for name in set(SCHEMAS) - {SALES}:
        shutil.copy(f"{tiny_dir}/{name}.parquet", tmp_path)
    misdated_sales = [
        make_sale(day, 1, vendor=-1)
        for day in ("2042-03-01", "9999-12-31", "0001-01-01")
    ]
    misdated_sales += [
        make_sale("2025-01-02", 1, vendor=-1) | {"loaded_at": datetime(2024, 1, 3)}
    ] * 50
    misdated_sales = make_arrow_table(SALES, misdated_sales)
    sales = pq.read_table(f"{tiny_dir}/{SALES}.parquet").cast(misdated_sales.schema)
    pq.write_table(
        pa.concat_tables([sales, misdated_sales]), tmp_path / f"{SALES}.parquet"
    )

    plan = purchase_plan(spark, tiny_dir).toArrow()
    assert {"order", "enough_stock"} <= set(plan["advice"].to_pylist())
    assert_same_rows(
        purchase_plan(spark, str(tmp_path)).where("vendor_number <> -1"), plan
    )


def test_as_of_plan_matches_plan_from_date_filtered_tables(spark, tiny_dir):
    as_of = date(2023, 6, 30)
    sources = read_sources(spark, tiny_dir)
    supply = read_supply(spark, tiny_dir)
    filtered_sources = replace(
        sources,
        sales=sources.sales.where(parse_day("sales_date") <= as_of),
        purchases=sources.purchases.where(col("purchase_date") <= as_of),
        invoices=sources.invoices.where(col("invoice_date") <= as_of),
    )
    filtered_supply = replace(
        supply, deliveries=supply.deliveries.where(col("received_date") <= as_of)
    )
    assert_same_rows(
        purchase_plan(spark, tiny_dir, as_of),
        plan_purchases(filtered_sources, supply=filtered_supply),
    )


def test_plan_has_one_row_per_stock_position_and_orders_cover_demand(spark, data_dir):
    plan = purchase_plan(spark, data_dir).collect()
    ((as_of,),) = rows_of(run_sql_definition(data_dir, "closing_day"))
    position = run_sql(
        data_dir,
        statement("stock_position").replace(str(YEAR_END), str(as_of or YEAR_END)),
    )
    expected = [
        (*row[:2], max(row[-2], 0), row[-1], as_of) for row in rows_of(position)
    ]
    assert_same_rows(
        [(*row[:2], row.unsold_units, row.on_order, row.as_of) for row in plan],
        expected,
    )
    for row in plan:
        if row.advice.startswith("order"):
            assert (
                row.order_quantity + row.unsold_units + row.on_order
                >= row.forecast_units + row.safety_stock
            )
            assert row.goods_cost == row.order_quantity * row.unit_price > 0
        else:
            assert row.order_quantity == row.goods_cost == row.freight_cost == 0


@pytest.mark.parametrize(
    "choice", [{"service_level": 1.0}, {"carrying_rate": -0.1}, {"half_life_days": 0}]
)
def test_order_policy_rejects_invalid_settings(choice):
    with pytest.raises(ValueError, match=next(iter(choice))):
        OrderPolicy(**choice)
