"""Recommend purchase orders from demand, stock on hand and on order, available prices and freight."""

from __future__ import annotations

from dataclasses import dataclass
from datetime import date
from statistics import NormalDist

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    ceil,
    coalesce,
    col,
    greatest,
    lit,
    struct,
    try_divide,
    when,
)

from stocktally.functions.arithmetic import MONEY_TOTAL, floor_at_zero, coalesce_zero
from stocktally.ledger.days import closing_day, aggregate_daily_product_sales
from stocktally.ledger.supply import compute_stock_positions
from stocktally.operators.joins import salted_join, adaptive_skew_join, union_all
from stocktally.planning.demand import DemandSettings, forecast_product_demand
from stocktally.sources.scratch import materialize
from stocktally.sources.tables import Sources, Supply
from stocktally.summary.build import PRODUCT_KEY
from stocktally.summary.totals import is_priced

ORDER, ORDER_IN_BULK = "order", "order_in_bulk"
# Demand that rounds to zero units is not worth stocking.
MIN_DEMAND_UNITS = 0.5


@dataclass(frozen=True)
class OrderPolicy(DemandSettings):
    """Demand settings extended with a target service level and an inventory carrying rate.

    ``service_level`` is the target probability of avoiding a stockout. ``carrying_rate`` is the cost
    of holding stock for one horizon, as a fraction of its landed cost.
    """

    service_level: float = 0.95
    carrying_rate: float = 0.06

    def __post_init__(self) -> None:
        super().__post_init__()
        if not 0.5 <= self.service_level < 1:
            raise ValueError("service_level must be at least 0.5 and below 1")
        if self.carrying_rate < 0:
            raise ValueError("carrying_rate must not be negative")


DEFAULT_POLICY = OrderPolicy()


def plan_purchases(
    sources: Sources,
    policy: OrderPolicy = DEFAULT_POLICY,
    as_of: date | None = None,
    supply: Supply | None = None,
) -> DataFrame:
    """Return one recommendation per product stocked, ordered or sold by ``as_of``; see :func:`recommend_orders`.

    The cutoff date is reported in the ``as_of`` column. It defaults to the last day of actual business activity,
    which is robust to mistyped dates. Rows of any table with a later or missing date are ignored.
    """
    supply = supply or Supply.implied_by(sources.purchases)
    daily_sales_df = materialize(aggregate_daily_product_sales(sources.sales))
    cutoff_date = closing_day(daily_sales_df, sources.purchases, as_of)
    prices_paid_df = _get_prices_paid(
        sources.purchases.filter(col("purchase_date") <= cutoff_date)
    )
    positions_df = materialize(
        _build_inventory_positions(
            daily_sales_df, prices_paid_df, sources, supply, cutoff_date, policy
        )
    )
    return recommend_orders(
        positions_df, _combine_offers(supply.price_breaks, prices_paid_df), policy
    ).withColumn("as_of", cutoff_date)


def _build_inventory_positions(
    daily_sales_df: DataFrame,
    prices_paid_df: DataFrame,
    sources: Sources,
    supply: Supply,
    cutoff_date: Column,
    policy: OrderPolicy,
) -> DataFrame:
    """Join each product's stock with its demand forecast, prices and vendor freight per dollar billed.

    ``regular_price`` is the listed cost, falling back to the price paid on the smallest order line.
    """
    list_prices_df = sources.prices.groupBy(*PRODUCT_KEY).agg(
        F.min(when(is_priced(), col("purchase_price"))).alias("listed_cost"),
        F.max("price").alias("list_price"),
    )
    smallest_orders_df = prices_paid_df.groupBy(*PRODUCT_KEY).agg(
        F.min(struct("min_quantity", "unit_cost")).alias("smallest_order")
    )
    products_df = compute_stock_positions(
        daily_sales_df, sources.purchases, supply, cutoff_date
    )
    for lookup_df in (
        forecast_product_demand(daily_sales_df, cutoff_date, policy),
        list_prices_df,
        smallest_orders_df,
    ):
        products_df = products_df.join(lookup_df, list(PRODUCT_KEY), "left")
    freight_rates_df = _compute_freight_rates(
        sources.invoices.filter(col("invoice_date") <= cutoff_date)
    )
    return salted_join(
        products_df, freight_rates_df, ["vendor_number"], "left", ["brand"]
    ).select(
        *PRODUCT_KEY,
        coalesce_zero("forecast_units").alias("forecast_units"),
        coalesce_zero("forecast_deviation").alias("forecast_deviation"),
        floor_at_zero("on_hand").alias("unsold_units"),
        "on_order",
        coalesce("listed_cost", "smallest_order.unit_cost").alias("regular_price"),
        "list_price",
        coalesce_zero("freight_rate").alias("freight_rate"),
    )


def recommend_orders(
    positions_df: DataFrame, offers_df: DataFrame, policy: OrderPolicy = DEFAULT_POLICY
) -> DataFrame:
    """Recommend ordering up to forecast demand plus safety stock, using the best offer in ``offers_df``.

    The ``advice`` column gives the reason for each recommendation:

    - ``no_demand``, ``enough_stock``: no order is needed.
    - ``no_price``: the product has no purchase price history and no listed cost.
    - ``unprofitable``: the unit cost including freight is at least the list price.
    - ``order_in_bulk``: order more than needed, because the bulk discount exceeds the surplus carrying cost.
    - ``order``: order exactly the quantity needed.
    """
    forecast_units = col("forecast_units")
    required_units = col("need")
    safety_stock = NormalDist().inv_cdf(policy.service_level) * col(
        "forecast_deviation"
    )
    shortfall = ceil(
        forecast_units + safety_stock - col("unsold_units") - col("on_order")
    )
    requirements_df = positions_df.withColumns(
        {"safety_stock": safety_stock, "need": shortfall}
    )
    advice = (
        when(forecast_units < MIN_DEMAND_UNITS, "no_demand")
        .when(required_units <= 0, "enough_stock")
        .when(col("unit_price").isNull(), "no_price")
        .when(
            col("unit_price") * (1 + col("freight_rate")) >= col("list_price"),
            "unprofitable",
        )
        .when(col("offer.min_quantity") > required_units, ORDER_IN_BULK)
        .otherwise(ORDER)
    )
    quantity = when(
        col("advice").isin(ORDER, ORDER_IN_BULK),
        greatest(required_units, "offer.min_quantity"),
    )
    return (
        requirements_df.join(
            _select_best_offers(requirements_df, offers_df, policy),
            list(PRODUCT_KEY),
            "left",
        )
        .withColumn("unit_price", coalesce("offer.unit_cost", "regular_price"))
        .withColumn("advice", advice)
        .withColumn("order_quantity", coalesce_zero(quantity))
        .withColumn(
            "goods_cost",
            coalesce_zero(col("order_quantity") * col("unit_price")).cast(MONEY_TOTAL),
        )
        .select(
            *PRODUCT_KEY,
            "forecast_units",
            "safety_stock",
            "unsold_units",
            "on_order",
            "order_quantity",
            "unit_price",
            "goods_cost",
            (col("goods_cost") * col("freight_rate"))
            .cast(MONEY_TOTAL)
            .alias("freight_cost"),
            "advice",
        )
    )


def _select_best_offers(
    requirements_df: DataFrame, offers_df: DataFrame, policy: OrderPolicy
) -> DataFrame:
    """Select each product's ``offer`` with the highest net savings over the regular price, if positive."""
    quantity = greatest("need", "min_quantity")
    unit_cost = col("unit_cost")
    surplus = quantity - col("need")
    # Surplus is held for the current horizon plus, on average, half the time it then takes to sell.
    horizons_held = 1 + try_divide(surplus, 2 * col("forecast_units"))
    net_savings = (
        quantity * (col("regular_price") - unit_cost)
        - surplus * unit_cost * policy.carrying_rate * horizons_held
    )
    candidates_df = adaptive_skew_join(
        offers_df, requirements_df.filter(col("need") > 0), PRODUCT_KEY, "inner"
    )
    # Quoted prices take precedence over historical purchase prices.
    best_offer = F.max(
        struct("is_quoted", net_savings.alias("gain"), "unit_cost", "min_quantity")
    )
    return (
        candidates_df.groupBy(*PRODUCT_KEY)
        .agg(best_offer.alias("offer"))
        .filter(col("offer.gain") > 0)
    )


def _combine_offers(price_breaks_df: DataFrame, prices_paid_df: DataFrame) -> DataFrame:
    quoted_df = price_breaks_df.filter(
        (col("min_quantity") > 0) & (col("unit_cost") > 0)
    )
    return union_all(
        [
            quoted_df.withColumn("is_quoted", lit(True)),
            prices_paid_df.withColumn("is_quoted", lit(False)),
        ]
    )


def _get_prices_paid(purchases_df: DataFrame) -> DataFrame:
    """Return each distinct ``unit_cost`` paid per product, with the minimum quantity ordered at that cost."""
    valid_lines_df = purchases_df.filter(is_priced() & (col("quantity") > 0))
    grouped_by_price = valid_lines_df.groupBy(
        *PRODUCT_KEY, col("purchase_price").alias("unit_cost")
    )
    return grouped_by_price.agg(F.min("quantity").alias("min_quantity"))


def _compute_freight_rates(invoices_df: DataFrame) -> DataFrame:
    valid_invoices_df = invoices_df.filter((col("dollars") > 0) & (col("freight") >= 0))
    freight_rate = F.sum("freight").cast("double") / F.sum("dollars").cast("double")
    return valid_invoices_df.groupBy("vendor_number").agg(
        freight_rate.alias("freight_rate")
    )
