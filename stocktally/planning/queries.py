"""Product demand and order recommendation queries over a directory of source tables."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from stocktally.ledger.days import aggregate_daily_product_sales
from stocktally.ledger.queries import YEAR_END
from stocktally.planning.demand import forecast_demand_with_backtest
from stocktally.planning.orders import plan_purchases
from stocktally.sources.scratch import materialize
from stocktally.sources.tables import SALES, read_source, read_sources, read_supply


def product_demand_forecast(
    spark: SparkSession, data_dir: str, as_of: date = YEAR_END
) -> DataFrame:
    """Forecast each product's unit demand for the next 90 days, with a backtest on the previous 90."""
    return forecast_demand_with_backtest(
        materialize(aggregate_daily_product_sales(read_source(spark, data_dir, SALES))),
        lit(as_of),
    )


def purchase_plan(
    spark: SparkSession, data_dir: str, as_of: date | None = None
) -> DataFrame:
    """Recommend each product's order quantity for the next 90 days, with its price, freight cost and reason."""
    return plan_purchases(
        read_sources(spark, data_dir), as_of=as_of, supply=read_supply(spark, data_dir)
    )
