"""Incremental merge of new sales into stored daily totals, for scheduled batch jobs rather than streams."""

from __future__ import annotations

import logging

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    date_from_unix_date,
    lit,
    unix_date,
    when,
)

from stocktally.forecasting.series import DAILY_COLUMNS, aggregate_daily_totals
from stocktally.functions.arithmetic import MONEY_TOTAL
from stocktally.operators.joins import null_safe_join_condition
from stocktally.sources.keyed_table import KeyedTable
from stocktally.sources.scratch import materialize

log = logging.getLogger(__name__)

# The date is the first key column so that data files are sorted by date.
DAILY_SALES_KEY = ("ds", "vendor_no", "vendor_name")
INSERTED = "inserted"
UPDATED = "updated"
KEPT = "kept"


def merge_daily_sales(table: KeyedTable, sales: DataFrame, batch_id: str) -> bool:
    """Merge a batch of sales, including late arrivals, into the totals; return False if it was already merged.

    Historical sales are not rescanned, and stored totals are read only for the batch's date range.
    """
    if table.has_batch(batch_id):
        log.info("batch %s is already in %s", batch_id, table.path)
        return False
    totals = aggregate_daily_totals(sales)
    if table.exists():
        totals = _add_to_stored_totals(table.read(), materialize(totals))
    else:
        totals = totals.withColumn("merge_action", lit(INSERTED))
    table.upsert(
        totals.withColumn("batch_id", lit(batch_id)), DAILY_SALES_KEY, batch_id
    )
    return True


def read_totals_with_merge_action(table: KeyedTable, last_batch_id: str) -> DataFrame:
    """Read the stored totals, with ``merge_action`` showing whether the last batch inserted, updated or kept each row."""
    action = when(col("batch_id") == last_batch_id, col("merge_action")).otherwise(KEPT)
    return table.read().select(*DAILY_COLUMNS, action.alias("merge_action"))


def _add_to_stored_totals(stored: DataFrame, incoming: DataFrame) -> DataFrame:
    # Collect dates as epoch days, because a UTC offset can push a date outside Python's supported year range.
    date_range = incoming.agg(unix_date(F.min("ds")), unix_date(F.max("ds"))).first()
    min_date, max_date = (
        date_from_unix_date(lit(epoch_day)) for epoch_day in date_range
    )
    existing = stored.filter(col("ds").between(min_date, max_date) | col("ds").isNull())

    def null_safe_sum(name: str) -> Column:
        return coalesce(existing[name] + incoming[name], existing[name], incoming[name])

    return incoming.join(
        existing, null_safe_join_condition(incoming, existing, DAILY_SALES_KEY), "left"
    ).select(
        *(incoming[key] for key in DAILY_SALES_KEY),
        null_safe_sum("sales_dollars").cast(MONEY_TOTAL).alias("sales_dollars"),
        null_safe_sum("sales_quantity").alias("sales_quantity"),
        when(existing["batch_id"].isNull(), INSERTED)
        .otherwise(UPDATED)
        .alias("merge_action"),
    )
