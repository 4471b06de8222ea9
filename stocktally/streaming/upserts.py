"""Streaming upserts into aggregate tables.

Each stream runs the same aggregation as its batch counterpart, with running totals in Spark's state
store. A micro-batch emits totals only for the keys it changed, and these replace the stored rows.
Writing totals rather than increments makes batch replays idempotent.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, monotonically_increasing_id, pmod, xxhash64
from pyspark.sql.streaming import StreamingQuery

from stocktally.forecasting.series import aggregate_daily_totals
from stocktally.functions.arithmetic import coalesce_zero
from stocktally.ledger.orders import ORDER_KEY, reconcile_invoices
from stocktally.operators.joins import adaptive_skew_join
from stocktally.sources.keyed_table import KeyedTable
from stocktally.sources.tables import Sources
from stocktally.sources.warehouse import create_empty_df
from stocktally.streaming.merge import DAILY_SALES_KEY
from stocktally.streaming.runtime import AVAILABLE_NOW_OPTIONS, StreamOptions, start
from stocktally.summary.build import (
    SALES_TOTALS,
    SUMMARY_COLUMNS,
    clean_summary,
    build_raw_summary,
    with_derived_metrics,
)
from stocktally.summary.totals import aggregate_sales_by_product

PRODUCT_BUCKETS = 4096
_SUMMARY_KEY = ("_bucket", "_row_id")


def start_daily_totals_stream(
    sales: DataFrame, table: KeyedTable, options: StreamOptions = AVAILABLE_NOW_OPTIONS
) -> StreamingQuery:
    """Start a stream that upserts sales totals per vendor, name and day, with no cutoff for late data."""
    return start(
        aggregate_daily_totals(sales),
        lambda batch_df, _: table.upsert(batch_df, DAILY_SALES_KEY),
        table.path,
        options,
    )


def start_billing_states_stream(
    purchases: DataFrame,
    invoices: DataFrame,
    table: KeyedTable,
    options: StreamOptions = AVAILABLE_NOW_OPTIONS,
) -> StreamingQuery:
    """Start a stream that upserts each order's billing state from streaming purchase lines and invoices."""
    billing_states = reconcile_invoices(purchases, invoices)
    return start(
        billing_states,
        lambda batch_df, _: table.upsert(batch_df, ORDER_KEY),
        table.path,
        options,
    )


def start_summary_stream(
    sources: Sources, table: KeyedTable, options: StreamOptions = AVAILABLE_NOW_OPTIONS
) -> StreamingQuery:
    """Start a stream that updates the summary from streaming ``sources.sales``; the other sources are static.

    A new table is initialized with the summary without sales. Summary rows have no natural key, so each gets a
    surrogate ``_row_id``. ``_sold_as`` preserves the vendor ID before nulls are filled with 0, so that rows with a
    null vendor do not join to the sales of a real vendor 0. Files are clustered by ``_bucket``, a hash of the product key.
    """
    if not table.exists():
        empty_sales = create_empty_df(table.spark, sources.sales.schema)
        raw_summary = build_raw_summary(
            Sources(empty_sales, sources.purchases, sources.prices, sources.invoices)
        )
        bucketed = raw_summary.withColumn("_sold_as", col("vendor_number")).withColumn(
            "_bucket", _bucket()
        )
        partitioned = bucketed.repartitionByRange(
            "_bucket", xxhash64(*raw_summary.columns)
        )
        with_row_ids = partitioned.withColumn("_row_id", monotonically_increasing_id())
        table.upsert(
            clean_summary(with_row_ids).select(
                *SUMMARY_COLUMNS, *_SUMMARY_KEY, "_sold_as"
            ),
            _SUMMARY_KEY,
        )

    def upsert_batch(batch_df: DataFrame, _: int) -> None:
        totals = batch_df.select(
            col("vendor_no").alias("_sold_as"),
            "brand",
            *(coalesce_zero(name).alias(name) for name in SALES_TOTALS),
        ).persist()
        try:
            # State is committed only if the batch is fully consumed. count() forces this, whereas a join to an empty summary would not.
            if totals.count():
                candidate_rows = filter_to_product_buckets(table, totals).drop(
                    *SALES_TOTALS
                )
                updated_rows = adaptive_skew_join(
                    candidate_rows, totals, ["_sold_as", "brand"], "inner"
                )
                table.upsert(with_derived_metrics(updated_rows), _SUMMARY_KEY)
        finally:
            totals.unpersist()

    keyed_sales = sources.sales.filter(
        col("vendor_no").isNotNull() & col("brand").isNotNull()
    )
    return start(
        aggregate_sales_by_product(keyed_sales), upsert_batch, table.path, options
    )


def filter_to_product_buckets(summary: KeyedTable, products: DataFrame) -> DataFrame:
    """Read the summary rows in the given products' buckets. Predicate pushdown skips unrelated files and pages."""
    buckets = [bucket for (bucket,) in products.select(_bucket()).distinct().collect()]
    return summary.read_snapshot().filter(
        f"_bucket IN ({', '.join(map(str, buckets)) or 'NULL'})"
    )


def _bucket() -> Column:
    return pmod(F.hash("_sold_as", "brand"), lit(PRODUCT_BUCKETS))
