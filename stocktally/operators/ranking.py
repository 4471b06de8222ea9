"""Top-N selection and global ranking with running totals."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, col, count, row_number, spark_partition_id

from stocktally.functions.arithmetic import coalesce_zero
from stocktally.sources.scratch import materialize

DEFAULT_TOP_N = 10


def get_top_n(
    df: DataFrame, order_by: Sequence[Column | str], n: int = DEFAULT_TOP_N
) -> DataFrame:
    """Return the first ``n`` rows by ``order_by``, with a 1-based ``rank_no`` as the first column.

    The ordering must have no ties. Each task keeps only its local top rows, so at most ``n`` rows
    reach the unpartitioned window.
    """
    return (
        df.orderBy(*order_by)
        .limit(n)
        .select(row_number().over(Window.orderBy(*order_by)).alias("rank_no"), "*")
    )


def with_running_totals(
    df: DataFrame, order_by: Sequence[Column | str], amount_col: str
) -> DataFrame:
    """Add ``rank_no`` and the ``running_total`` and ``grand_total`` of ``amount_col``.

    The ordering must have no ties. An unpartitioned window would sort the whole table in one task, so
    the data is range partitioned and summed in parallel, with each partition offset by the totals of
    the preceding ones. The partitioned data is materialized first because range boundaries are sampled
    and must be identical in both passes.
    """
    partitioned_df = materialize(
        df.repartitionByRange(*order_by).withColumn("_block", spark_partition_id())
    )

    # One row per shuffle partition, regardless of table size.
    partition_totals_df = partitioned_df.groupBy("_block").agg(
        count("*").alias("rows"), F.sum(amount_col).alias("amount")
    )
    preceding_window = Window.orderBy("_block").rowsBetween(
        Window.unboundedPreceding, -1
    )
    full_window = Window.orderBy("_block").rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    offsets_df = partition_totals_df.select(
        "_block",
        coalesce_zero(F.sum("rows").over(preceding_window)).alias("_rows_before"),
        coalesce_zero(F.sum("amount").over(preceding_window)).alias("_amount_before"),
        F.sum("amount").over(full_window).alias("grand_total"),
    )

    running_window = (
        Window.partitionBy("_block")
        .orderBy(*order_by)
        .rowsBetween(Window.unboundedPreceding, Window.currentRow)
    )
    return partitioned_df.join(broadcast(offsets_df), "_block").select(
        *df.columns,
        (col("_rows_before") + row_number().over(running_window)).alias("rank_no"),
        (
            col("_amount_before")
            + coalesce_zero(F.sum(amount_col).over(running_window))
        ).alias("running_total"),
        "grand_total",
    )
