"""Shared streaming utilities: file sources with explicit schemas, and query startup."""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass
from threading import Lock

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from stocktally.session import session_settings, get_shuffle_partitions
from stocktally.sources.files import escape_glob_path
from stocktally.sources.tables import SOURCE_SCHEMAS

FILES_PER_BATCH = 1000

# Late data is always accepted, so there is no watermark to evict state. Use RocksDB to keep state on disk
# rather than on the heap, and changelog checkpointing so that each micro-batch uploads only its changes.
_STATE_STORE_SETTINGS = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
    "spark.sql.streaming.stateStore.rocksdb.trackTotalNumberOfRows": "false",
}
# A query reads these settings from the shared session at startup, so queries must not start concurrently.
_STREAM_START_LOCK = Lock()


@dataclass(frozen=True)
class StreamOptions:
    """Trigger and state partitioning options for a streaming query.

    With an ``interval`` such as ``"5 minutes"``, the query runs until stopped; without one, it processes
    the available data and terminates. ``state_partitions`` cannot change after the first run and defaults
    to the session's shuffle partitions.
    """

    interval: str | None = None
    state_partitions: int | None = None


AVAILABLE_NOW_OPTIONS = StreamOptions()


def read_source_stream(
    spark: SparkSession,
    input_dir: str,
    table: str,
    files_per_batch: int = FILES_PER_BATCH,
) -> DataFrame:
    """Read a directory of Parquet files as a stream, using the source table's declared schema."""
    reader = spark.readStream.schema(SOURCE_SCHEMAS[table]).option(
        "maxFilesPerTrigger", files_per_batch
    )
    return reader.parquet(escape_glob_path(input_dir))


def start(
    stream: DataFrame,
    write_batch: Callable[[DataFrame, int], None],
    table_path: str,
    options: StreamOptions,
) -> StreamingQuery:
    """Start or resume a table's streaming query, passing each micro-batch's new or updated rows to ``write_batch``.

    The last batch may be replayed after a restart, so ``write_batch`` must be idempotent. The checkpoint is stored
    in the table directory so that both are deleted together; keeping only one would skip or reprocess input.
    """
    spark = stream.sparkSession
    trigger = (
        {"processingTime": options.interval}
        if options.interval
        else {"availableNow": True}
    )
    writer = (
        stream.writeStream.outputMode("update")
        .foreachBatch(write_batch)
        .trigger(**trigger)
    )
    num_partitions = options.state_partitions or get_shuffle_partitions(spark)
    with _STREAM_START_LOCK, session_settings(
        spark,
        {**_STATE_STORE_SETTINGS, "spark.sql.shuffle.partitions": str(num_partitions)},
    ):
        return writer.option("checkpointLocation", f"{table_path}/_checkpoint").start()
