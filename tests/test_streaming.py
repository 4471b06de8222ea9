"""Tests that incremental jobs match their batch equivalents regardless of batch boundaries and restarts."""

import shutil
from dataclasses import replace
from datetime import date
from pathlib import Path

import pyarrow.parquet as pq
import pytest
from pyspark.errors import StreamingQueryException
from pyspark.sql.functions import unix_date

from stocktally.forecasting.series import aggregate_daily_totals
from stocktally.session import session_settings
from stocktally.sources.keyed_table import KeyedTable
from stocktally.sources.tables import (
    INVOICES,
    PURCHASES,
    SALES,
    read_source,
    read_sources,
)
from stocktally.sources.warehouse import Warehouse
from stocktally.streaming.csv_files import start_sales_ingestion
from stocktally.streaming.merge import merge_daily_sales, read_totals_with_merge_action
from stocktally.streaming.runtime import StreamOptions, read_source_stream
from stocktally.streaming.upserts import (
    start_billing_states_stream,
    start_daily_totals_stream,
    start_summary_stream,
    filter_to_product_buckets,
)
from stocktally.summary.build import SUMMARY_TABLE
from tests.support import assert_same_rows, assert_same_table, run_sql_definition, frame

NUM_CHUNKS = 3


@pytest.fixture
def options():
    return StreamOptions(state_partitions=2)


@pytest.fixture
def deliver(spark, awkward_dir, tmp_path):
    """Write selected chunks of an edge-case table to its landing directory and return a stream that reads it."""

    def write_chunks(name, *chunk_ids):
        table = pq.read_table(f"{awkward_dir}/{name}.parquet")
        landing_dir = tmp_path / name
        landing_dir.mkdir(exist_ok=True)
        for chunk_id in chunk_ids:
            pq.write_table(
                table[chunk_id::NUM_CHUNKS], landing_dir / f"{chunk_id}.parquet"
            )
        return read_source_stream(spark, str(landing_dir), name, files_per_batch=1)

    return write_chunks


@pytest.fixture
def crash_after(monkeypatch):
    """Run a stream and inject a failure right after its first call to a method, before the batch is committed."""

    def run_with_failure(target_class, method_name, start_query):
        original_method = getattr(target_class, method_name)

        def call_then_raise(*args):
            original_method(*args)
            raise RuntimeError("made-up crash")

        with monkeypatch.context() as patch, pytest.raises(
            StreamingQueryException, match="made-up crash"
        ):
            patch.setattr(target_class, method_name, call_then_raise)
            start_query().awaitTermination()

    return run_with_failure


def test_daily_totals_are_idempotent_on_batch_replay(
    awkward_dir, warehouse, deliver, options, crash_after
):
    table = warehouse.keyed("daily")
    start_daily_totals_stream(deliver(SALES, 2), table, options).awaitTermination()
    crash_after(
        KeyedTable,
        "upsert",
        lambda: start_daily_totals_stream(deliver(SALES, 0, 1), table, options),
    )
    start_daily_totals_stream(deliver(SALES), table, options).awaitTermination()
    assert_same_table(
        warehouse.read("daily"), run_sql_definition(awkward_dir, "daily_vendor_sales")
    )


def test_reconciles_invoices_arriving_before_or_after_purchase_lines(
    awkward_dir, warehouse, deliver, options, crash_after
):
    def start_query(purchase_chunk_ids, invoice_chunk_ids):
        streams = deliver(PURCHASES, *purchase_chunk_ids), deliver(
            INVOICES, *invoice_chunk_ids
        )
        return start_billing_states_stream(*streams, warehouse.keyed("orders"), options)

    start_query([], [0, 1]).awaitTermination()
    assert {row.outcome for row in warehouse.read("orders").collect()} == {"no_lines"}
    crash_after(KeyedTable, "upsert", lambda: start_query([0, 1, 2], []))
    start_query([], [2]).awaitTermination()
    assert_same_table(
        warehouse.read("orders"),
        run_sql_definition(awkward_dir, "invoice_reconciliation"),
    )


def test_streaming_summary_matches_batch_summary_of_ingested_sales(
    spark, awkward_dir, tmp_path, deliver, options, crash_after
):
    table = KeyedTable(spark, str(tmp_path / "summary"), max_change_sets=1)
    snapshot_dir = shutil.copytree(awkward_dir, tmp_path / "so_far")
    sales = pq.read_table(snapshot_dir / f"{SALES}.parquet")

    def start_query(*chunk_ids):
        return start_summary_stream(
            replace(read_sources(spark, awkward_dir), sales=deliver(SALES, *chunk_ids)),
            table,
            options,
        )

    for chunk_ids, ingested_sales in [((), sales[:0]), ((1,), sales[1::NUM_CHUNKS])]:
        start_query(*chunk_ids).awaitTermination()
        pq.write_table(ingested_sales, snapshot_dir / f"{SALES}.parquet")
        assert_same_table(
            table.read(), run_sql_definition(str(snapshot_dir), SUMMARY_TABLE)
        )
    crash_after(KeyedTable, "upsert", lambda: start_query(0, 2))
    start_query().awaitTermination()
    assert_same_table(table.read(), run_sql_definition(awkward_dir, SUMMARY_TABLE))


def test_single_product_batch_prunes_summary_scan(
    spark, sample_dir, warehouse, deliver, options
):
    table = warehouse.keyed("summary")
    with session_settings(
        spark, {"spark.sql.adaptive.coalescePartitions.enabled": "false"}
    ):
        start_summary_stream(
            replace(read_sources(spark, sample_dir), sales=deliver(SALES)),
            table,
            options,
        ).awaitTermination()
    product_df = (
        table.read_snapshot()
        .select("_sold_as", "brand")
        .dropna()
        .orderBy("brand", "_sold_as")
        .limit(1)
    )
    pruned_df = filter_to_product_buckets(table, product_df)

    assert product_df.first().brand in {row.brand for row in pruned_df.collect()}
    scan = pruned_df._jdf.queryExecution().executedPlan().collectLeaves().head()
    assert 0 < scan.metrics().apply("numOutputRows").value() < table.read().count() / 4


def test_stream_with_trigger_interval_stays_active_and_preserves_session_config(
    spark, warehouse, deliver, options
):
    original_conf = spark.conf.getAll
    query = start_daily_totals_stream(
        deliver(SALES), warehouse.keyed("daily"), replace(options, interval="1 second")
    )
    try:
        assert spark.conf.getAll == original_conf
        deliver(SALES, 0)
        query.processAllAvailable()
        assert query.isActive
        assert not warehouse.read("daily").isEmpty()
    finally:
        query.stop()


def test_csv_files_are_ingested_exactly_once_using_per_file_headers(
    tmp_path, warehouse, options, crash_after
):
    landing_dir = Path(tmp_path / "landing")
    landing_dir.mkdir()

    def start_query(**files):
        for name, text in files.items():
            (landing_dir / name.replace("_", ".")).write_text(text)
        return start_sales_ingestion(str(landing_dir), warehouse, options)

    start_query().awaitTermination()
    assert warehouse.read(SALES).isEmpty()
    # The malformed lines are synthetic test data.
    start_query(
        a_csv="store,sales_quantity\n1,5\n1,5\n\n2,many\n", notes_txt="store\n9\n"
    ).awaitTermination()
    new_files = {
        "b_csv": 'sales_quantity,till,store\n7,x,3\n"8\n',
        "c_csv": "store,sales_quantity\nstore,sales_quantity\n4\n",
    }
    crash_after(Warehouse, "append_batch", lambda: start_query(**new_files))
    start_query(d_csv="").awaitTermination()

    assert_same_rows(
        warehouse.read(SALES).select("store", "sales_quantity"),
        [(1, 5), (1, 5), (3, 7), (4, None)],
    )
    quarantined_df = warehouse.quarantine.read(SALES).select("line_text", "reason")
    assert_same_rows(
        quarantined_df,
        [
            ("2,many", "bad_value"),
            ('"8', "bad_quoting"),
            ("store,sales_quantity", "bad_value"),
        ],
    )


def test_ingestion_preserves_all_rows_when_files_are_split_across_tasks(
    spark, tmp_path_factory, warehouse, options
):
    landing_dir = tmp_path_factory.mktemp("landing")
    stores = range(1000)
    (landing_dir / "a.csv").write_text(
        "store,sales_quantity\n" + "".join(f"{store},1\n" for store in stores)
    )
    (landing_dir / "b.csv").write_text(
        "sales_quantity,store\n" + "".join(f"2,{store}\n" for store in stores)
    )
    with session_settings(
        spark,
        {
            "spark.sql.files.maxPartitionBytes": "2k",
            "spark.sql.files.openCostInBytes": "1",
        },
    ):
        start_sales_ingestion(str(landing_dir), warehouse, options).awaitTermination()
    expected = [(store, quantity) for store in stores for quantity in (1, 2)]
    assert_same_rows(warehouse.read(SALES).select("store", "sales_quantity"), expected)


def test_streams_reject_table_written_by_full_load(spark, tmp_path, warehouse, options):
    warehouse.replace(SALES, frame(spark, SALES, []))
    with pytest.raises(ValueError, match="not made for"):
        start_sales_ingestion(str(tmp_path), warehouse, options)
    with pytest.raises(ValueError, match="not made for"):
        warehouse.keyed(SALES)


def test_merge_skips_replayed_batches_and_matches_daily_totals(
    spark, awkward_dir, warehouse
):
    sales_df = read_source(spark, awkward_dir, SALES)
    table = warehouse.keyed("daily")
    merge_results = [
        merge_daily_sales(
            table, sales_df.filter(f"pmod(hash(*), 3) = {batch_id}"), batch_id
        )
        for batch_id in "01021"
    ]
    assert merge_results == [True, True, False, True, False]
    assert_same_table(
        read_totals_with_merge_action(table, "2").drop("merge_action"),
        run_sql_definition(awkward_dir, "daily_vendor_sales"),
    )


def test_merge_handles_dates_shifted_out_of_range_by_utc_offset(spark, warehouse):
    sales_dates = ["0001-01-01T00:00:00+01:00", "2024-01-01", "9999-12-31T23:30-01:00"]
    sales_df = frame(
        spark,
        SALES,
        [
            {"vendor_no": 1, "sales_date": sales_date, "sales_quantity": 1}
            for sales_date in sales_dates
        ],
    )
    table = warehouse.keyed("daily")
    epoch_day_columns = {"ds": unix_date("ds")}
    for batch_id in ("first", "second"):
        merge_daily_sales(table, sales_df, batch_id)
    merged_df = read_totals_with_merge_action(table, "second").drop("merge_action")
    assert_same_rows(
        merged_df.withColumns(epoch_day_columns),
        aggregate_daily_totals(sales_df.union(sales_df)).withColumns(epoch_day_columns),
    )


def test_merge_action_reflects_latest_batch(spark, warehouse):
    def make_batch(*rows):
        sales = [
            {
                "vendor_no": vendor_no,
                "sales_date": sales_date,
                "sales_quantity": quantity,
            }
            for vendor_no, sales_date, quantity in rows
        ]
        return frame(spark, SALES, sales)

    def read_merge_result(batch_id):
        return read_totals_with_merge_action(table, batch_id).select(
            "vendor_no", "ds", "sales_quantity", "merge_action"
        )

    table = warehouse.keyed("daily")
    sales_date = date(2024, 1, 1)
    merge_daily_sales(
        table, make_batch((1, "2024-01-01", 2), (None, "?", 1), (2, None, None)), "old"
    )
    merge_daily_sales(
        table, make_batch((None, None, 4), (2, "", None), (3, None, 6)), "undated"
    )
    expected = [
        (1, sales_date, 2, "kept"),
        (None, None, 5, "updated"),
        (2, None, None, "updated"),
        (3, None, 6, "inserted"),
    ]
    assert_same_rows(read_merge_result("undated"), expected)
    merge_daily_sales(table, make_batch(), "empty")
    assert_same_rows(
        read_merge_result("empty"), [(*row[:3], "kept") for row in expected]
    )
