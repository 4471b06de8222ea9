"""End-to-end tests for every CLI command."""

import re
import shutil

import pytest

from stocktally import cli
from stocktally.catalog import discover_queries
from stocktally.profiling.queries import DRILLDOWN_VENDOR
from stocktally.sources.tables import INVOICES, PURCHASES, SALES, SOURCE_SCHEMAS
from stocktally.sources.warehouse import Warehouse
from stocktally.summary.build import SUMMARY_TABLE
from tests.support import (
    assert_same_rows,
    assert_same_table,
    run_sql_definition,
    export_sources,
    rows_of,
)


@pytest.fixture(scope="module", autouse=True)
def shared_session(spark):
    with pytest.MonkeyPatch.context() as patch:
        patch.setattr(cli, "build_session", lambda master: spark)
        yield


def run(*args):
    cli.main([str(arg) for arg in args])


@pytest.fixture(scope="module")
def exports(tiny_dir, tmp_path_factory):
    return export_sources(tiny_dir, tmp_path_factory.mktemp("exports"))


@pytest.fixture(scope="module")
def built(spark, exports, tmp_path_factory):
    """Return a warehouse containing the source tables and the summary."""
    root = tmp_path_factory.mktemp("built")
    run("build", root, "--exports", exports)
    return Warehouse(spark, str(root))


@pytest.fixture(scope="module")
def refreshed(spark, exports, tmp_path_factory):
    """Return a warehouse after a full refresh for three vendors, with the invoice export missing."""
    root = tmp_path_factory.mktemp("refreshed")
    run(
        "refresh",
        root,
        "--exports",
        exports,
        "--vendors",
        3,
        "--export-name",
        INVOICES,
        "absent",
    )
    return Warehouse(spark, str(root))


@pytest.fixture
def landed(tiny_dir, tmp_path):
    """Create and populate a landing directory for each streaming source table."""
    for name in (SALES, PURCHASES, INVOICES):
        (tmp_path / name).mkdir()
        shutil.copy(f"{tiny_dir}/{name}.parquet", tmp_path / name)
    return tmp_path


def test_load_writes_source_tables(exports, warehouse, capsys):
    run("load", warehouse.root, "--exports", exports)
    assert warehouse.names() == sorted(SOURCE_SCHEMAS)
    assert "rejected_count" in capsys.readouterr().out


@pytest.mark.parametrize(
    ("load_options", "summary_options"),
    [
        (["--snake-case-headers", "--export-name", SALES, "sales"], []),
        ([], ["--table-name", SALES, "sales"]),
    ],
)
def test_load_then_summary_supports_custom_headers_and_table_names(
    tiny_dir, tmp_path, warehouse, load_options, summary_options
):
    export_sources(tiny_dir, tmp_path, lambda name: name.title().replace("_", ""))
    (tmp_path / f"{SALES}.csv").rename(tmp_path / "sales.csv")
    run("load", warehouse.root, "--exports", tmp_path, *load_options)
    run("summary", warehouse.root, *summary_options)
    assert_same_table(
        warehouse.read(SUMMARY_TABLE), run_sql_definition(tiny_dir, SUMMARY_TABLE)
    )


def test_query_accepts_as_of_date_only_when_supported(tiny_dir, warehouse):
    run(
        "query",
        tiny_dir,
        "stock_position",
        "--as-of",
        "2021-12-31",
        "--destination",
        warehouse.root,
    )
    assert rows_of(
        warehouse.read("stock_position").select("sold_units", "on_order").distinct()
    ) == [(0, 0)]
    with pytest.raises(SystemExit, match="does not take"):
        run("query", tiny_dir, "freight_summary", "--as-of", "2021-12-31")


def test_refresh_respects_vendor_limit_and_allows_missing_invoices(refreshed):
    assert (
        sum(
            refreshed.read(f"vendor_sales_forecast_{suffix}").count()
            for suffix in ("models", "skipped")
        )
        == 3
    )
    assert refreshed.read(INVOICES).isEmpty()


def test_predict_uses_the_named_model(refreshed, warehouse):
    run(
        "predict",
        refreshed.root,
        "--model",
        "random_forest",
        "--destination",
        warehouse.root,
    )
    for table in ("predicted_product_sales", "predicted_vendor_sales"):
        assert rows_of(warehouse.read(table).select("model_name").distinct()) == [
            ("random_forest",)
        ]


def test_extend_continues_the_stored_forecast(refreshed):
    run("extend", refreshed.root, "--horizon", 120)
    forecasts_df, models_df, extended_df = (
        refreshed.read(f"vendor_sales_forecast{suffix}")
        for suffix in ("", "_models", "_ahead")
    )

    def filter_first_90_days(df):
        joined_df = df.join(models_df.select("vendor_no", "last_ds"), "vendor_no")
        return joined_df.filter("date_diff(ds, last_ds) BETWEEN 1 AND 90")

    assert extended_df.count() == 120 * models_df.count() > 0
    assert_same_rows(
        filter_first_90_days(extended_df), filter_first_90_days(forecasts_df)
    )


def test_tables_prints_row_counts(built, capsys):
    run("tables", built.root)
    assert re.search(
        rf"{SALES}\| *{built.read(SALES).count()}\|", capsys.readouterr().out
    )


def test_vendor_writes_drilldown_and_rollups(tiny_dir, warehouse):
    run("vendor", tiny_dir, DRILLDOWN_VENDOR, "--destination", warehouse.root)
    assert_same_table(
        warehouse.read(f"vendor_{DRILLDOWN_VENDOR}"),
        run_sql_definition(tiny_dir, "vendor_drilldown"),
    )
    assert_same_table(
        warehouse.read(f"vendor_{DRILLDOWN_VENDOR}_rollups"),
        run_sql_definition(tiny_dir, "vendor_rollups"),
    )


@pytest.mark.parametrize(
    ("command", "output"),
    [
        ("summary", "vendor_sales_summary.parquet"),
        ("publish", "typed_vendor_sales_summary.parquet"),
        ("overview", "table_previews.parquet"),
        ("profile", "kernel_density.parquet"),
        ("report", "purchase_pareto.parquet"),
        ("export", "analysis_export"),
        ("train", "models/boosted_trees"),
        ("plan", "purchase_plan.parquet"),
    ],
)
def test_job_writes_to_its_destination(built, tmp_path, command, output):
    run(command, built.root, "--destination", tmp_path)
    assert (tmp_path / output).is_dir()


def test_forecast_applies_cli_options(built, capsys):
    options = "--vendors 2 --horizon 7 --target SalesQuantity --seasonality additive --table f --details"
    run("forecast", built.root, *options.split())
    fitted_count = 2 - built.read("f_skipped").count()
    models_df = built.read("f_models").select("target", "seasonality_mode")
    assert rows_of(models_df) == [("SalesQuantity", "additive")] * fitted_count
    assert (
        built.sql(
            "SELECT * FROM f JOIN f_models USING (vendor_no) WHERE ds > last_ds"
        ).count()
        == 7 * fitted_count
    )
    assert (
        built.read("f_details")
        .filter("days_ahead = 0 AND actual IS NOT NULL AND weekly IS NOT NULL")
        .count()
        >= 14
    )
    assert "forecast_label" in capsys.readouterr().out


def test_help_describes_every_query(capsys):
    with pytest.raises(SystemExit):
        run("query", "--help")
    help_text = capsys.readouterr().out
    assert all(
        name in help_text and query.__doc__ in help_text
        for name, query in discover_queries().items()
    )


def test_merge_is_idempotent_for_same_batch_id(tiny_dir, landed, warehouse):
    for _ in range(2):
        run("merge", warehouse.root, "--sales", landed / SALES, "--batch-id", "monday")
    totals_df = warehouse.read("daily_vendor_sales").drop("merge_action", "batch_id")
    assert_same_table(totals_df, run_sql_definition(tiny_dir, "daily_vendor_sales"))


@pytest.mark.parametrize(
    ("command", "inputs", "definition"),
    [
        ("stream-daily", {"--sales": SALES}, "daily_vendor_sales"),
        ("stream-summary", {"--sales": SALES}, SUMMARY_TABLE),
        (
            "stream-invoices",
            {"--purchases": PURCHASES, "--invoices": INVOICES},
            "invoice_reconciliation",
        ),
    ],
)
def test_streaming_upsert_matches_sql_definition(
    built, tiny_dir, landed, command, inputs, definition
):
    input_args = [
        arg for option, name in inputs.items() for arg in (option, landed / name)
    ]
    run(command, built.root, *input_args, "--table", command, "--state-partitions", 2)
    assert_same_table(built.read(command), run_sql_definition(tiny_dir, definition))


def test_csv_stream_ingests_all_rows(built, exports, tmp_path, warehouse):
    shutil.copy(f"{exports}/{SALES}.csv", tmp_path)
    run("stream-csv", warehouse.root, "--exports", tmp_path)
    assert warehouse.read(SALES).count() == built.read(SALES).count()
