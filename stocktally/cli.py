"""Purchasing, sales and supplier analytics as Spark jobs. Every path may be on any Hadoop file system."""

from __future__ import annotations

import argparse
import inspect
import logging
from argparse import ArgumentParser, Namespace
from collections.abc import Callable, Sequence
from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql.functions import desc

from stocktally.catalog import discover_queries
from stocktally.forecasting.settings import (
    DEFAULT_FORECAST_SETTINGS,
    SEASONALITY_MODES,
    TARGET_COLUMNS,
    ForecastSettings,
)
from stocktally.ingest.declared import NamingConfig
from stocktally.operators.ranking import DEFAULT_TOP_N
from stocktally.planning.orders import DEFAULT_POLICY, OrderPolicy, plan_purchases
from stocktally.plans import forecast, load, profile, refresh, report, summary, training
from stocktally.prediction.expectations import aggregate_product_totals
from stocktally.prediction.regression import ESTIMATORS
from stocktally.profiling.tables import count_table_rows
from stocktally.session import build_session
from stocktally.sources.files import escape_glob_path
from stocktally.sources.tables import (
    INVOICES,
    PRICES,
    PURCHASES,
    SALES,
    SOURCE_SCHEMAS,
    Sources,
    read_source,
    read_sources,
    read_supply,
)
from stocktally.sources.warehouse import Warehouse
from stocktally.streaming import csv_files, merge, upserts
from stocktally.streaming.runtime import (
    FILES_PER_BATCH,
    StreamOptions,
    read_source_stream,
)
from stocktally.summary.build import SUMMARY_TABLE

Command = Callable[[Namespace, Warehouse], DataFrame | None]


def main(argv: Sequence[str] | None = None) -> None:
    """Run one command and show the first rows of its result."""
    args = build_parser().parse_args(argv)
    logging.basicConfig(format="%(asctime)s %(levelname)s %(name)s: %(message)s")
    logging.getLogger("stocktally").setLevel(logging.INFO)
    result_df = args.run(args, Warehouse(build_session(args.master), args.warehouse))
    if result_df is not None:
        result_df.show(args.show, truncate=60)


def _load(args: Namespace, warehouse: Warehouse) -> DataFrame:
    """Load each CSV file in a directory into a table named after the file, inferring the schema."""
    return load.load_folder(args.exports, warehouse, _build_naming_config(args))


def _build(args: Namespace, warehouse: Warehouse) -> DataFrame:
    """Load the four source exports with their declared schemas, then build the summary."""
    return load.load_and_summarise(
        args.exports, warehouse, _build_naming_config(args)
    ).rows


def _refresh(args: Namespace, warehouse: Warehouse) -> DataFrame:
    """Run load, summary, training and forecast in order, resuming an interrupted run."""
    return refresh.refresh(
        args.exports,
        warehouse,
        _build_forecast_settings(args),
        args.vendors,
        _build_naming_config(args),
    )


def _summary(args: Namespace, warehouse: Warehouse) -> DataFrame:
    """Build the vendor and product summary from the four source tables, regardless of how they were loaded."""
    table_names = NamingConfig(dict(args.table_name)).export_names
    return summary.summarise_tables(
        warehouse, _get_destination_warehouse(args, warehouse), table_names
    ).rows


def _publish(args: Namespace, warehouse: Warehouse) -> DataFrame:
    """Copy the summary into a table with a declared schema, quarantining rows that do not conform."""
    outcomes_df = summary.publish_typed_summary(
        warehouse.read(args.summary_table), _get_destination_warehouse(args, warehouse)
    )
    return outcomes_df.groupBy("outcome", "key_repeats").count()


def _tables(_: Namespace, warehouse: Warehouse) -> DataFrame:
    """List the tables with their row and column counts."""
    return count_table_rows(profile.discover_tables(warehouse))


def _vendor(args: Namespace, warehouse: Warehouse) -> DataFrame:
    """Write one vendor's rows from all four source tables, and their roll-ups."""
    sources = read_sources(warehouse.spark, warehouse.root)
    return profile.store_vendor_drilldown(
        sources, args.number, _get_destination_warehouse(args, warehouse)
    )


def _overview(args: Namespace, warehouse: Warehouse) -> DataFrame:
    """Write the size and a preview of every table."""
    return profile.store_overview(
        profile.discover_tables(warehouse), _get_destination_warehouse(args, warehouse)
    )[profile.SIZES_TABLE]


def _profile(args: Namespace, warehouse: Warehouse) -> DataFrame:
    """Write the summary's statistics, histograms, densities, box plots and correlations."""
    tables = profile.store_summary_profile(
        warehouse.read(args.summary_table), _get_destination_warehouse(args, warehouse)
    )
    return tables["describe_numeric"]


def _report(args: Namespace, warehouse: Warehouse) -> DataFrame:
    """Run all business analyses on the summary and write the results."""
    return report.store_report(
        warehouse.read(args.summary_table), _get_destination_warehouse(args, warehouse)
    )


def _export(args: Namespace, warehouse: Warehouse) -> DataFrame:
    """Write the profitable summary rows as CSV for reporting tools."""
    return report.export_analysis(
        warehouse.read(args.summary_table), _get_destination_warehouse(args, warehouse)
    )


def _train(args: Namespace, warehouse: Warehouse) -> DataFrame:
    """Train, save and compare the product sales models."""
    summary_df = warehouse.read(args.summary_table)
    return training.train_and_compare(
        aggregate_product_totals(summary_df) if args.per_product else summary_df,
        _get_destination_warehouse(args, warehouse),
    )


def _predict(args: Namespace, warehouse: Warehouse) -> DataFrame:
    """Predict sales per product and vendor with a saved model, and show the largest shortfalls."""
    summary_df = warehouse.read(args.summary_table)
    return training.store_predictions(
        summary_df, warehouse, _get_destination_warehouse(args, warehouse), args.model
    ).orderBy("gap_dollars")


def _forecast(args: Namespace, warehouse: Warehouse) -> DataFrame:
    """Forecast daily sales per vendor, list vendors that were skipped or did not converge, and rank the forecasts."""
    forecast_run = forecast.run_forecast(
        read_source(warehouse.spark, warehouse.root, SALES),
        _get_destination_warehouse(args, warehouse),
        _build_forecast_settings(args),
        args.vendors,
        args.table,
        write_csv=args.csv,
        write_details=args.details,
    )
    for issues_df in (forecast_run.skipped, forecast_run.unconverged):
        if not issues_df.isEmpty():
            issues_df.show(args.show)
    return forecast_run.ranking.orderBy("rank_no")


def _extend(args: Namespace, warehouse: Warehouse) -> DataFrame:
    """Forecast over any horizon using the saved models, without refitting."""
    settings = ForecastSettings(horizon_days=args.horizon)
    return forecast.extend_forecast(
        warehouse, _get_destination_warehouse(args, warehouse), settings, args.table
    )


def _plan(args: Namespace, warehouse: Warehouse) -> DataFrame:
    """Recommend an order quantity for each product."""
    policy = OrderPolicy(
        args.horizon, args.half_life, args.service_level, args.carrying_rate
    )
    sources = read_sources(warehouse.spark, warehouse.root)
    supply = read_supply(warehouse.spark, warehouse.root)
    plan_df = plan_purchases(sources, policy, args.as_of, supply)
    return (
        _get_destination_warehouse(args, warehouse)
        .replace("purchase_plan", plan_df)
        .orderBy(desc("goods_cost"))
    )


def _merge(args: Namespace, warehouse: Warehouse) -> None:
    """Merge one batch of sales into the daily totals table."""
    sales_df = warehouse.spark.read.schema(SOURCE_SCHEMAS[SALES]).parquet(
        escape_glob_path(args.sales)
    )
    merge.merge_daily_sales(warehouse.keyed(args.table), sales_df, args.batch_id)


def _stream_csv(args: Namespace, warehouse: Warehouse) -> None:
    """Append sales CSV files to the sales table as they arrive."""
    naming = NamingConfig(snake_case_headers=args.snake_case_headers)
    query = csv_files.start_sales_ingestion(
        args.exports,
        warehouse,
        _build_stream_options(args),
        args.files_per_batch,
        naming,
    )
    query.awaitTermination()


def _stream_daily(args: Namespace, warehouse: Warehouse) -> None:
    """Upsert daily vendor totals as sales arrive."""
    sales_df = read_source_stream(
        warehouse.spark, args.sales, SALES, args.files_per_batch
    )
    upserts.start_daily_totals_stream(
        sales_df, warehouse.keyed(args.table), _build_stream_options(args)
    ).awaitTermination()


def _stream_summary(args: Namespace, warehouse: Warehouse) -> None:
    """Upsert summary rows as sales arrive."""
    sales_df = read_source_stream(
        warehouse.spark, args.sales, SALES, args.files_per_batch
    )
    static_dfs = (
        read_source(warehouse.spark, warehouse.root, name)
        for name in (PURCHASES, PRICES, INVOICES)
    )
    upserts.start_summary_stream(
        Sources(sales_df, *static_dfs),
        warehouse.keyed(args.table),
        _build_stream_options(args),
    ).awaitTermination()


def _stream_invoices(args: Namespace, warehouse: Warehouse) -> None:
    """Upsert each order's billing state as purchase lines and invoices arrive."""
    purchases_df = read_source_stream(
        warehouse.spark, args.purchases, PURCHASES, args.files_per_batch
    )
    invoices_df = read_source_stream(
        warehouse.spark, args.invoices, INVOICES, args.files_per_batch
    )
    upserts.start_billing_states_stream(
        purchases_df,
        invoices_df,
        warehouse.keyed(args.table),
        _build_stream_options(args),
    ).awaitTermination()


def _query(args: Namespace, warehouse: Warehouse) -> DataFrame:
    """Run a built-in query on the source tables. If a destination is given, write the result under the query name."""
    query = discover_queries()[args.name]
    query_kwargs = {"as_of": args.as_of} if args.as_of else {}
    if not set(query_kwargs) <= set(inspect.signature(query).parameters):
        raise SystemExit(f"{args.name} does not take --as-of")
    result_df = query(warehouse.spark, warehouse.root, **query_kwargs)
    return (
        _get_destination_warehouse(args, warehouse).replace(args.name, result_df)
        if args.destination
        else result_df
    )


def _sql(args: Namespace, warehouse: Warehouse) -> DataFrame:
    """Run Spark SQL on the warehouse's tables."""
    return warehouse.sql(args.statement)


def _get_destination_warehouse(args: Namespace, warehouse: Warehouse) -> Warehouse:
    return Warehouse(warehouse.spark, args.destination or warehouse.root)


def _build_naming_config(args: Namespace) -> NamingConfig:
    return NamingConfig(dict(args.export_name), args.snake_case_headers)


def _build_forecast_settings(args: Namespace) -> ForecastSettings:
    return ForecastSettings(
        args.target,
        args.seasonality,
        args.horizon,
        seasonality_prior_scale=args.seasonal_prior,
    )


def _build_stream_options(args: Namespace) -> StreamOptions:
    return StreamOptions(args.interval, args.state_partitions)


def _parse_vendor_count(text: str) -> int | None:
    return None if text == "all" else int(text)


# Shared option definitions; each subcommand registers the ones it needs.
_OPTIONS = {
    "--destination": {"help": "the warehouse for the results, if not the same"},
    "--summary-table": {"default": SUMMARY_TABLE},
    "--table": {"help": "the name of the job's table (default: %(default)s)"},
    "--exports": {"required": True, "help": "the folder of CSV files"},
    "--export-name": {
        "nargs": 2,
        "action": "append",
        "default": [],
        "metavar": ("TABLE", "NAME"),
        "help": "read a source table from NAME.csv",
    },
    "--table-name": {
        "nargs": 2,
        "action": "append",
        "default": [],
        "metavar": ("TABLE", "NAME"),
        "help": "read a source table from the stored table NAME",
    },
    "--per-product": {
        "action": "store_true",
        "help": "train on one row per product, which is what predict scores",
    },
    "--snake-case-headers": {
        "action": "store_true",
        "help": "read a header like VendorNumber as vendor_number",
    },
    "--model": {
        "choices": list(ESTIMATORS),
        "help": "the saved model to use, if not the most accurate",
    },
    "--vendors": {
        "type": _parse_vendor_count,
        "default": DEFAULT_TOP_N,
        "help": "how many of the largest vendors, or 'all'",
    },
    "--horizon": {
        "type": int,
        "default": DEFAULT_FORECAST_SETTINGS.horizon_days,
        "help": "days to look ahead",
    },
    "--target": {
        "choices": list(TARGET_COLUMNS),
        "default": DEFAULT_FORECAST_SETTINGS.target,
    },
    "--seasonality": {
        "choices": SEASONALITY_MODES,
        "default": DEFAULT_FORECAST_SETTINGS.seasonality_mode,
    },
    "--seasonal-prior": {
        "type": float,
        "default": DEFAULT_FORECAST_SETTINGS.seasonality_prior_scale,
        "help": "how large seasonal effects may be; try 0.01 for vendors with short histories",
    },
    "--csv": {
        "action": argparse.BooleanOptionalAction,
        "default": True,
        "help": "write one CSV output per vendor",
    },
    "--details": {
        "action": "store_true",
        "help": "also store each day's components and actual value, for charts",
    },
    "--service-level": {"type": float, "default": DEFAULT_POLICY.service_level},
    "--carrying-rate": {"type": float, "default": DEFAULT_POLICY.carrying_rate},
    "--half-life": {
        "type": float,
        "default": DEFAULT_POLICY.half_life_days,
        "help": "days until a sale counts half",
    },
    "--as-of": {
        "type": date.fromisoformat,
        "help": "the day on which the books stand; later rows are ignored",
    },
    "--sales": {"required": True, "help": "a folder of Parquet files of sales"},
    "--purchases": {
        "required": True,
        "help": "a folder of Parquet files of purchase lines",
    },
    "--invoices": {"required": True, "help": "a folder of Parquet files of invoices"},
    "--batch-id": {
        "required": True,
        "help": "a batch with an id that was merged before is skipped",
    },
    "--interval": {
        "help": "keep running, with a batch this often, such as '5 minutes'"
    },
    "--files-per-batch": {"type": int, "default": FILES_PER_BATCH},
    "--state-partitions": {"type": int},
}
_SUMMARY_OPTIONS = ("--summary-table", "--destination")
_EXPORT_OPTIONS = ("--exports", "--export-name", "--snake-case-headers")
_FORECAST_OPTIONS = (
    "--vendors",
    "--horizon",
    "--target",
    "--seasonality",
    "--seasonal-prior",
)
_FORECAST_OUTPUT_OPTIONS = ("--csv", "--details", "--table", "--destination")
_STREAMING_OPTIONS = ("--interval", "--files-per-batch", "--state-partitions")


def build_parser() -> ArgumentParser:
    """Build the argument parser with all subcommands."""
    parser = ArgumentParser(prog="stocktally", description=__doc__)
    subparsers = parser.add_subparsers(required=True, metavar="command")

    def add_command(
        name: str, handler: Command, *options: str, **defaults: str
    ) -> ArgumentParser:
        subparser = subparsers.add_parser(
            name,
            help=handler.__doc__,
            description=handler.__doc__,
            formatter_class=argparse.RawDescriptionHelpFormatter,
        )
        subparser.add_argument("warehouse", help="the folder of Parquet tables")
        for option in options:
            subparser.add_argument(option, **_OPTIONS[option])
        subparser.add_argument(
            "--show", type=int, default=20, help="how many rows of the result to print"
        )
        subparser.add_argument(
            "--master", help="the Spark master, unless spark-submit sets it"
        )
        subparser.set_defaults(run=handler, **defaults)
        return subparser

    add_command("load", _load, *_EXPORT_OPTIONS)
    add_command("build", _build, *_EXPORT_OPTIONS)
    add_command("refresh", _refresh, *_EXPORT_OPTIONS, *_FORECAST_OPTIONS)
    add_command("summary", _summary, "--table-name", "--destination")
    add_command("publish", _publish, *_SUMMARY_OPTIONS)
    add_command("tables", _tables)
    add_command("vendor", _vendor, "--destination").add_argument("number", type=int)
    add_command("overview", _overview, "--destination")
    add_command("profile", _profile, *_SUMMARY_OPTIONS)
    add_command("report", _report, *_SUMMARY_OPTIONS)
    add_command("export", _export, *_SUMMARY_OPTIONS)
    add_command("train", _train, "--per-product", *_SUMMARY_OPTIONS)
    add_command("predict", _predict, "--model", *_SUMMARY_OPTIONS)
    add_command(
        "forecast",
        _forecast,
        *_FORECAST_OPTIONS,
        *_FORECAST_OUTPUT_OPTIONS,
        table=forecast.FORECAST_TABLE,
    )
    add_command(
        "extend",
        _extend,
        "--horizon",
        "--table",
        "--destination",
        table=forecast.FORECAST_TABLE,
    )
    add_command(
        "plan",
        _plan,
        "--horizon",
        "--half-life",
        "--service-level",
        "--carrying-rate",
        "--as-of",
        "--destination",
    )
    add_command(
        "merge", _merge, "--sales", "--batch-id", "--table", table="daily_vendor_sales"
    )
    add_command(
        "stream-csv",
        _stream_csv,
        "--exports",
        "--snake-case-headers",
        *_STREAMING_OPTIONS,
    )
    add_command(
        "stream-daily",
        _stream_daily,
        "--sales",
        "--table",
        *_STREAMING_OPTIONS,
        table="live_daily_vendor_sales",
    )
    add_command(
        "stream-summary",
        _stream_summary,
        "--sales",
        "--table",
        *_STREAMING_OPTIONS,
        table=f"live_{SUMMARY_TABLE}",
    )
    add_command(
        "stream-invoices",
        _stream_invoices,
        "--purchases",
        "--invoices",
        "--table",
        *_STREAMING_OPTIONS,
        table="live_billing",
    )
    add_command("sql", _sql).add_argument("statement")

    queries = discover_queries()
    query_parser = add_command("query", _query, "--as-of", "--destination")
    query_parser.add_argument(
        "name", choices=list(queries), metavar="name", help="one of the queries below"
    )
    query_parser.epilog = "queries:\n" + "\n".join(
        f"  {name:28} {function.__doc__}" for name, function in queries.items()
    )
    return parser
