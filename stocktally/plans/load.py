"""Load a folder of CSV exports into a warehouse.

Each table is fully overwritten, and its rejected lines overwrite the quarantine table of the same name.
The CSV text is read once. Type inference needs additional passes, but those run over Parquet.
"""

from __future__ import annotations

import logging
from collections.abc import Collection
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql.functions import array, array_remove, count, lit, size
from pyspark.sql.types import IntegerType, LongType, StringType

from stocktally.functions.arithmetic import sum_or_zero
from stocktally.functions.names import column_named
from stocktally.ingest.declared import (
    EXPORT_SCHEMAS,
    DEFAULT_NAMING,
    NamingConfig,
    build_source_layout,
)
from stocktally.ingest.exports import (
    REJECT_SCHEMA,
    CsvExport,
    find_exports,
    parse_and_split_lines,
)
from stocktally.ingest.inference import with_inferred_types
from stocktally.ingest.lines import CsvLayout
from stocktally.operators.joins import union_all
from stocktally.plans.summary import StoredSummary, store_summary
from stocktally.session import run_concurrently
from stocktally.sources.tables import SOURCE_SCHEMAS, read_sources, build_schema
from stocktally.sources.warehouse import Warehouse, create_empty_df

log = logging.getLogger(__name__)

_REPORT_SCHEMA = build_schema(
    table_name=StringType(),
    row_count=LongType(),
    column_count=IntegerType(),
    null_count=LongType(),
    rejected_count=LongType(),
)


def load_folder(
    folder: str, destination: Warehouse, naming: NamingConfig = DEFAULT_NAMING
) -> DataFrame:
    """Load each export into a table named after it, with inferred types, and return the :func:`build_load_report` result."""
    exports_by_name = find_exports(destination.spark, folder)
    exports_by_table = {
        naming.table_of(name): export for name, export in exports_by_name.items()
    }
    if len(exports_by_table) < len(exports_by_name):
        raise ValueError(f"two exports in {folder} would be loaded into the same table")

    def load_table(table: str) -> None:
        layout = CsvLayout(
            exports_by_table[table].header_line,
            snake_case_names=naming.snake_case_headers,
        )
        _load_export(
            exports_by_table[table], layout, destination, table, infer_types=True
        )

    run_concurrently(
        destination.spark,
        {table: partial(load_table, table) for table in exports_by_table},
    )
    return build_load_report(destination, exports_by_table)


def load_sources(
    folder: str, destination: Warehouse, naming: NamingConfig = DEFAULT_NAMING
) -> None:
    """Load the four source exports with their declared schemas, keeping extra columns.

    A missing file produces an empty table.
    """
    exports = find_exports(destination.spark, folder)

    def load_table(table: str) -> None:
        if export := exports.get(naming.export_of(table)):
            layout = build_source_layout(export.header_line, naming)
            if missing_columns := [
                name
                for name in EXPORT_SCHEMAS[table].names
                if name not in layout.columns
            ]:
                log.warning(
                    "%s lacks %s; those columns will read as null",
                    export.path,
                    ", ".join(missing_columns),
                )
            _load_export(export, layout, destination, table)
        else:
            log.warning("%s has no export of %s; the table is now empty", folder, table)
            destination.replace(
                table, create_empty_df(destination.spark, SOURCE_SCHEMAS[table])
            )
            destination.quarantine.replace(
                table, create_empty_df(destination.spark, REJECT_SCHEMA)
            )

    run_concurrently(
        destination.spark,
        {table: partial(load_table, table) for table in SOURCE_SCHEMAS},
    )


def load_and_summarise(
    folder: str, destination: Warehouse, naming: NamingConfig = DEFAULT_NAMING
) -> StoredSummary:
    """Load the four source exports, then build the summary from the stored tables."""
    load_sources(folder, destination, naming)
    return store_summary(read_sources(destination.spark, destination.root), destination)


def build_load_report(warehouse: Warehouse, tables: Collection[str]) -> DataFrame:
    """Return row, column, null and rejected-line counts for each loaded table, computed from the stored data."""

    def compute_table_stats(table: str) -> DataFrame:
        df = warehouse.read(table)
        nulls_per_row = size(
            array_remove(
                array(*(column_named(column).isNull() for column in df.columns)), False
            )
        )
        rejected_df = warehouse.quarantine.read(table).select(
            lit(True).alias("rejected")
        )
        return union_all([df.select(nulls_per_row.alias("nulls")), rejected_df]).agg(
            lit(table).alias("table_name"),
            count("nulls").alias("row_count"),
            lit(len(df.columns)).alias("column_count"),
            sum_or_zero("nulls").alias("null_count"),
            count("rejected").alias("rejected_count"),
        )

    return union_all(
        [
            create_empty_df(warehouse.spark, _REPORT_SCHEMA),
            *map(compute_table_stats, tables),
        ]
    )


def _load_export(
    export: CsvExport,
    layout: CsvLayout,
    destination: Warehouse,
    table: str,
    infer_types: bool = False,
) -> None:
    with destination.draft() as staging:
        parsed = parse_and_split_lines(export.lines(destination.spark), layout, staging)
        if export.header_line and parsed.headed_files != len(export.parts):
            raise ValueError(
                f"not every file of {export.path} starts with the header {export.header_line!r}"
            )
        if infer_types:
            destination.replace(table, with_inferred_types(parsed.accepted))
        else:
            destination.adopt(table, parsed.folder, parsed.accepted.schema)
        destination.quarantine.replace(table, parsed.rejected)
    log.info("loaded %s into %s", export.path, destination.path(table))
