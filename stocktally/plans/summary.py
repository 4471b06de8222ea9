"""Write the summary table and publish a copy with a declared schema."""

from __future__ import annotations

import logging
from collections.abc import Mapping
from dataclasses import dataclass

from pyspark.sql import DataFrame, Observation
from pyspark.sql.functions import col, count_if, lit

from stocktally.operators.joins import union_all
from stocktally.session import run_concurrently
from stocktally.sources.conformance import check_schema_conformance, conform_to_schema
from stocktally.sources.tables import SOURCE_SCHEMAS, Sources
from stocktally.sources.warehouse import Warehouse, create_empty_df
from stocktally.summary.audit import find_duplicate_keys
from stocktally.summary.build import (
    PRODUCT_KEY,
    SUMMARY_TABLE,
    clean_summary,
    has_invalid_volume,
    build_raw_summary,
)
from stocktally.summary.declared import (
    TYPED_SUMMARY_SCHEMA,
    STORED,
    classify_schema_fit,
    flag_duplicate_keys,
)

log = logging.getLogger(__name__)

CONFORMANCE_TABLE = "source_conformance"
TYPED_TABLE = "typed_vendor_sales_summary"
DUPLICATE_KEYS_TABLE = "typed_vendor_sales_summary_repeated_keys"


@dataclass(frozen=True)
class StoredSummary:
    """The rows read back from the summary table, and the number that had a non-numeric volume."""

    rows: DataFrame
    unreadable_volumes: int


def store_summary(sources: Sources, destination: Warehouse) -> StoredSummary:
    """Create or replace the summary table. Invalid volumes are counted during the write to avoid an extra pass."""
    observation = Observation()
    raw_df = build_raw_summary(sources).observe(
        observation, count_if(has_invalid_volume()).alias("unreadable")
    )
    summary_df = destination.replace(SUMMARY_TABLE, clean_summary(raw_df))
    invalid_volume_count = observation.get["unreadable"]
    log.log(
        logging.WARNING if invalid_volume_count else logging.INFO,
        "%s: %d rows had a volume that is not a number and now have 0",
        SUMMARY_TABLE,
        invalid_volume_count,
    )
    return StoredSummary(summary_df, invalid_volume_count)


def summarise_tables(
    source_warehouse: Warehouse,
    destination: Warehouse,
    table_names: Mapping[str, str] | None = None,
) -> StoredSummary:
    """Build the summary from loaded tables whose column names and types may differ from the source schemas.

    ``table_names`` maps a source table to the name it is stored under, such as ``{"store_sales": "sales"}``.
    A missing table is treated as empty. Missing columns and per-column counts of values that became null
    because they could not be cast are logged and written to ``source_conformance``.
    """
    existing_tables = source_warehouse.names()
    source_dfs = {}
    for table, schema in SOURCE_SCHEMAS.items():
        name = (table_names or {}).get(table, table)
        source_dfs[table] = (
            source_warehouse.read(name)
            if name in existing_tables
            else create_empty_df(source_warehouse.spark, schema).select()
        )
    conformance_df = union_all(
        check_schema_conformance(df, SOURCE_SCHEMAS[table]).select(
            lit(table).alias("table_name"), "*"
        )
        for table, df in source_dfs.items()
    )
    for table, column, stored_name, failed_cast_count in destination.replace(
        CONFORMANCE_TABLE, conformance_df
    ).collect():
        if stored_name is None:
            log.warning("%s.%s is absent and reads as null", table, column)
        elif failed_cast_count:
            log.warning(
                "%s.%s: %d values do not fit the column's type and read as null",
                table,
                column,
                failed_cast_count,
            )
    sources = Sources(
        *(
            conform_to_schema(df, SOURCE_SCHEMAS[table])
            for table, df in source_dfs.items()
        )
    )
    return store_summary(sources, destination)


def publish_typed_summary(summary_df: DataFrame, destination: Warehouse) -> DataFrame:
    """Copy a stored summary into a table with a declared schema, without truncating or rounding values.

    Rows that do not fit the schema are quarantined. Duplicate keys are reported in a separate table but
    are not removed. Returns every summary row with its ``outcome`` and ``key_repeats``.
    """
    classified_df = summary_df.withColumn("outcome", classify_schema_fit())
    fits_schema = col("outcome") == STORED
    destination.declare(TYPED_TABLE, TYPED_SUMMARY_SCHEMA)
    results = run_concurrently(
        destination.spark,
        {
            "rows": lambda: destination.replace_rows(
                TYPED_TABLE, classified_df.filter(fits_schema)
            ),
            "misfits": lambda: destination.quarantine.replace(
                TYPED_TABLE, classified_df.filter(~fits_schema)
            ),
            "repeats": lambda: destination.replace(
                DUPLICATE_KEYS_TABLE, find_duplicate_keys(summary_df, PRODUCT_KEY)
            ),
        },
    )
    return flag_duplicate_keys(classified_df, results["repeats"])
