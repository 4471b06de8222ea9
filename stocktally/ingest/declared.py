"""Declared schemas and naming configuration for the four source exports."""

from __future__ import annotations

from collections.abc import Mapping
from dataclasses import dataclass, field

from pyspark.sql.types import StructType

from stocktally.ingest.lines import NUMBER_PARSERS, CsvLayout
from stocktally.sources.tables import SOURCE_SCHEMAS

CSV_SUFFIX = ".csv"

# Columns with these names are parsed as numeric in every export. Dates are kept as strings.
SOURCE_NUMBER_TYPES = {
    column.name: column.dataType
    for schema in SOURCE_SCHEMAS.values()
    for column in schema
    if column.dataType in NUMBER_PARSERS
}
# Exports do not include the ingestion timestamp.
EXPORT_SCHEMAS = {
    table: StructType([column for column in schema if column.name != "loaded_at"])
    for table, schema in SOURCE_SCHEMAS.items()
}


@dataclass(frozen=True)
class NamingConfig:
    """Naming overrides for an upstream system whose file or column names differ from the source tables.

    ``export_names`` maps a table to its file name without ``.csv``, such as ``{"store_sales": "sales"}``.
    With ``snake_case_headers``, a header like ``VendorNumber`` is read as ``vendor_number``.
    """

    export_names: Mapping[str, str] = field(default_factory=dict)
    snake_case_headers: bool = False

    def __post_init__(self) -> None:
        if unknown_tables := set(self.export_names) - set(SOURCE_SCHEMAS):
            raise ValueError(
                f"{sorted(unknown_tables)} are not among the source tables {list(SOURCE_SCHEMAS)}"
            )

    def export_of(self, table: str) -> str:
        """Return the export name for a source table."""
        return self.export_names.get(table, table)

    def table_of(self, export: str) -> str:
        """Return the name of the table that an export is loaded into."""
        return next(
            (table for table, name in self.export_names.items() if name == export),
            export,
        )


DEFAULT_NAMING = NamingConfig()


def build_source_layout(
    header_line: str, naming: NamingConfig = DEFAULT_NAMING
) -> CsvLayout:
    """Build the layout of a source export from its header. Columns may appear in any order."""
    return CsvLayout(header_line, SOURCE_NUMBER_TYPES, naming.snake_case_headers)
