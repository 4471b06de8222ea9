"""Raw CSV exports stored as two tables: one of file headers and one of numbered lines."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, left, length
from pyspark.sql.types import LongType, StringType

from stocktally.ingest.declared import CSV_SUFFIX, EXPORT_SCHEMAS, build_source_layout
from stocktally.ingest.inference import infer_column_schemas
from stocktally.ingest.lines import CsvLayout
from stocktally.operators.joins import union_all
from stocktally.sources.tables import SALES, SOURCE_SCHEMAS, build_schema
from stocktally.sources.warehouse import Warehouse

HEADERS_TABLE = "drop_files"
LINES_TABLE = "drop_lines"
HEADERS_SCHEMA = build_schema(file_name=StringType(), header_line=StringType())
LINES_SCHEMA = build_schema(
    line_id=LongType(), file_name=StringType(), line_text=StringType()
)


@dataclass(frozen=True)
class RawExports:
    """Unparsed CSV exports. ``headers`` has one row per file name and ``lines`` has one row per data line."""

    headers: DataFrame
    lines: DataFrame

    @classmethod
    def read(cls, spark: SparkSession, folder: str) -> RawExports:
        """Read both tables from a warehouse folder."""
        warehouse = Warehouse(spark, folder)
        return cls(
            warehouse.read(HEADERS_TABLE, HEADERS_SCHEMA),
            warehouse.read(LINES_TABLE, LINES_SCHEMA),
        )

    def inferred_columns(self) -> DataFrame:
        """Return the inferred type and null count of each column in every ``.csv`` file."""
        file_name = col("file_name")
        is_csv = file_name.endswith(CSV_SUFFIX)
        table_name = left(file_name, length(file_name) - len(CSV_SUFFIX))
        columns_df = infer_column_schemas(
            self.headers.filter(is_csv), self.lines.filter(is_csv)
        )
        return columns_df.select(table_name.alias("table_name"), "*").drop("file_name")

    def typed_sales(self) -> DataFrame:
        """Return the valid rows of the sales export, cast to its declared schema, with their ``line_id``."""
        layout, lines_df = self._source_exports()[SALES]
        accepted_df = layout.parse(lines_df).filter(col("reason").isNull())
        return accepted_df.select("line_id", *layout.project(EXPORT_SCHEMAS[SALES]))

    def rejected_lines(self) -> DataFrame:
        """Return the lines of the four source exports that are malformed or fail type validation."""
        validated_df = union_all(
            layout.parse(lines_df.filter(layout.is_doubtful(col("line_text")))).drop(
                "row"
            )
            for layout, lines_df in self._source_exports().values()
        )
        return validated_df.filter(col("reason").isNotNull())

    def _source_exports(self) -> dict[str, tuple[CsvLayout, DataFrame]]:
        """Map each source table to its layout and lines. File names are unique, so at most four rows are collected."""
        file_name = col("file_name")
        table_files = {table: table + CSV_SUFFIX for table in SOURCE_SCHEMAS}
        headers = dict(
            self.headers.filter(file_name.isin(*table_files.values())).collect()
        )
        lines_df = self.lines.filter(file_name.isin(list(headers)))
        return {
            table: (
                build_source_layout(headers.get(name, "")),
                lines_df.filter(file_name == name),
            )
            for table, name in table_files.items()
        }
