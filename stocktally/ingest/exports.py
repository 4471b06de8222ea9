"""Discover the CSV exports in a folder and split their lines into accepted and rejected records."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, count, count_distinct, lit, struct, when
from pyspark.sql.types import StringType, StructType

from stocktally.functions.names import column_named
from stocktally.ingest.declared import CSV_SUFFIX
from stocktally.ingest.lines import CsvLayout
from stocktally.sources.files import FileEntry, Location, escape_glob_path
from stocktally.sources.scratch import create_scratch_folder
from stocktally.sources.tables import build_schema

REJECT_SCHEMA = build_schema(
    source_file=StringType(),
    line_text=StringType(),
    reason=StringType(),
    bad_column=StringType(),
)


@dataclass(frozen=True)
class CsvExport:
    """The CSV export of one table: a UTF-8 file, or a folder of part files that share a header."""

    path: str
    header_line: str
    parts: tuple[FileEntry, ...]

    def lines(self, spark: SparkSession) -> DataFrame:
        """Read all lines, including headers, along with their ``source_file``.

        Spark skips files whose names start with ``_`` or ``.``, so these are read from a temporary copy.
        """
        if not any(part.is_hidden for part in self.parts):
            return with_source_file(spark.read.text(escape_glob_path(self.path)))
        temp_file = (
            Location(spark, create_scratch_folder(spark)) / f"export{CSV_SUFFIX}"
        )
        Location(spark, self.path).copy_to(temp_file)
        return with_source_file(
            spark.read.text(escape_glob_path(temp_file.path))
        ).withColumn("source_file", lit(self.path))


@dataclass(frozen=True)
class ParseResult:
    """The accepted rows, their Parquet ``folder``, the rejected lines and the count of files containing the header."""

    accepted: DataFrame
    folder: Location
    rejected: DataFrame
    headed_files: int


def find_exports(spark: SparkSession, folder: str) -> dict[str, CsvExport]:
    """Return an export for each ``.csv`` file or subfolder, keyed by its name without the extension."""
    return {
        entry.name.removesuffix(CSV_SUFFIX): _build_export(spark, entry)
        for entry in Location(spark, folder).entries()
        if entry.name.endswith(CSV_SUFFIX)
    }


def with_source_file(text_df: DataFrame) -> DataFrame:
    """Select ``source_file`` and ``line_text`` from a text source."""
    return text_df.select(
        col("_metadata.file_path").alias("source_file"), col("value").alias("line_text")
    )


def parse_and_split_lines(
    lines_df: DataFrame, layout: CsvLayout, target: Location
) -> ParseResult:
    """Parse lines from files that share a header and write them to a new folder, in one scan with no shuffle.

    Text rows have no line number, so a file's header is indistinguishable from a later duplicate of it. Both
    are staged in the ``held`` partition with the rejected lines, and one header per file is then removed. A
    single write produces both partitions, so the files of accepted rows have an extra, always-null column.
    """
    is_header = col("line_text") == layout.header_line
    is_rejected = col("reason").isNotNull()
    is_held = is_header | is_rejected
    held_col = _make_unique_column_name("held_line", layout)
    partition_col = _make_unique_column_name("kind", layout)
    parsed_df = layout.parse(lines_df).select(
        "row.*",
        when(is_held, struct(*REJECT_SCHEMA.names)).alias(held_col),
        when(is_held, "held").otherwise("accepted").alias(partition_col),
    )
    parsed_df.write.partitionBy(partition_col).parquet(target.path)

    accepted_dir = target / f"{partition_col}=accepted"
    row = struct(*map(column_named, layout.columns))
    held_df = _read(
        target / f"{partition_col}=held", parsed_df.drop(partition_col).schema
    ).select(row.alias("row"), f"{held_col}.*")
    headers_df = held_df.filter(is_header)
    rejected_df = held_df.filter(~is_header)
    file_count, header_count = headers_df.agg(
        count_distinct("source_file"), count("*")
    ).first()
    if header_count > file_count or not accepted_dir.exists():
        duplicates_df = headers_df.exceptAll(headers_df.distinct())
        duplicates_df.filter(~is_rejected).select("row.*").write.mode("append").parquet(
            accepted_dir.path
        )
        rejected_df = rejected_df.union(duplicates_df.filter(is_rejected))
    accepted_df = _read(accepted_dir, parsed_df.drop(partition_col, held_col).schema)
    return ParseResult(
        accepted_df, accepted_dir, rejected_df.select(*REJECT_SCHEMA.names), file_count
    )


def _make_unique_column_name(name: str, layout: CsvLayout) -> str:
    return (
        _make_unique_column_name(f"{name}_", layout)
        if name in map(str.lower, layout.columns)
        else name
    )


def _read(folder: Location, schema: StructType) -> DataFrame:
    folder.make_folder()
    return folder.spark.read.schema(schema).parquet(escape_glob_path(folder.path))


def _build_export(spark: SparkSession, entry: FileEntry) -> CsvExport:
    parts = [entry]
    if entry.is_folder:
        parts = [
            part for part in Location(spark, entry.path).entries() if not part.is_hidden
        ]
    parts = [part for part in parts if part.size and not part.is_folder]
    header_line = Location(spark, parts[0].path).first_line() if parts else ""
    return CsvExport(entry.path, header_line, tuple(parts))
