"""Exactly-once streaming ingestion of sales CSV exports from a landing folder."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    col,
    input_file_block_start,
    min_by,
    monotonically_increasing_id,
)
from pyspark.sql.streaming import StreamingQuery

from stocktally.ingest.declared import (
    CSV_SUFFIX,
    EXPORT_SCHEMAS,
    DEFAULT_NAMING,
    NamingConfig,
    build_source_layout,
)
from stocktally.ingest.exports import (
    REJECT_SCHEMA,
    parse_and_split_lines,
    with_source_file,
)
from stocktally.operators.joins import union_all
from stocktally.sources.conformance import conform_to_schema
from stocktally.sources.files import escape_glob_path
from stocktally.sources.tables import SALES
from stocktally.sources.warehouse import Warehouse
from stocktally.streaming.runtime import (
    AVAILABLE_NOW_OPTIONS,
    FILES_PER_BATCH,
    StreamOptions,
    start,
)


def start_sales_ingestion(
    input_dir: str,
    destination: Warehouse,
    options: StreamOptions = AVAILABLE_NOW_OPTIONS,
    files_per_batch: int = FILES_PER_BATCH,
    naming: NamingConfig = DEFAULT_NAMING,
) -> StreamingQuery:
    """Start a stream that appends valid lines from new ``.csv`` files to the sales table and quarantines the rest.

    Each file is parsed using its own header, so column order may differ between files.
    """
    destination.prepare_for_batches(SALES, EXPORT_SCHEMAS[SALES])
    destination.quarantine.prepare_for_batches(SALES, REJECT_SCHEMA)

    def write_batch(lines: DataFrame, batch_id: int) -> None:
        with destination.draft() as staging_dir:
            accepted_dfs, rejected_dfs = [], []
            for index, (header_line, files) in enumerate(
                _group_files_by_header(lines).items()
            ):
                layout = build_source_layout(header_line, naming)
                parsed = parse_and_split_lines(
                    lines.filter(col("source_file").isin(files)),
                    layout,
                    staging_dir / str(index),
                )
                accepted_dfs.append(
                    conform_to_schema(parsed.accepted, EXPORT_SCHEMAS[SALES])
                )
                rejected_dfs.append(parsed.rejected)
            if accepted_dfs:
                destination.append_batch(SALES, union_all(accepted_dfs), batch_id)
                destination.quarantine.append_batch(
                    SALES, union_all(rejected_dfs), batch_id
                )

    reader = destination.spark.readStream.options(
        maxFilesPerTrigger=files_per_batch, pathGlobFilter=f"*{CSV_SUFFIX}"
    )
    return start(
        with_source_file(reader.text(escape_glob_path(input_dir))),
        write_batch,
        destination.path(SALES),
        options,
    )


def _group_files_by_header(lines: DataFrame) -> dict[str, list[str]]:
    """Group the files in a micro-batch (at most ``files_per_batch``) by header line."""
    # min_by on a string column requires a sort-based aggregation, so use only the first split of each file.
    indexed_lines = lines.filter(input_file_block_start() == 0).withColumn(
        "place", monotonically_increasing_id()
    )
    files_by_header: dict[str, list[str]] = {}
    for source_file, header_line in (
        indexed_lines.groupBy("source_file").agg(min_by("line_text", "place")).collect()
    ):
        files_by_header.setdefault(header_line, []).append(source_file)
    return files_by_header
