"""CSV exports for reporting tools, written so that values round-trip without loss."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from stocktally.sources.files import escape_glob_path

# RFC 4180 quoting with whitespace preserved. Null is written as an empty field and an empty string as "".
_CSV_OPTIONS = {
    "header": True,
    "escape": '"',
    "ignoreLeadingWhiteSpace": False,
    "ignoreTrailingWhiteSpace": False,
}
# Spark's CSV reader only distinguishes an empty field from "" when nullValue is non-empty.
_NULL_SENTINEL = "\x00null\x00"


def write_csv(df: DataFrame, path: str) -> None:
    """Overwrite the CSV export at ``path``. Each task writes its own file with a header."""
    df.write.mode("overwrite").options(**_CSV_OPTIONS).csv(path)


def write_csv_partitions(df: DataFrame, path: str, partition_col: str) -> None:
    """Write CSV partitioned by ``partition_col``, overwriting only the partitions present in ``df``."""
    df.write.mode("overwrite").options(
        partitionOverwriteMode="dynamic", **_CSV_OPTIONS
    ).partitionBy(partition_col).csv(path)


def read_csv(spark: SparkSession, path: str, schema: StructType) -> DataFrame:
    """Read a CSV export, including multiline values."""
    reader = spark.read.schema(schema).options(
        multiLine=True, lineSep="\n", nullValue=_NULL_SENTINEL, **_CSV_OPTIONS
    )
    return reader.csv(escape_glob_path(path))
