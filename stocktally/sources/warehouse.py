"""A directory of named Parquet tables that holds job inputs and outputs."""

from __future__ import annotations

import uuid
from collections.abc import Callable, Iterator, Mapping
from contextlib import contextmanager
from dataclasses import dataclass
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit
from pyspark.sql.types import LongType, StructField, StructType

from stocktally.functions.names import quoted
from stocktally.session import run_concurrently
from stocktally.sources.files import Location, TemporaryFolder, escape_glob_path
from stocktally.sources.keyed_table import KeyedTable
from stocktally.sources.scratch import create_scratch_folder

TABLE_SUFFIX = ".parquet"
# Stored alongside a table's data files, so that reads do not trigger a schema inference job.
SCHEMA_FILE = "_schema.json"
BATCH_COLUMN = "batch_no"
SUPERSEDED_FOLDER = "_superseded"


def create_empty_df(spark: SparkSession, schema: StructType) -> DataFrame:
    """Create an empty DataFrame with the columns in ``schema``."""
    return spark.range(0).select(
        *(lit(None).cast(field.dataType).alias(field.name) for field in schema)
    )


@dataclass(frozen=True)
class Warehouse:
    """Parquet tables on any Hadoop file system, each stored as the file or directory ``root/name.parquet``."""

    spark: SparkSession
    root: str

    @classmethod
    def temporary(cls, spark: SparkSession) -> Warehouse:
        """Create an empty warehouse that is deleted on application exit."""
        return cls(spark, create_scratch_folder(spark))

    def folder(self, name: str) -> str:
        """Return a path under the warehouse root for other outputs, such as models or CSV files."""
        return f"{self.root.rstrip('/')}/{name}"

    @property
    def quarantine(self) -> Warehouse:
        """The warehouse for rejected records, stored under the name of their target table."""
        return Warehouse(self.spark, self.folder("quarantine"))

    def path(self, name: str) -> str:
        """Return a table's storage path."""
        return self.folder(name + TABLE_SUFFIX)

    def names(self) -> list[str]:
        """List all table names in sorted order."""
        entry_names = (
            entry.name for entry in Location(self.spark, self.root).entries()
        )
        return [
            name.removesuffix(TABLE_SUFFIX)
            for name in entry_names
            if name.endswith(TABLE_SUFFIX)
        ]

    def has(self, name: str) -> bool:
        """Return whether a table exists."""
        return Location(self.spark, self.path(name)).exists()

    def keyed(self, name: str) -> KeyedTable:
        """Return a :class:`KeyedTable` for upserts. The table can also be read with :meth:`read`."""
        if self._schema_file(name).exists():
            raise ValueError(
                f"{self.path(name)} holds a table that was not made for upserts"
            )
        return KeyedTable(self.spark, self.path(name))

    def read(self, name: str, schema: StructType | None = None) -> DataFrame:
        """Read a table. ``schema`` applies only to tables written by external tools."""
        table_path = Location(self.spark, self.path(name))
        if table_path.is_folder():
            if stored_schema := self._recorded_schema(name):
                return self._scan(name, stored_schema)
            if self.keyed(name).exists():
                return self.keyed(name).read()
            if table_path.last_match("[^_.]*") is None:
                raise FileNotFoundError(
                    f"{table_path.path} holds no data; the job that was writing it did not finish"
                )
        return self._scan(name, schema)

    def replace(self, name: str, rows: DataFrame) -> DataFrame:
        """Create or replace a table, including its schema, and return the stored data.

        Data is written to a staging directory first, so a failed job leaves the previous version readable.
        """
        return self._overwrite(name, rows, rows.schema)

    @contextmanager
    def draft(self) -> Iterator[Location]:
        """Yield a staging path on the warehouse's file system, deleted on exit unless published with :meth:`adopt`."""
        temp_dir = TemporaryFolder(Location(self.spark, self.root), "_draft")
        try:
            yield temp_dir / "rows"
        finally:
            temp_dir.discard()

    def adopt(self, name: str, staging_dir: Location, schema: StructType) -> DataFrame:
        """Publish a fully written Parquet directory from :meth:`draft` as table ``name`` by renaming it.

        The previous version is archived rather than deleted; see :meth:`superseded_folders`.
        """
        (staging_dir / SCHEMA_FILE).create_json(schema.jsonValue())
        table_path = Location(self.spark, self.path(name))
        archive_dir = Location(self.spark, self.folder(SUPERSEDED_FOLDER))
        backup_path = archive_dir / f"{name}-{uuid.uuid4().hex}{TABLE_SUFFIX}"
        if table_path.exists():
            archive_dir.make_folder()
            table_path.move_to(backup_path)
        try:
            staging_dir.move_to(table_path)
        finally:
            if not table_path.exists() and backup_path.exists():
                backup_path.move_to(table_path)
        return self._scan(name, schema)

    def superseded_folders(self) -> list[str]:
        """List the archived versions of replaced tables, for rollback or cleanup by a retention job."""
        archive_dir = Location(self.spark, self.folder(SUPERSEDED_FOLDER))
        return (
            [entry.path for entry in archive_dir.entries()]
            if archive_dir.exists()
            else []
        )

    def replace_all(
        self, builders: Mapping[str, Callable[[], DataFrame]]
    ) -> dict[str, DataFrame]:
        """Build and replace several independent tables concurrently."""

        def build_and_replace(name: str) -> DataFrame:
            return self.replace(name, builders[name]())

        return run_concurrently(
            self.spark, {name: partial(build_and_replace, name) for name in builders}
        )

    def declare(self, name: str, schema: StructType) -> None:
        """Create or replace the table with an empty one, unless it already has this schema."""
        if self._recorded_schema(name) != schema:
            self._overwrite(name, create_empty_df(self.spark, schema), schema)

    def replace_rows(self, name: str, rows: DataFrame) -> DataFrame:
        """Overwrite a declared table's data, preserving its schema. Values that overflow their type raise an error."""
        schema = self._recorded_schema(name)
        if schema is None:
            raise FileNotFoundError(
                f"table {name} has not been declared in {self.root}"
            )
        return self._overwrite(name, rows.to(schema), schema)

    def prepare_for_batches(self, name: str, schema: StructType) -> None:
        """Create an empty table for :meth:`append_batch` if it does not already exist."""
        schema = StructType([*schema, StructField(BATCH_COLUMN, LongType())])
        if not self.has(name):
            self._schema_file(name).create_json(schema.jsonValue())
        elif self._recorded_schema(name) != schema:
            raise ValueError(
                f"{self.path(name)} holds a table that was not made for these batches"
            )

    def append_batch(self, name: str, rows: DataFrame, batch_no: int) -> None:
        """Write a batch to its own partition. Idempotent: a replayed batch overwrites that partition."""
        rows.write.mode("overwrite").parquet(
            f"{self.path(name)}/{BATCH_COLUMN}={batch_no}"
        )

    def sql(self, query: str) -> DataFrame:
        """Register every table as a temporary view under its name and run a Spark SQL query."""
        for name in self.names():
            self.read(name).createOrReplaceTempView(quoted(name))
        return self.spark.sql(query)

    def _overwrite(self, name: str, rows: DataFrame, schema: StructType) -> DataFrame:
        with self.draft() as staging_dir:
            rows.write.parquet(staging_dir.path)
            return self.adopt(name, staging_dir, schema)

    def _scan(self, name: str, schema: StructType | None) -> DataFrame:
        reader = self.spark.read if schema is None else self.spark.read.schema(schema)
        return reader.parquet(escape_glob_path(self.path(name)))

    def _recorded_schema(self, name: str) -> StructType | None:
        schema_file = self._schema_file(name)
        return (
            StructType.fromJson(schema_file.read_json())
            if schema_file.exists()
            else None
        )

    def _schema_file(self, name: str) -> Location:
        return Location(self.spark, f"{self.path(name)}/{SCHEMA_FILE}")
