"""Merge-on-read upserts on plain Parquet, for incrementally updated tables.

A sales batch updates keys across the whole table, so overwriting the affected partitions would
rewrite nearly everything. Instead, an upsert writes only the changed rows. Readers see the latest row
for each key, and change sets are periodically compacted into a new snapshot.

Data files are immutable. They are committed by a versioned manifest written after the data, so
partial writes are invisible and in-flight readers keep a consistent version.
Concurrent writers are not supported.
"""

from __future__ import annotations

import uuid
from collections.abc import Sequence
from dataclasses import asdict, dataclass, replace

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql.functions import col, desc, lit, row_number
from pyspark.sql.types import StructType

from stocktally.operators.joins import null_safe_join_condition, union_all
from stocktally.sources.files import Location, escape_glob_path

MAX_CHANGE_SETS = 16
# Compaction rewrites the snapshot only once the change sets reach this fraction of its size, which
# keeps the rewrite cost proportional to the rows upserted since the previous rewrite.
COMPACTION_THRESHOLD = 0.5


@dataclass(frozen=True)
class _Manifest:
    version: int
    schema: dict
    keys: list[str]
    snapshot: str
    change_sets: list[str]
    batch_ids: list[str]


class KeyedTable:
    """A Parquet table with one row per key, using null-safe key equality."""

    def __init__(
        self, spark: SparkSession, path: str, max_change_sets: int = MAX_CHANGE_SETS
    ) -> None:
        self.spark = spark
        self.path = path
        self.max_change_sets = max_change_sets
        self._manifests = Location(spark, f"{path}/_manifests")

    def exists(self) -> bool:
        """Return whether any upsert has been committed."""
        return self._manifest() is not None

    def has_batch(self, batch_id: str) -> bool:
        """Return whether an upsert with this batch ID has been committed."""
        manifest = self._manifest()
        return manifest is not None and batch_id in manifest.batch_ids

    def read(self) -> DataFrame:
        """Read the current rows, excluding underscore-prefixed metadata columns."""
        df = self._current_rows(self._required_manifest())
        return df.select(*(name for name in df.columns if not name.startswith("_")))

    def read_snapshot(self) -> DataFrame:
        """Scan all snapshot columns without merging change sets. Sufficient for columns that upserts never modify."""
        manifest = self._required_manifest()
        return self._scan(manifest, manifest.snapshot)

    def upsert(
        self, df: DataFrame, keys: Sequence[str], batch_id: str | None = None
    ) -> None:
        """Insert new rows and replace existing rows with matching keys. ``df`` must be unique on ``keys``.

        Files are sorted by the keys, so a filter on the leading key skips most Parquet pages.
        ``batch_id`` is committed atomically with the rows, for use by :meth:`has_batch`.
        """
        manifest = self._manifest()
        batch_ids = [] if batch_id is None else [batch_id]
        if manifest is None:
            self._commit(
                _Manifest(
                    0,
                    df.schema.jsonValue(),
                    list(keys),
                    self._write(df, keys),
                    [],
                    batch_ids,
                )
            )
            return
        if list(keys) != manifest.keys:
            raise ValueError(
                f"{self.path} is keyed by {manifest.keys}, not by {list(keys)}"
            )
        change_set = self._write(
            df.select(*StructType.fromJson(manifest.schema).names), keys
        )
        manifest = replace(
            manifest,
            version=manifest.version + 1,
            change_sets=[*manifest.change_sets, change_set],
            batch_ids=manifest.batch_ids + batch_ids,
        )
        self._commit(
            self._folded(manifest)
            if len(manifest.change_sets) > self.max_change_sets
            else manifest
        )

    def superseded_folders(self) -> list[str]:
        """List data directories not referenced by the current manifest, for a retention job run between writes."""
        manifest = self._required_manifest()
        active_dirs = {manifest.snapshot, *manifest.change_sets}
        return [
            entry.path
            for entry in Location(self.spark, self._folder("")).entries()
            if entry.name not in active_dirs
        ]

    def _folded(self, manifest: _Manifest) -> _Manifest:
        if sum(
            map(self._bytes, manifest.change_sets)
        ) >= COMPACTION_THRESHOLD * self._bytes(manifest.snapshot):
            return replace(
                manifest,
                snapshot=self._write(self._current_rows(manifest), manifest.keys),
                change_sets=[],
            )
        return replace(
            manifest,
            change_sets=[self._write(self._newest_changes(manifest), manifest.keys)],
        )

    def _current_rows(self, manifest: _Manifest) -> DataFrame:
        snapshot_df = self._scan(manifest, manifest.snapshot)
        if not manifest.change_sets:
            return snapshot_df
        changes_df = self._all_changes(manifest)
        unchanged_df = snapshot_df.join(
            changes_df,
            null_safe_join_condition(snapshot_df, changes_df, manifest.keys),
            "left_anti",
        )
        return unchanged_df.unionByName(self._newest_changes(manifest))

    def _newest_changes(self, manifest: _Manifest) -> DataFrame:
        changes_df = self._all_changes(manifest)
        if len(manifest.change_sets) > 1:
            recency_rank = row_number().over(
                Window.partitionBy(*manifest.keys).orderBy(desc("_change_no"))
            )
            changes_df = changes_df.withColumn("_age", recency_rank).filter(
                col("_age") == 1
            )
        return changes_df.drop("_change_no", "_age")

    def _all_changes(self, manifest: _Manifest) -> DataFrame:
        return union_all(
            self._scan(manifest, dir_name).withColumn("_change_no", lit(change_no))
            for change_no, dir_name in enumerate(manifest.change_sets)
        )

    def _scan(self, manifest: _Manifest, dir_name: str) -> DataFrame:
        return self.spark.read.schema(StructType.fromJson(manifest.schema)).parquet(
            escape_glob_path(self._folder(dir_name))
        )

    def _write(self, df: DataFrame, keys: Sequence[str]) -> str:
        dir_name = uuid.uuid4().hex
        df.sortWithinPartitions(*keys).write.parquet(self._folder(dir_name))
        return dir_name

    def _folder(self, dir_name: str) -> str:
        return f"{self.path}/_rows/{dir_name}"

    def _bytes(self, dir_name: str) -> int:
        return Location(self.spark, self._folder(dir_name)).size()

    def _commit(self, manifest: _Manifest) -> None:
        (self._manifests / f"{manifest.version:012d}.json").create_json(
            asdict(manifest)
        )

    def _manifest(self) -> _Manifest | None:
        latest_file = self._manifests.last_match("*.json")
        return None if latest_file is None else _Manifest(**latest_file.read_json())

    def _required_manifest(self) -> _Manifest:
        manifest = self._manifest()
        if manifest is None:
            raise FileNotFoundError(f"no table has been written to {self.path}")
        return manifest
