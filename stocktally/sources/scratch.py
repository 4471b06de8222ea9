"""Store intermediate results in the cluster's shared checkpoint directory, where they survive executor loss."""

from __future__ import annotations

import itertools
import tempfile

from pyspark.sql import DataFrame, SparkSession

from stocktally.session import session_settings
from stocktally.sources.files import Location, TemporaryFolder, escape_glob_path

CHECKPOINT_DIR_KEY = "spark.checkpoint.dir"
SHUFFLE_CLEANUP_SETTINGS = {
    "spark.sql.classic.shuffleDependency.fileCleanup.enabled": "true"
}


def create_scratch_folder(spark: SparkSession) -> str:
    """Create an empty directory that is accessible to all executors and deleted on application exit."""
    return _create_temp_folder(spark).path


def materialize(df: DataFrame) -> DataFrame:
    """Write a DataFrame to Parquet and read it back, so that it is computed only once when reused.

    Unlike caching, this uses no executor memory, and losing an executor does not recompute upstream
    joins. Subsequent reads benefit from column pruning.
    """
    return _write_and_read(df, f"{create_scratch_folder(df.sparkSession)}/rows")


class Workspace:
    """Scratch storage for large intermediate tables, deleted when the ``with`` block exits.

    Store results that must outlive the block in an enclosing workspace or with :func:`materialize`.
    """

    def __init__(self, spark: SparkSession) -> None:
        self.spark = spark
        self._folder = _create_temp_folder(spark)
        self._numbers = itertools.count()

    def __enter__(self) -> Workspace:
        return self

    def __exit__(self, *_: object) -> None:
        self._folder.discard()

    def store(self, df: DataFrame) -> DataFrame:
        """Materialize a DataFrame in this workspace and clean up its shuffle files after the write."""
        with session_settings(self.spark, SHUFFLE_CLEANUP_SETTINGS):
            return _write_and_read(
                df, f"{self._folder.path}/table-{next(self._numbers)}"
            )


def _write_and_read(df: DataFrame, path: str) -> DataFrame:
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(escape_glob_path(path))


def _create_temp_folder(spark: SparkSession) -> TemporaryFolder:
    return TemporaryFolder(Location(spark, _get_scratch_root(spark)), "stocktally")


def _get_scratch_root(spark: SparkSession) -> str:
    sc = spark.sparkContext
    checkpoint_dir = spark.conf.get(CHECKPOINT_DIR_KEY, None) or sc.getCheckpointDir()
    if checkpoint_dir:
        return checkpoint_dir
    if not sc.master.startswith("local"):
        raise RuntimeError(
            f"set {CHECKPOINT_DIR_KEY} to a folder that every executor can reach"
        )
    sc.setCheckpointDir(tempfile.mkdtemp(prefix="stocktally-"))
    return sc.getCheckpointDir()
