"""Directory listings and small metadata files on any Hadoop-compatible file system."""

from __future__ import annotations

import json
import re
import uuid
from contextlib import closing
from dataclasses import dataclass
from typing import Any

from pyspark.sql import SparkSession

BYTE_ORDER_MARK = "\ufeff"


def escape_glob_path(path: str) -> str:
    """Escape glob metacharacters so that Spark's readers treat the path literally."""
    return re.sub(r"[\\\[\]{}*?]", r"\\\g<0>", path)


@dataclass(frozen=True)
class FileEntry:
    """Metadata for one file or directory in a listing."""

    name: str
    path: str
    is_folder: bool
    size: int
    modified: int

    @property
    def is_hidden(self) -> bool:
        """Whether Spark's readers ignore this entry, as they do ``_SUCCESS``."""
        return self.name.startswith(("_", "."))


class Location:
    """A path on HDFS, an object store or a mounted disk, accessed with the session's Hadoop configuration."""

    def __init__(self, spark: SparkSession, path: str) -> None:
        self.spark = spark
        self.path = path
        self._path = self._java("org.apache.hadoop.fs.Path")(path)
        self._file_system = self._path.getFileSystem(
            spark.sparkContext._jsc.hadoopConfiguration()
        )

    def __truediv__(self, name: str) -> Location:
        return Location(self.spark, f"{self.path.rstrip('/')}/{name}")

    def exists(self) -> bool:
        """Return whether the path exists."""
        return self._file_system.exists(self._path)

    def is_folder(self) -> bool:
        """Return whether the path is a directory."""
        return self._file_system.isDirectory(self._path)

    def size(self) -> int:
        """Return the size in bytes of this file, or of all files under this directory."""
        return self._file_system.getContentSummary(self._path).getLength()

    def entries(self) -> list[FileEntry]:
        """List the directory's entries sorted by name. For a file, return its own entry."""
        if not self.exists():
            raise FileNotFoundError(self.path)
        return sorted(
            map(_to_file_entry, self._file_system.listStatus(self._path)),
            key=lambda entry: entry.name,
        )

    def last_match(self, pattern: str) -> Location | None:
        """Return the lexicographically last entry matching a glob pattern, or None if nothing matches."""
        matches = self._file_system.globStatus(
            Location(self.spark, f"{escape_glob_path(self.path)}/{pattern}")._path
        )
        return (
            Location(self.spark, _to_file_entry(matches[len(matches) - 1]).path)
            if matches
            else None
        )

    def first_line(self) -> str:
        """Return the first line of a UTF-8 file without its byte order mark, or an empty string for an empty file."""
        stream_reader = self._java("java.io.InputStreamReader")(
            self._file_system.open(self._path), "UTF-8"
        )
        with closing(self._java("java.io.BufferedReader")(stream_reader)) as reader:
            return (reader.readLine() or "").removeprefix(BYTE_ORDER_MARK)

    def read_json(self) -> Any:
        """Read a file written by :meth:`create_json`."""
        return json.loads(self.first_line())

    def create_json(self, content: Any) -> None:
        """Atomically create a small JSON file. An existing file is never overwritten."""
        if self.exists():
            raise FileExistsError(self.path)
        temp_file = Location(
            self.spark, f"{self._path.getParent().toString()}/.draft-{uuid.uuid4().hex}"
        )
        with closing(self._file_system.create(temp_file._path, False)) as stream:
            stream.write(json.dumps(content).encode())
        temp_file.move_to(self)

    def move_to(self, target: Location) -> None:
        """Rename this file or directory to an unused path on the same file system."""
        if not self._file_system.rename(self._path, target._path):
            raise OSError(f"cannot move {self.path} to {target.path}")

    def copy_to(self, target: Location) -> None:
        """Copy this file to an unused path on any file system, streaming its contents."""
        copy = self._java("org.apache.hadoop.fs.FileUtil").copy
        source_fs = self._file_system
        hadoop_conf = self._file_system.getConf()
        copy(
            source_fs,
            self._path,
            target._file_system,
            target._path,
            False,
            False,
            hadoop_conf,
        )

    def make_folder(self) -> None:
        """Create this directory and any missing parents."""
        self._file_system.mkdirs(self._path)

    def _java(self, class_name: str) -> Any:
        return getattr(self.spark.sparkContext._jvm, class_name)


class TemporaryFolder(Location):
    """A new, uniquely named directory under ``parent``, deleted by :meth:`discard` or on application exit.

    This is the only kind of path that the library deletes.
    """

    def __init__(self, parent: Location, prefix: str) -> None:
        super().__init__(
            parent.spark, f"{parent.path.rstrip('/')}/{prefix}-{uuid.uuid4().hex}"
        )
        self.make_folder()
        self._file_system.deleteOnExit(self._path)

    def discard(self) -> None:
        """Recursively delete the directory."""
        self._file_system.delete(self._path, True)
        self._file_system.cancelDeleteOnExit(self._path)


def _to_file_entry(status: Any) -> FileEntry:
    path = status.getPath()
    return FileEntry(
        path.getName(),
        path.toString(),
        status.isDirectory(),
        status.getLen(),
        status.getModificationTime(),
    )
