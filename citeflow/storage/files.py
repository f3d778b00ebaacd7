"""File operations through Hadoop's file system API, so that a path means the same here as in ``spark.read``."""

from __future__ import annotations

import re
import time
import uuid
from collections.abc import Collection, Iterator
from contextlib import contextmanager
from typing import NamedTuple

from pyspark.sql import SparkSession


class FileStatus(NamedTuple):
    """Metadata for a file or directory. ``uri`` has the same format as a scan's ``_metadata.file_path`` column."""

    path: str
    uri: str
    size: int
    is_folder: bool
    modified: int

    @property
    def name(self) -> str:
        return self.path.rpartition("/")[2]


def generate_unique_name() -> str:
    """Generate a unique directory name. Names sort by creation time."""
    return f"{time.strftime('%Y%m%dT%H%M%S', time.gmtime())}-{uuid.uuid4().hex[:12]}"


def escape_glob(path: str) -> str:
    """Escape a path so that Spark's readers do not interpret it as a glob pattern."""
    return re.sub(r"([\\*?\[\]{}])", r"\\\1", path)


class FileSystem:
    """Hadoop FileSystem wrapper for listings, renames, and small reads and writes. Not used for table data."""

    def __init__(self, spark: SparkSession):
        self._path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")
        self._configuration = spark._jsparkSession.sessionState().newHadoopConf()

    def _locate(self, path: str):
        hadoop_path = self._path(path)
        return hadoop_path.getFileSystem(self._configuration), hadoop_path

    def _entry(self, status) -> FileStatus:
        path = status.getPath().toString()
        return FileStatus(
            path,
            self.uri(path),
            status.getLen(),
            status.isDirectory(),
            status.getModificationTime(),
        )

    def qualify(self, path: str) -> str:
        """Return the fully qualified path, including its scheme."""
        fs, hadoop_path = self._locate(path)
        return fs.makeQualified(hadoop_path).toString()

    def uri(self, qualified_path: str) -> str:
        return self._path(qualified_path).toUri().toString()

    def exists(self, path: str) -> bool:
        fs, hadoop_path = self._locate(path)
        return fs.exists(hadoop_path)

    def describe(self, path: str) -> FileStatus:
        fs, hadoop_path = self._locate(path)
        if not fs.exists(hadoop_path):
            raise FileNotFoundError(path)
        return self._entry(fs.getFileStatus(hadoop_path))

    def list(self, folder: str) -> list[FileStatus]:
        """List a directory's contents, sorted by name. Return an empty list if it does not exist."""
        fs, hadoop_path = self._locate(folder)
        return (
            sorted(map(self._entry, fs.listStatus(hadoop_path)))
            if fs.exists(hadoop_path)
            else []
        )

    def other_folders(self, folder: str, excluded_names: Collection[str]) -> list[str]:
        """Return the paths of all subdirectories except hidden ones and those in ``excluded_names``."""
        visible_dirs = [
            entry
            for entry in self.list(folder)
            if entry.is_folder and not entry.name.startswith(("_", "."))
        ]
        return [
            entry.path for entry in visible_dirs if entry.name not in excluded_names
        ]

    def glob(self, folder: str, pattern: str) -> list[str]:
        """Return the paths under a directory that match a glob pattern."""
        fs, hadoop_path = self._locate(f"{escape_glob(folder)}/{pattern}")
        return [
            status.getPath().toString() for status in fs.globStatus(hadoop_path) or []
        ]

    def read(self, path: str, max_bytes: int | None = None) -> bytes:
        fs, hadoop_path = self._locate(path)
        stream = fs.open(hadoop_path)
        try:
            return bytes(
                stream.readAllBytes()
                if max_bytes is None
                else stream.readNBytes(max_bytes)
            )
        finally:
            stream.close()

    def create(self, path: str, content: bytes) -> None:
        """Write a new file, creating parent directories as needed. Fails if the file already exists."""
        fs, hadoop_path = self._locate(path)
        stream = fs.create(hadoop_path, False)
        try:
            stream.write(content)
        finally:
            stream.close()

    def move(self, source: str, target: str) -> None:
        """Rename a file or directory. Fails if the target already exists."""
        fs, hadoop_path = self._locate(target)
        if fs.exists(hadoop_path):
            raise FileExistsError(target)
        fs.mkdirs(hadoop_path.getParent())
        if not fs.rename(self._path(source), hadoop_path):
            raise OSError(f"cannot move {source} to {target}")

    def temporary_folder(self, parent: str, prefix: str) -> str:
        """Create a directory under ``parent`` that is deleted when the application exits."""
        path = f"{parent}/{prefix}{generate_unique_name()}"
        fs, hadoop_path = self._locate(path)
        fs.mkdirs(hadoop_path)
        fs.deleteOnExit(hadoop_path)
        return path

    @contextmanager
    def work_folder(self, parent: str, prefix: str) -> Iterator[str]:
        """Yield a ``temporary_folder`` that is deleted as soon as the ``with`` block exits."""
        path = self.temporary_folder(parent, prefix)
        fs, hadoop_path = self._locate(path)
        try:
            yield path
        finally:
            fs.delete(hadoop_path, True)
            fs.cancelDeleteOnExit(hadoop_path)
