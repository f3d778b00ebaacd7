"""A streaming data source that reports new and replaced gzip files in a feed.

Spark's built-in file source skips empty files and paths it has already seen. Here, an offset is the full feed listing,
with each file's size and modification time, and a micro-batch is the diff between two offsets. As a result, a file is
emitted again whenever it changes, the Spark checkpoint is the only state, and batch replay is deterministic.
"""

from __future__ import annotations

import sys
import time
import warnings
from collections.abc import Iterator, Sequence

from pyarrow import fs
from pyspark import cloudpickle
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit, substring_index, unix_millis
from pyspark.sql.datasource import DataSource, DataSourceStreamReader, InputPartition

from citeflow.session import register_source
from citeflow.sources.feed import FEED_FOLDERS
from citeflow.storage.direct import is_reachable, locate
from citeflow.storage.files import FileSystem, escape_glob

# The data source runs in separate Python processes, so pickle this module by value to ship it to them.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

# Sentinel ``file_path`` value that identifies the deletion list.
DELETION_LIST = "deletion list"


def _get_deletion_list_fingerprint(uri: str) -> dict[str, list[int]]:
    """Return the total size and latest modification time of a deletion list, which may be a file or a folder.

    The result is empty if there are no files, or if a zero-byte gzip file indicates a failed download.
    """
    filesystem, path = locate(uri)
    file_info = filesystem.get_file_info(path)
    entries = (
        filesystem.get_file_info(fs.FileSelector(path))
        if file_info.type == fs.FileType.Directory
        else [file_info]
    )
    files = [
        entry
        for entry in entries
        if entry.is_file and not entry.base_name.startswith((".", "_"))
    ]
    if not files or any(file.extension == "gz" and not file.size for file in files):
        return {}
    return {
        DELETION_LIST: [
            sum(file.size for file in files),
            max(file.mtime_ns for file in files) // 1_000_000,
        ]
    }


class _FeedArrivalsReader(DataSourceStreamReader):
    def __init__(
        self, feed_uri: str, settle_seconds: float, deletion_list_uri: str | None = None
    ):
        self._feed_uri = feed_uri
        self._settle_seconds = settle_seconds
        self._list_uri = deletion_list_uri
        self._stamps = {}

    def initialOffset(self) -> dict:
        return {}

    def latestOffset(self) -> dict:
        filesystem, root = locate(self._feed_uri)
        fingerprints = {
            f"{folder}/{entry.base_name}": [entry.size, entry.mtime_ns // 1_000_000]
            for folder in FEED_FOLDERS
            for entry in filesystem.get_file_info(
                fs.FileSelector(f"{root}/{folder}", allow_not_found=True)
            )
            if entry.is_file
            and entry.base_name.endswith(".gz")
            and not entry.base_name.startswith((".", "_"))
        }
        if self._list_uri:
            fingerprints |= _get_deletion_list_fingerprint(self._list_uri)
        # A file still being written keeps its previous fingerprint. Files with a far-future mtime are not delayed.
        now = time.time()
        for path, (_, mtime_ms) in fingerprints.items():
            if abs(now - mtime_ms / 1_000) < self._settle_seconds:
                fingerprints[path] = self._stamps.get(path)
        self._stamps = {
            path: fingerprint
            for path, fingerprint in sorted(fingerprints.items())
            if fingerprint
        }
        return self._stamps

    def partitions(self, start: dict, end: dict) -> Sequence[InputPartition]:
        changed_files = [
            (path, *fingerprint, path in start)
            for path, fingerprint in end.items()
            if start.get(path) != fingerprint
        ]
        return [InputPartition(changed_files)]

    def read(self, partition: InputPartition) -> Iterator[tuple]:
        return iter(partition.value)


class FeedArrivals(DataSource):
    """Source of file arrivals. Options: ``feed`` (URI), ``settle_seconds`` and, optionally, ``deletion_list`` (URI)."""

    def schema(self) -> str:
        return "file_path string, size bigint, modified bigint, is_replacement boolean"

    def streamReader(self, schema) -> DataSourceStreamReader:
        return _FeedArrivalsReader(
            self.options["feed"],
            float(self.options["settle_seconds"]),
            self.options.get("deletion_list"),
        )


def _read_new_file_names(spark: SparkSession, feed_path: str) -> DataFrame:
    """Stream the metadata of new files using Spark's built-in file source, without opening the files."""
    folder_glob = f"{escape_glob(feed_path)}/{{{','.join(FEED_FOLDERS)}}}"
    schema = "path string, modificationTime timestamp, length bigint, content binary"
    # Raise maxFileAge: by default, Spark ignores files more than a week older than the newest one it has seen.
    files_df = spark.readStream.load(
        folder_glob, "binaryFile", schema, pathGlobFilter="*.gz", maxFileAge="36500d"
    )
    return files_df.select(
        substring_index("path", "/", -2).alias("file_path"),
        col("length").alias("size"),
        unix_millis("modificationTime").alias("modified"),
        lit(False).alias("is_replacement"),
    )


def read_feed_arrivals(
    spark: SparkSession,
    feed_dir: str,
    settle_seconds: float = 0,
    deletion_list: str | None = None,
) -> DataFrame:
    """Return a stream with one row per file that is new or has a changed size or mtime, including empty files.

    A file is emitted once it has been unchanged for ``settle_seconds``, so in-progress downloads are not read
    repeatedly. On storage that only Hadoop can list, files are emitted immediately, only once, and only if non-empty;
    the batch jobs pick up replaced files there. A ``deletion_list`` is reported like any other file, but is not
    supported on such storage.
    """
    feed_info = FileSystem(spark).describe(feed_dir)
    options = {"settle_seconds": settle_seconds}
    if deletion_list:
        options["deletion_list"] = FileSystem(spark).describe(deletion_list).uri
        if not (is_reachable(feed_info.uri) and is_reachable(options["deletion_list"])):
            raise ValueError(
                f"Arrow cannot list both {feed_dir} and {deletion_list}; use the batch jobs there"
            )
    if not is_reachable(feed_info.uri):
        warnings.warn(
            f"Arrow cannot list {feed_info.uri}, so replaced and empty files will not arrive",
            stacklevel=2,
        )
        return _read_new_file_names(spark, feed_info.path)
    return spark.readStream.load(
        format=register_source(spark, FeedArrivals), feed=feed_info.uri, **options
    )
