"""Start streaming queries and monitor a feed for incoming files."""

from __future__ import annotations

import threading
from collections.abc import Callable
from contextlib import suppress
from dataclasses import dataclass
from typing import NamedTuple

from pyspark.errors import StreamingQueryException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import count, count_if
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

from citeflow.sources.feed import FeedFile, group_files
from citeflow.storage.files import FileSystem
from citeflow.streaming.arrivals import DELETION_LIST, read_feed_arrivals


@dataclass(frozen=True)
class Schedule:
    """Checkpoint location, trigger and batching settings for a streaming query.

    ``interval`` is the trigger interval, such as "10 minutes"; None processes all available data and stops.
    ``files_per_batch`` limits how many feed files are read and committed together, and ``settle_seconds`` is how long
    a file must remain unchanged before it is read.
    """

    checkpoint_dir: str
    interval: str | None = None
    files_per_batch: int = 1_000
    settle_seconds: float = 0

    def start(self, writer: DataStreamWriter) -> StreamingQuery:
        trigger = (
            {"processingTime": self.interval}
            if self.interval
            else {"availableNow": True}
        )
        return (
            writer.option("checkpointLocation", self.checkpoint_dir)
            .trigger(**trigger)
            .start()
        )


class DeletionListWatch(NamedTuple):
    """A deletion list, and what to do when it is first seen and whenever it has been replaced."""

    path: str
    apply: Callable[[], object]


def wrap_stateful_handler(
    handler: Callable[[DataFrame, int], None],
) -> Callable[[DataFrame, int], None]:
    """Wrap the ``foreachBatch`` handler of a stateful query so that each micro-batch is fully evaluated exactly once.

    State is committed only as a batch's partitions are read, and a handler may read a batch twice or skip it.
    """

    def wrapper(batch_df: DataFrame, batch_id: int) -> None:
        batch_df.persist().count()
        try:
            handler(batch_df, batch_id)
        finally:
            batch_df.unpersist()

    return wrapper


def _stop_when_idle(query: StreamingQuery) -> None:
    """Stop the query once all available data is processed. Failures surface in the caller's ``awaitTermination``."""
    with suppress(StreamingQueryException):
        query.processAllAvailable()
        query.stop()


def start_file_arrival_stream(
    spark: SparkSession,
    feed_dir: str,
    config: Schedule,
    handler: Callable[[list[FeedFile], int], object],
    observation_name: str,
    deletions: DeletionListWatch | None = None,
) -> StreamingQuery:
    """Start a stream that calls ``handler`` with a feed's new and replaced gzip files, in arrival order, and the batch id.

    The stream carries only file metadata. ``handler`` reads the files with the batch jobs' scan, which can quarantine
    a whole file and distribute a large one across tasks. A batch may be replayed after a restart, so ``handler`` must
    be idempotent. Arrival metrics are published to listeners under ``observation_name``. New ``deletions`` are applied
    before the files in the same batch.
    """
    fs = FileSystem(spark)
    root = fs.qualify(feed_dir)

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        rows_by_path = {row.file_path: row for row in batch_df.collect()}
        if rows_by_path.pop(DELETION_LIST, None) and fs.exists(deletions.path):
            deletions.apply()
        sorted_arrivals = sorted(
            (row.modified, f"{root}/{relative_path}", row.size)
            for relative_path, row in rows_by_path.items()
        )
        files = [
            FeedFile(path, fs.uri(path), size, mtime)
            for mtime, path, size in sorted_arrivals
            if fs.exists(path)
        ]
        for group in group_files(files, max_files=config.files_per_batch):
            handler(group, batch_id)

    metrics = {
        "n_files": count("*"),
        "n_replaced": count_if("is_replacement"),
        "n_bytes": F.sum("size"),
    }
    arrivals_df = read_feed_arrivals(
        spark, feed_dir, config.settle_seconds, deletions.path if deletions else None
    )
    observed_df = arrivals_df.observe(
        observation_name, *[metric.alias(name) for name, metric in metrics.items()]
    )
    writer = observed_df.writeStream.foreachBatch(process_batch)
    if config.interval:
        return config.start(writer)
    # With a Python data source, the availableNow trigger runs a single batch, which after a restart is only the replay.
    query = writer.start(checkpointLocation=config.checkpoint_dir)
    threading.Thread(target=_stop_when_idle, args=[query], daemon=True).start()
    return query
