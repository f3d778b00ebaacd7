"""Record and report input metrics and duration for each micro-batch of the abstract stream."""

from __future__ import annotations

import logging
import threading
from collections import Counter
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQueryListener

from citeflow.plans.abstract_index import AbstractIndex
from citeflow.session import create_local_df
from citeflow.storage.commits import CommitLog

log = logging.getLogger(__name__)

_METRIC_NAMES = ("n_files", "n_replaced", "n_bytes", "seconds")
_REPORT_SCHEMA = (
    "batch_id bigint, n_files bigint, n_replaced bigint, n_bytes bigint, seconds double, n_quarantined bigint,"
    " n_abstracts bigint, running_total bigint"
)

# How long to wait for the remaining listener events of a terminated query.
_GRACE_SECONDS = 30


def _get_batch_log(index: AbstractIndex) -> CommitLog:
    return CommitLog(index.spark, f"{index.folder}/_batches")


class _BatchMetricsListener(StreamingQueryListener):
    """Persist the observed metrics named after the index's folder, ignoring those of other queries."""

    def __init__(self, index: AbstractIndex):
        self._index = index
        self._log = _get_batch_log(index)
        self.endings: dict[str, threading.Event] = {}

    def onQueryStarted(self, event) -> None:
        self.endings[str(event.runId)] = threading.Event()

    def onQueryProgress(self, event) -> None:
        progress = event.progress
        # Skip empty batches: Spark runs an initial batch even if no files have arrived.
        if (
            metrics := progress.observedMetrics.get(self._index.folder)
        ) and metrics.n_files:
            entry = {
                "batch_id": progress.batchId,
                **metrics.asDict(),
                "seconds": progress.batchDuration / 1_000,
            }
            self._log.append(entry)
            log.info("%s: %s", self._index.folder, entry)

    def onQueryTerminated(self, event) -> None:
        self.endings.setdefault(str(event.runId), threading.Event()).set()


@contextmanager
def recording_batches(index: AbstractIndex) -> Iterator[None]:
    """Record batch metrics for the streams that write to ``index`` while the context is active."""
    streams = index.spark.streams
    listener = _BatchMetricsListener(index)
    streams.addListener(listener)
    try:
        yield
    finally:
        for run_id in set(listener.endings) - {query.runId for query in streams.active}:
            listener.endings[run_id].wait(_GRACE_SECONDS)
        streams.removeListener(listener)


def build_batch_report(index: AbstractIndex) -> DataFrame:
    """Build a report with one row per batch, deduplicating replays.

    Abstract counts are committed with the abstracts, so they stay exact after any interruption, and a replaced file
    counts only in its latest batch. Input metrics and duration are null for batches that no listener recorded.
    """
    metrics_by_batch = {
        entry["batch_id"]: entry for entry in _get_batch_log(index).entries()
    }
    abstract_counts = Counter()
    quarantined_counts = Counter()
    rows = []
    running_total = 0
    for file in index.finished_files().values():
        abstract_counts[file.batch_id] += file.n_abstracts
        quarantined_counts[file.batch_id] += file.outcome == "quarantined"
    for batch_id in sorted({*metrics_by_batch, *abstract_counts} - {None}):
        running_total += abstract_counts[batch_id]
        metrics = map(metrics_by_batch.get(batch_id, {}).get, _METRIC_NAMES)
        rows.append(
            (
                batch_id,
                *metrics,
                quarantined_counts[batch_id],
                abstract_counts[batch_id],
                running_total,
            )
        )
    return create_local_df(index.spark, rows, _REPORT_SCHEMA)
