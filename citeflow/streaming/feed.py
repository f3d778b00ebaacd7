"""Streaming jobs that update staging, the snapshot and the abstract index as XML files arrive."""

from __future__ import annotations

from collections.abc import Collection

from pyspark.sql.streaming import StreamingQuery

from citeflow.plans.abstract_index import AbstractIndex
from citeflow.plans.extract import extract_sections, read_new_sections
from citeflow.plans.merge import MergedSnapshot
from citeflow.plans.quarantine import log_quarantined
from citeflow.sources.feed import RELEASE_GLOB, FeedFile, filter_release_files
from citeflow.storage.commits import CommitLog
from citeflow.storage.staging import Staging
from citeflow.streaming.runner import Schedule, start_file_arrival_stream


def stream_extract_sections(
    feed_dir: str, staging: Staging, config: Schedule
) -> StreamingQuery:
    """Stage each section once, from the first valid file that arrives for it."""

    def extract_batch(files: list[FeedFile], _batch_id: int) -> None:
        extract_sections(files, staging)

    return start_file_arrival_stream(
        staging.spark, feed_dir, config, extract_batch, staging.folder
    )


def stream_refresh(
    feed_dir: str,
    snapshot: MergedSnapshot,
    config: Schedule,
    known_sections: Collection[int] = (),
) -> StreamingQuery:
    """Incrementally merge arriving files into a stored snapshot, without a rebuild or size check.

    Files are skipped if their section is in ``known_sections`` (the snapshot's initial sections) or was already merged.
    """
    spark = snapshot.spark
    merge_log = CommitLog(spark, f"{snapshot.folder}/_sections")

    def merge_batch(files: list[FeedFile], _batch_id: int) -> None:
        processed_sections = {
            *known_sections,
            *(section for entry in merge_log.entries() for section in entry.values()),
        }
        with read_new_sections(spark, files, processed_sections) as new_sections:
            log_quarantined(spark, snapshot.folder, new_sections.quarantined)
            if new_sections.sources:
                snapshot.merge(new_sections.staged)
                merge_log.append(
                    {file.label: file.section_no for file in new_sections.sources}
                )

    return start_file_arrival_stream(
        spark, feed_dir, config, merge_batch, snapshot.folder
    )


def stream_abstract_index(
    feed_dir: str, index: AbstractIndex, config: Schedule, glob: str = RELEASE_GLOB
) -> StreamingQuery:
    """Index the abstracts of arriving release files. A late file never overwrites data from one that sorts after it.

    Invalid files are quarantined, and ingested as soon as they are replaced. The index's progress table records the
    outcome of every file, so a replayed batch skips the files it has already processed.
    """

    def load_batch(files: list[FeedFile], batch_id: int) -> None:
        if pending_files := index.unfinished(filter_release_files(files, glob)):
            index.load(pending_files, batch_id=batch_id)

    return start_file_arrival_stream(
        index.spark, feed_dir, config, load_batch, index.folder
    )
