"""Follow a whole mirror with one stream: stage files as they land, merge them, and track the deletion list."""

from __future__ import annotations

from pyspark.sql.functions import col
from pyspark.sql.streaming import StreamingQuery

from citeflow.operators.versions import filter_sections
from citeflow.plans.extract import extract_sections
from citeflow.plans.merge import MergedSnapshot, replace_deletion_list
from citeflow.plans.publish_merged import MergedDeployment
from citeflow.sources.feed import FeedFile
from citeflow.storage.commits import CommitLog
from citeflow.storage.files import FileSystem
from citeflow.storage.staging import Staging
from citeflow.streaming.runner import (
    Schedule,
    DeletionListWatch,
    start_file_arrival_stream,
)


def stream_mirror(
    feed_dir: str,
    deletion_list: str,
    staging: Staging,
    snapshot: MergedSnapshot,
    config: Schedule,
) -> StreamingQuery:
    """Incrementally update ``snapshot`` so that it matches the result of a full daily rebuild.

    Valid files are staged, and every staged section is merged once, including those staged before the stream started.
    Rolled-back sections are excluded. Replacing the deletion list triggers a batch even if no file arrives: citations
    added to the list are deleted, and those removed from it are restored from staging at their latest version.

    If the snapshot's size check is enabled (``MergedDeployment``), a change is published only if it passes. A failed
    check does not stop the stream, so readers catch up automatically once a bad deletion list is replaced.

    The deletion list must exist at startup, and nothing is merged until it has been applied once. While it is missing
    or being downloaded, the previous list stays in effect. Every step is idempotent, so a restart completes any
    interrupted work.
    """
    spark = snapshot.spark
    if not FileSystem(spark).exists(deletion_list):
        raise FileNotFoundError(f"the deletion list {deletion_list} is missing")
    merge_log = CommitLog(spark, f"{snapshot.folder}/_followed")
    deployment = MergedDeployment(snapshot)

    def merge_new_sections() -> None:
        entries = merge_log.entries()
        new_sections = sorted(
            staging.sections().difference(*(entry["sections"] for entry in entries))
        )
        if new_sections:
            history = snapshot.without_rolled_back(staging.history())
            snapshot.merge(
                filter_sections(history, col("section_no").isin(new_sections))
            )
        if new_sections or not entries:
            merge_log.append({"sections": new_sections})
        deployment.publish()

    def apply_deletion_list() -> None:
        replace_deletion_list(snapshot, staging.history(), deletion_list)
        merge_new_sections()

    def ingest_batch(files: list[FeedFile], _batch_id: int) -> None:
        extract_sections(files, staging)
        if merge_log.latest():
            merge_new_sections()

    deletion_watch = DeletionListWatch(deletion_list, apply_deletion_list)
    return start_file_arrival_stream(
        spark, feed_dir, config, ingest_batch, snapshot.folder, deletion_watch
    )
