"""One stream that follows the feed and the deletion list, while both change under it and it is stopped."""

from pathlib import Path

import pytest

from citeflow.cli import main
from citeflow.operators.corpus import Corpus
from citeflow.operators.snapshot import snapshot_table
from citeflow.plans.merge import MergedSnapshot
from citeflow.plans.publish_merged import MergedDeployment
from citeflow.schemas import SNAPSHOT_SCHEMAS
from citeflow.sources.deletions import read_deleted_pmids
from citeflow.storage.staging import ParquetStaging
from citeflow.streaming.mirror import stream_mirror
from citeflow.streaming.runner import Schedule
from tests.support.builders import build_xml_document, write_feed_file, record
from tests.support.compare import assert_rows_equal
from tests.support.faults import stopping


class MirrorHarness:
    """A feed with its deletion list, staging and snapshot, all under one folder."""

    def __init__(self, spark, folder: Path):
        self.folder = folder
        self.deleted = f"{folder}/deleted.gz"
        self.staging = ParquetStaging(spark, f"{folder}/staging")
        self.snapshot = MergedSnapshot(spark, f"{folder}/snapshot")

    def start(self, **stream_options):
        config = Schedule(f"{self.folder}/progress", **stream_options)
        return stream_mirror(
            str(self.folder), self.deleted, self.staging, self.snapshot, config
        )

    def deliver(self, name: str, content: str | bytes, day: int | None = None) -> None:
        (self.folder / name).parent.mkdir(exist_ok=True)
        Path(write_feed_file(self.folder, "draft.gz", content, day)).replace(
            self.folder / name
        )

    def titles(self) -> list[tuple]:
        return sorted(
            map(tuple, self.snapshot.read("info").select("pmid", "title").collect())
        )


@pytest.fixture
def mirror(spark, tmp_path) -> MirrorHarness:
    harness = MirrorHarness(spark, tmp_path)
    harness.deliver(
        "baseline/an1.xml.gz",
        build_xml_document(record(1, "one"), record(2, "two", headings=["D1"])),
        day=1,
    )
    return harness


def test_undeleted_citation_is_restored_at_latest_version_without_new_feed_files(
    spark, mirror
):
    mirror.deliver("deleted.gz", "2\n")
    mirror.deliver(
        "updatefiles/an2.xml.gz",
        build_xml_document(record(2, "revised", headings=["D2"], pmc="PMC9")),
    )
    query = mirror.start(interval="100 milliseconds")
    try:
        query.processAllAvailable()
        assert mirror.titles() == [(1, "one")]
        mirror.deliver("deleted.gz", b"")
        query.processAllAvailable()
        assert mirror.titles() == [(1, "one")], "a failed download restores nothing"
        mirror.deliver("deleted.gz", "1\n77\n")
        query.processAllAvailable()
    finally:
        query.stop()
    assert mirror.titles() == [(2, "revised")]
    rebuilt_corpus = Corpus.resolve(
        mirror.staging.history(), read_deleted_pmids(spark, mirror.deleted)
    )
    for name in SNAPSHOT_SCHEMAS:
        assert_rows_equal(
            mirror.snapshot.read(name), snapshot_table(rebuilt_corpus, name)
        )


def test_section_staged_before_interruption_is_merged_on_restart(spark, mirror):
    mirror.deliver("deleted.gz", "2\n")
    with stopping(MergedSnapshot, "merge"):
        mirror.start().awaitTermination()
    assert mirror.staging.sections() == {1} and not mirror.titles()
    folder_args = [
        f"--{name}={mirror.folder}/{name}"
        for name in ("staging", "snapshot", "progress")
    ]
    assert (
        main(
            [
                "follow-mirror",
                "--feed",
                str(mirror.folder),
                "--deleted",
                mirror.deleted,
                *folder_args,
            ],
            spark,
        )
        == 0
    )
    assert mirror.titles() == [(1, "one")]


def test_bad_deletion_list_is_not_published_and_deployment_catches_up_after_restart(
    mirror,
):
    deployment = MergedDeployment(mirror.snapshot)
    mirror.deliver("deleted.gz", "77\n")
    mirror.start().awaitTermination()
    deployment.accept()
    mirror.deliver("deleted.gz", "1\n2\n")
    mirror.start().awaitTermination()
    assert not mirror.titles() and deployment.deployed().read("info").count() == 2
    mirror.deliver("updatefiles/an2.xml.gz", build_xml_document(record(1, "uno")))
    mirror.deliver("deleted.gz", "77\n78\n")
    with stopping(MergedDeployment, "publish", at_call=2):
        mirror.start().awaitTermination()
    mirror.start().awaitTermination()
    assert_rows_equal(
        deployment.deployed().read("info").select("pmid", "title"),
        [(1, "uno"), (2, "two")],
    )


def test_merge_waits_for_first_deletion_list_to_settle(mirror):
    with pytest.raises(FileNotFoundError):
        mirror.start()
    mirror.deliver("deleted.gz", "")
    mirror.start(settle_seconds=3_600).awaitTermination()
    assert mirror.staging.sections() == {1} and not mirror.titles()
    mirror.deliver("deleted.gz", "1\n", day=2)
    mirror.start(settle_seconds=3_600).awaitTermination()
    assert mirror.titles() == [(2, "two")]
