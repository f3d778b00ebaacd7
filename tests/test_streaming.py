"""Streaming tests. Queries are interrupted between the sink commit and Spark's commit, so a restart replays a batch."""

from datetime import date, datetime, timezone
from itertools import count
from pathlib import Path

import pytest

from citeflow.plans.abstract_index import AbstractIndex, find_releases, ingest_report
from citeflow.plans.merge import MergedSnapshot
from citeflow.plans.quarantine import read_quarantined_files
from citeflow.session import create_local_df
from citeflow.sources.tables import TABLE_SCHEMAS
from citeflow.storage.commits import CommitLog
from citeflow.storage.staging import ParquetStaging
from citeflow.streaming import arrivals, feed, monitors
from citeflow.streaming.heading_counts import HeadingCounts, stream_heading_counts
from citeflow.streaming.progress import build_batch_report, recording_batches
from citeflow.streaming.runner import Schedule, start_file_arrival_stream
from citeflow.streaming.version_list import StoredVersionList, stream_version_list
from tests.support.builders import (
    PROLOG,
    build_corpus,
    build_xml_document,
    write_feed_file,
    record,
    build_staged_tables,
    write_parquet,
)
from tests.support.compare import assert_rows_equal
from tests.support.faults import stopping
from tests.support.settings import settings

MARCH_1, MARCH_2 = (
    datetime(2025, 3, day, 23, 59, tzinfo=timezone.utc) for day in (1, 2)
)

# A synthetic record that is deliberately malformed.
TRUNCATED_XML = "<PubmedArticle><AccessionNumber>"


class StreamInput:
    """A Parquet streaming source for one table, backed by a directory that tests append rows to."""

    def __init__(self, spark, tmp_path, table: str):
        self._folder = tmp_path / table
        self._schema = TABLE_SCHEMAS[table]
        self._numbers = count()
        self._folder.mkdir()
        self.stream = spark.readStream.schema(self._schema).parquet(str(self._folder))

    def deliver(self, *rows: tuple) -> None:
        write_parquet(
            self._folder / f"{next(self._numbers)}.parquet", self._schema, rows
        )


@pytest.fixture
def schedule(tmp_path) -> Schedule:
    return Schedule(f"{tmp_path}/progress")


@pytest.fixture
def files(spark):
    arrival_times = {1: MARCH_1, 2: MARCH_1, 3: MARCH_2}
    rows = [
        (n, "updatefiles", f"cite25n{n}.xml.gz", arrived_at, "", "")
        for n, arrived_at in arrival_times.items()
    ]
    return create_local_df(spark, rows, TABLE_SCHEMAS["feed_files"])


def stop_after_commit(start_query) -> None:
    with stopping(CommitLog, "append", after_it=True):
        start_query().awaitTermination()


def test_sections_are_staged_once_from_first_valid_file(spark, tmp_path, schedule):
    staging = ParquetStaging(spark, f"{tmp_path}/staging")

    def start_query():
        return feed.stream_extract_sections(str(tmp_path), staging, schedule)

    write_feed_file(
        tmp_path, "updatefiles/zn5.xml.gz", build_xml_document(record(1)), day=100
    )
    write_feed_file(
        tmp_path, "baseline/an5.xml.gz", build_xml_document(record(2)), day=101
    )
    stop_after_commit(start_query)
    write_feed_file(tmp_path, "baseline/an3.xml.gz", PROLOG + record(3), day=1)
    write_feed_file(
        tmp_path, "baseline/b [1],n3.xml.gz", build_xml_document(record(4)), day=2
    )
    start_query().awaitTermination()
    assert staging.sources() == {
        5: "updatefiles/zn5.xml.gz",
        3: "baseline/b [1],n3.xml.gz",
    }
    assert_rows_equal(
        staging.read("ids").select("pmid", "section_no"), [(1, 5), (4, 3)]
    )
    assert_rows_equal(
        read_quarantined_files(spark, staging.folder).select("file_path"),
        [("baseline/an3.xml.gz",)],
    )


def test_new_files_replace_only_older_versions(spark, tmp_path, schedule):
    snapshot = MergedSnapshot(spark, f"{tmp_path}/snapshot")
    staged = build_staged_tables(
        spark,
        mesh=[{"pmid": pmid, "section_no": 5, "mesh": "old"} for pmid in (1, 2, 3)],
    )
    snapshot.merge(staged, create_local_df(spark, [(4,)], "pmid bigint"))

    def start_query():
        return feed.stream_refresh(
            str(tmp_path), snapshot, schedule, known_sections=[5]
        )

    write_feed_file(
        tmp_path,
        "updatefiles/n7.xml.gz",
        build_xml_document(record(1), record(4, headings=["deleted"])),
    )
    stop_after_commit(start_query)
    write_feed_file(
        tmp_path,
        "updatefiles/n6.xml.gz",
        build_xml_document(*(record(pmid, headings=["new"]) for pmid in (1, 2))),
    )
    write_feed_file(
        tmp_path,
        "updatefiles/n5.xml.gz",
        build_xml_document(record(8, headings=["known section"])),
    )
    write_feed_file(
        tmp_path,
        "updatefiles/again7.xml.gz",
        build_xml_document(record(9, headings=["merged section"])),
    )
    start_query().awaitTermination()
    assert_rows_equal(
        snapshot.read("mesh").select("pmid", "mesh"), [(2, "new"), (3, "old")]
    )
    assert_rows_equal(
        snapshot.read("info").select("pmid", "section_no"), [(1, 7), (2, 6)]
    )


def test_late_arriving_file_does_not_overwrite_newer_abstract(
    spark, tmp_path, schedule
):
    index = AbstractIndex(spark, f"{tmp_path}/index")
    index.import_abstracts(
        create_local_df(
            spark, [(2, "stored"), (3, "stored")], "pmid bigint, abstract string"
        )
    )

    def start_query():
        return feed.stream_abstract_index(str(tmp_path), index, schedule)

    write_feed_file(
        tmp_path,
        "updatefiles/cite25n1.xml.gz",
        build_xml_document(record(1, abstract="update"), record(2)),
    )
    stop_after_commit(start_query)
    write_feed_file(
        tmp_path,
        "baseline/cite26n9.xml.gz",
        build_xml_document(*(record(pmid, abstract="baseline") for pmid in (1, 2))),
    )
    start_query().awaitTermination()
    assert_rows_equal(
        index.abstracts().drop("file_path"),
        [(1, "update"), (2, "baseline"), (3, "stored")],
    )


@pytest.mark.parametrize(
    "stream, store, table",
    [
        (feed.stream_extract_sections, ParquetStaging, "info"),
        (feed.stream_refresh, MergedSnapshot, "info"),
        (feed.stream_abstract_index, AbstractIndex, "abstracts"),
    ],
)
def test_quarantines_invalid_files_and_loads_repaired_files(
    spark, tmp_path, schedule, stream, store, table
):
    sink = store(spark, f"{tmp_path}/target")
    valid_xml = build_xml_document(record(1, abstract="x + y"))
    write_feed_file(tmp_path, "updatefiles/cite25n1.xml.gz", b"")
    write_feed_file(
        tmp_path, "updatefiles/cite25n2.xml.gz", valid_xml.replace("+", "&"), day=1
    )
    stream(str(tmp_path), sink, schedule).awaitTermination()
    quarantined_df = read_quarantined_files(spark, sink.folder).select("file_path")
    assert_rows_equal(
        quarantined_df,
        [("updatefiles/cite25n1.xml.gz",), ("updatefiles/cite25n2.xml.gz",)],
    )
    write_feed_file(tmp_path, "updatefiles/cite25n2.xml.gz", valid_xml, day=2)
    stream(str(tmp_path), sink, schedule).awaitTermination()
    assert_rows_equal(sink.read(table).select("pmid"), [(1,)])


def test_running_stream_reprocesses_file_repaired_in_place(spark, tmp_path):
    index = AbstractIndex(spark, f"{tmp_path}/index")
    paths = [f"updatefiles/cite25n{n}.xml.gz" for n in (1, 2)]
    write_feed_file(tmp_path, paths[1], build_xml_document(record(1, abstract="later")))
    query = feed.stream_abstract_index(
        str(tmp_path), index, Schedule(f"{tmp_path}/progress", "100 milliseconds")
    )

    def replace_and_process(content: str | bytes) -> None:
        Path(write_feed_file(tmp_path, "draft.gz", content)).replace(
            tmp_path / paths[0]
        )
        query.processAllAvailable()

    try:
        query.processAllAvailable()
        for invalid_content in (b"", PROLOG + TRUNCATED_XML):
            replace_and_process(invalid_content)
            assert_rows_equal(
                index.file_yields(),
                [(paths[0], "quarantined", 0, 0), (paths[1], "loaded", 1, 1)],
            )
        replace_and_process(
            build_xml_document(
                record(1, abstract="earlier"), record(2, abstract="mended")
            )
        )
    finally:
        query.stop()
    assert_rows_equal(
        index.file_yields(), [(paths[0], "repaired", 2, 1), (paths[1], "loaded", 1, 1)]
    )
    assert_rows_equal(
        index.abstracts().drop("file_path"), [(1, "later"), (2, "mended")]
    )


def test_in_progress_download_is_skipped_until_stable(spark, tmp_path):
    config = Schedule(f"{tmp_path}/progress", settle_seconds=3_600)
    emitted_files = []

    def process_available_files() -> list[tuple]:
        emitted_files.clear()
        query = start_file_arrival_stream(
            spark,
            str(tmp_path),
            config,
            lambda files, _: emitted_files.extend(files),
            "files",
        )
        query.awaitTermination()
        return [(file.name, file.size) for file in emitted_files]

    write_feed_file(tmp_path, "baseline/old.gz", b"1", day=1)
    write_feed_file(tmp_path, "baseline/misdated.gz", b"22", day=40_000)
    write_feed_file(tmp_path, "updatefiles/growing.gz", b"333")
    assert process_available_files() == [("old.gz", 1), ("misdated.gz", 2)]
    write_feed_file(tmp_path, "updatefiles/growing.gz", b"4444", day=2)
    assert process_available_files() == [("growing.gz", 4)]


def test_offset_is_unchanged_while_file_is_being_replaced(tmp_path):
    reader = arrivals._FeedArrivalsReader(tmp_path.as_uri(), settle_seconds=3_600)
    offsets = []
    for content, day in [(b"1", 1), (b"22", None), (b"333", 2)]:
        write_feed_file(tmp_path, "baseline/n1.xml.gz", content, day)
        offsets.append(reader.latestOffset())
    assert offsets[0] == offsets[1]
    assert reader.partitions(*offsets[1:])[0].value == [
        ("baseline/n1.xml.gz", 3, 2 * 86_400_000, True)
    ]


def test_streams_feed_from_hadoop_only_filesystem(spark, tmp_path, schedule):
    index = AbstractIndex(spark, f"{tmp_path}/index")
    write_feed_file(
        tmp_path,
        "feed/updatefiles/cite25n2.xml.gz",
        build_xml_document(record(1, abstract="update")),
        day=100,
    )
    with settings(
        spark, {"fs.viewfs.mounttable.mirror.link./feed": (tmp_path / "feed").as_uri()}
    ):
        with pytest.warns(
            UserWarning, match="replaced and empty files will not arrive"
        ):
            stop_after_commit(
                lambda: feed.stream_abstract_index(
                    "viewfs://mirror/feed", index, schedule
                )
            )
            late_xml = build_xml_document(
                *(record(pmid, abstract="baseline") for pmid in (1, 2))
            )
            write_feed_file(
                tmp_path, "feed/baseline/cite [25]n1.xml.gz", late_xml, day=1
            )
            feed.stream_abstract_index(
                "viewfs://mirror/feed", index, schedule
            ).awaitTermination()
    assert_rows_equal(
        index.abstracts().drop("file_path"), [(1, "update"), (2, "baseline")]
    )


def test_restarted_stream_totals_match_batch_report(spark, tmp_path):
    index = AbstractIndex(spark, f"{tmp_path}/index")
    feed_dir = str(tmp_path)

    def start_query():
        return feed.stream_abstract_index(
            feed_dir, index, Schedule(f"{tmp_path}/progress", files_per_batch=2)
        )

    for n in (1, 2, 4):
        write_feed_file(
            tmp_path,
            f"baseline/cite25n{n}.xml.gz",
            build_xml_document(*(record(pmid, abstract="a") for pmid in range(n))),
        )
    with stopping(AbstractIndex, "load", after_it=True):
        start_query().awaitTermination()
    with recording_batches(index):
        start_query().awaitTermination()
        write_feed_file(tmp_path, "baseline/cite25n3.xml.gz", PROLOG)
        write_feed_file(
            tmp_path,
            "baseline/cite25n1.xml.gz",
            build_xml_document(*[record(7, abstract="b")] * 5),
            day=1,
        )
        start_query().awaitTermination()
    assert_rows_equal(
        index.ingest_report(find_releases(spark, feed_dir, "*")),
        ingest_report(spark, feed_dir),
    )
    report_df = build_batch_report(index)
    assert_rows_equal(
        report_df.drop("n_bytes", "seconds"), [(0, 3, 0, 0, 6, 6), (1, 2, 1, 1, 5, 11)]
    )
    assert report_df.filter("n_bytes > 0 AND seconds > 0").count() == 2


def test_deletions_apply_regardless_of_arrival_order(spark, tmp_path, schedule):
    ids_source = StreamInput(spark, tmp_path, "staged_ids")
    deletions_source = StreamInput(spark, tmp_path, "deleted_pmids")
    version_list = StoredVersionList(spark, f"{tmp_path}/list")
    empty_fields = [""] * 6

    def start_query():
        return stream_version_list(
            ids_source.stream, deletions_source.stream, version_list, schedule
        )

    ids_source.deliver(
        (5, 1, 2, "PMC5", *empty_fields),
        (6, 2, 1, "PMC6", *empty_fields),
        (7, 3, 1, "", *empty_fields),
    )
    deletions_source.deliver(("4",), ("01",))
    stop_after_commit(start_query)
    ids_source.deliver(
        (1, 1, 2, "PMC1", *empty_fields),
        (0, 1, 1, "", *empty_fields),
        (8, 2, 3, "", *empty_fields),
        (9, 4, 9, "", *empty_fields),
    )
    deletions_source.deliver(("3",))
    start_query().awaitTermination()
    assert_rows_equal(version_list.versions(), [(1, 2, 1), (2, 3, None)])


def test_revisions_retract_superseded_heading_counts(spark, tmp_path, schedule, files):
    source = StreamInput(spark, tmp_path, "feed_records")
    heading_counts = HeadingCounts(spark, f"{tmp_path}/counts")

    def start_query():
        return stream_heading_counts(
            source.stream, files, None, heading_counts, schedule
        )

    source.deliver(
        (1, 2, record(1, headings="AB")),
        (2, 2, record(2, headings="AC")),
        (3, 2, TRUNCATED_XML),
    )
    stop_after_commit(start_query)
    source.deliver(
        (4, 3, record(1)),
        (5, 2, record(2, headings="AD")),
        (6, 1, record(2, headings="E")),
    )
    start_query().awaitTermination()
    assert_rows_equal(heading_counts.counts(), [("A", 1), ("C", 1), ("D", 1)])


def test_emits_one_alert_per_new_trial_link(spark, tmp_path, schedule):
    source = StreamInput(spark, tmp_path, "feed_records")
    alerts_dir = f"{tmp_path}/alerts"
    known_accessions_df = build_staged_tables(
        spark, accessions=[{"pmid": 1, "acc": "NCT1"}]
    )("accessions")

    def start_query():
        return monitors.stream_trial_alerts(
            source.stream, known_accessions_df, alerts_dir, schedule
        )

    source.deliver(
        (1, 1, record(1, accessions=["NCT1 NCT2 NCT2"])), (9, 1, TRUNCATED_XML)
    )
    stop_after_commit(start_query)
    source.deliver(
        (2, 1, record(1, accessions=["NCT2", "NCT3", "X"])), (9, 1, TRUNCATED_XML)
    )
    start_query().awaitTermination()
    assert_rows_equal(
        monitors.read_alerts(spark, alerts_dir), [("NCT2", 1, 1), ("NCT3", 1, 2)]
    )


def test_file_split_across_batches_is_counted_once(spark, tmp_path, schedule, files):
    source = StreamInput(spark, tmp_path, "feed_records")
    report_dir = f"{tmp_path}/volume"
    valid_xml = record(1, "é")

    def start_query():
        return monitors.stream_daily_volume(source.stream, files, report_dir, schedule)

    source.deliver((1, 1, valid_xml), (2, 3, "<Book/>"), (3, 99, valid_xml))
    stop_after_commit(start_query)
    source.deliver((4, 1, TRUNCATED_XML), (5, 2, valid_xml))
    start_query().awaitTermination()
    expected = [
        (
            date(2025, 3, 1),
            2,
            3,
            2,
            1,
            2 * len(valid_xml.encode()) + len(TRUNCATED_XML),
        ),
        (date(2025, 3, 2), 1, 1, 0, 0, 7),
    ]
    assert_rows_equal(monitors.read_daily_volume(spark, report_dir), expected)


def test_lookup_requests_are_processed_exactly_once(spark, tmp_path, schedule):
    source = StreamInput(spark, tmp_path, "lookup_requests")
    results_dir = f"{tmp_path}/answers"
    corpus = build_corpus(
        spark, accessions=[{"pmid": 7, "acc": "X"}, {"pmid": 8, "acc": "X"}]
    )

    def start_query():
        return monitors.stream_lookup_hits(source.stream, corpus, results_dir, schedule)

    source.deliver(
        (1, MARCH_2, "pmid", "007"),
        (2, MARCH_2, "pmid", "9"),
        (3, MARCH_2, "mesh", "X"),
    )
    stop_after_commit(start_query)
    source.deliver((1, MARCH_2, "pmid", "007"), (4, MARCH_1, "acc", "X"))
    start_query().awaitTermination()
    expected = [(date(2025, 3, 1), "acc", 1, 1), (date(2025, 3, 2), "pmid", 2, 1)]
    assert_rows_equal(monitors.aggregate_daily_hits(spark, results_dir), expected)
