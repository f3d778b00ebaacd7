"""Tests for batch jobs under reruns, interruptions, late-arriving files and rejected builds."""

import gzip
import zlib
from pathlib import Path

import pytest

from citeflow.plans.abstract_index import AbstractIndex, upsert_abstracts
from citeflow.plans.compact import compact_staging
from citeflow.plans.extract import (
    describe_sections,
    extract_sections,
    extraction_report,
)
from citeflow.plans.publish import Deployment, check_size_ratio
from citeflow.plans.quarantine import read_quarantined_files
from citeflow.plans.refresh import daily_refresh, write_refresh_changes
from citeflow.plans.snapshot import (
    build_snapshot,
    describe_citations,
    describe_tables,
    load_section_files,
    snapshot_as_text,
)
from citeflow.session import create_local_df
from citeflow.sources.feed import list_feed_files
from citeflow.sources.section_files import FILE_NAMES
from citeflow.storage import staging as staging_module
from citeflow.storage.commits import CommitLog
from citeflow.storage.files import FileSystem
from citeflow.storage.snapshots import Snapshot, IncompleteSnapshotError
from citeflow.storage.staging import ParquetStaging, TextStaging
from tests.support.builders import (
    PROLOG,
    build_corpus,
    build_xml_document,
    write_feed_file,
    record,
    build_staged_tables,
)
from tests.support.compare import assert_rows_equal
from tests.support.faults import stopping


def write_release(folder: Path, section: int, *records: str) -> None:
    write_feed_file(
        folder, f"updatefiles/cite25n{section:04d}.xml.gz", build_xml_document(*records)
    )


def extract(folder: Path, staging) -> list[str]:
    return list(
        extract_sections(list_feed_files(staging.spark, str(folder)), staging).values()
    )


def get_data_file_mtimes(folder) -> dict[Path, int]:
    return {
        path: path.stat().st_mtime_ns
        for path in Path(folder).rglob("*")
        if path.suffix in (".parquet", ".gz")
    }


@pytest.mark.parametrize(
    ("size", "deployed", "passes"),
    [
        (90, 100, False),
        (91, 100, True),
        (109, 100, True),
        (110, 100, False),
        (0, 0, False),
        (5, None, False),
    ],
)
def test_size_ratio_bounds_are_exclusive(size, deployed, passes):
    assert check_size_ratio(size, deployed)[1] is passes


@pytest.mark.parametrize("staging_format", [ParquetStaging, TextStaging])
def test_extraction_recovers_from_interruption_and_retries_quarantined_files(
    spark, tmp_path, staging_format
):
    staging = staging_format(spark, f"{tmp_path}/staging")
    write_release(tmp_path, 2, record(1))
    # Simulate a truncated download.
    write_feed_file(tmp_path, "updatefiles/cite25n0001.xml.gz", PROLOG + record(2))
    with stopping(FileSystem, "move", at_call=2):
        extract(tmp_path, staging)
    assert not staging.sections()
    assert staging.read("info").isEmpty()

    assert extract(tmp_path, staging) == ["quarantined", "extracted"]
    assert_rows_equal(
        read_quarantined_files(spark, staging.folder).select("file_path"),
        [("updatefiles/cite25n0001.xml.gz",)],
    )
    mtimes_before = get_data_file_mtimes(staging.folder)
    assert extract(tmp_path, staging) == ["quarantined", "already_staged"]
    assert get_data_file_mtimes(staging.folder) == mtimes_before

    write_release(tmp_path, 1, record(2))
    write_feed_file(tmp_path, "updatefiles/cite25n0002.xml.gz", b"never opened again")
    assert extract(tmp_path, staging) == ["extracted", "already_staged"]
    assert mtimes_before.items() <= get_data_file_mtimes(staging.folder).items()
    assert_rows_equal(
        staging.read("info").select("pmid", "section_no"), [(1, 2), (2, 1)]
    )


def test_extraction_report_covers_every_landed_file(spark, tmp_path):
    file_names = ["an1.xml.gz", "bn1.xml.gz", "n2.xml.gz", "n3.xml", "notes.gz"]
    for name in file_names:
        write_feed_file(
            tmp_path,
            f"baseline/{name}",
            build_xml_document(
                *([] if "2" in name else [record(1, headings="AB"), record(1)])
            ),
        )
    rows = [(file_id, "baseline", name) for file_id, name in enumerate(file_names)] + [
        (9, "elsewhere", "n4.xml.gz")
    ]
    landed_df = create_local_df(
        spark, rows, "file_id bigint, folder string, file_name string"
    )
    staging = ParquetStaging(spark, f"{tmp_path}/staging")
    report_df = extraction_report(
        landed_df,
        extract_sections(list_feed_files(spark, str(tmp_path)), staging),
        staging,
    )
    expected = [
        (0, 1, "extracted", 2),
        (1, 1, "duplicate_section", 0),
        (2, 2, "extracted", 0),
    ]
    assert_rows_equal(
        report_df,
        [
            *expected,
            (3, 3, "ignored", 0),
            (4, None, "no_section", 0),
            (9, 4, "ignored", 0),
        ],
    )
    assert_rows_equal(
        describe_sections(landed_df, staging),
        [(1, 0, 2, 2, 2, 0, 0, 0), (2, 2, 0, 0, 0, 0, 0, 0)],
    )


def test_text_staging_writes_six_gzip_files_in_record_order(spark, tmp_path):
    write_release(
        tmp_path,
        7,
        record(9, 'a "b" \\ c', headings=["D2", "D1"]),
        record(3, "d", headings=["D3"], pmc="PMC4"),
    )
    extract(tmp_path, TextStaging(spark, f"{tmp_path}/sections"))
    contents = {
        path.name: gzip.decompress(path.read_bytes()).decode()
        for path in tmp_path.glob("sections/0007/[!.]*")
    }
    assert contents == {
        **dict.fromkeys(FILE_NAMES.values(), ""),
        "pub-info.txt.gz": '9\t0007\t\t\t\ta "b" \\ c\t\n3\t0007\t\t\t\td\t\n',
        "pub-ids.txt.gz": "9\t\t\t\t\t\t\t\n3\tPMC4\t\t\t\t\t\t\n",
        "pmid-mesh.txt.gz": "9\tD2\t\t\t\n9\tD1\t\t\t\n3\tD3\t\t\t\n",
    }


def test_parallel_section_write_matches_single_task_output(
    spark, tmp_path, monkeypatch
):
    write_release(
        tmp_path,
        1,
        *(record(pmid, headings="CAB"[: pmid % 4]) for pmid in range(90, 0, -1)),
    )
    extract(tmp_path, TextStaging(spark, f"{tmp_path}/alone"))
    member_uris = []
    concatenate = staging_module.concatenate
    monkeypatch.setattr(staging_module, "MEMBER_RECORDS", 7)
    monkeypatch.setattr(
        staging_module,
        "concatenate",
        lambda *args: member_uris.extend(args[1]) or concatenate(*args),
    )
    extract(tmp_path, parallel_staging := TextStaging(spark, f"{tmp_path}/shared out"))

    def read_contents(folder: str) -> dict[str, bytes]:
        return {
            path.name: gzip.decompress(path.read_bytes())
            for path in tmp_path.glob(f"{folder}/0001/[!.]*")
        }

    assert (
        read_contents("shared out") == read_contents("alone")
        and len(read_contents("alone")) == 6
    )
    assert [
        row.pmid for row in parallel_staging.read("info").orderBy("line_id").collect()
    ] == list(range(90, 0, -1))
    first_member = zlib.decompressobj(31).decompress(
        (tmp_path / "shared out/0001/pub-ids.txt.gz").read_bytes()
    )
    assert first_member.count(b"\n") == 7
    tasks_per_table = [
        len({uri.rpartition("/part-")[2][:5] for uri in table_uris})
        for table_uris in member_uris
    ]
    assert len(tasks_per_table) == 3 and min(tasks_per_table) > 3


def test_large_text_section_preserves_order_across_part_files(spark, tmp_path):
    pmids = list(range(40, 0, -1))
    write_release(tmp_path, 1, *map(record, pmids))
    staging = TextStaging(spark, f"{tmp_path}/sections", part_records=3)
    extract(tmp_path, staging)
    assert len(list(tmp_path.glob("sections/0001/pub-info.txt.gz/part-*"))) == 14
    assert [path.is_dir() for path in tmp_path.glob("sections/0001/[!.]*")] == [
        True
    ] * 6, "even the empty tables"
    assert [
        row.pmid for row in staging.read("info").orderBy("line_id").collect()
    ] == pmids


def test_load_section_files_tolerates_malformed_lines_and_unrelated_files(
    spark, tmp_path
):
    # Synthetic section files with intentionally malformed lines.
    write_feed_file(
        tmp_path, "my sections/0002/pub-ids.txt.gz", "1\tPMC5\r\n\nx\ty\n1\tPMC6\n"
    )
    write_feed_file(
        tmp_path, "my sections/0002/pmid-mesh.txt.gz", " 1\tD1\t\tQ1\t\n1\n"
    )
    write_feed_file(tmp_path, "my sections/0003/pub-ids.txt.gz.bak", "1\n")
    write_feed_file(tmp_path, "my sections/.tmp/pub-ids.txt.gz", b"not gzip")
    write_feed_file(tmp_path, "my sections/old copy/pub-ids.txt.gz", b"not gzip")
    snapshot = Snapshot(spark, f"{tmp_path}/snapshot")
    assert (
        load_section_files(
            TextStaging(spark, f"{tmp_path}/my sections"), None, snapshot
        )
        == 2
    )
    assert_rows_equal(
        snapshot.read("mesh"),
        [(1, 5, "D1", "", "Q1", None), (1, 5, None, None, None, None)],
    )
    assert ("mesh", 1, "5\tD1\t\tQ1\tNULL") in snapshot_as_text(snapshot).collect()
    assert_rows_equal(describe_citations(snapshot.read), [(1, 2, 5, 0, 0, 2, 2, 0)])


def test_refresh_publishes_only_snapshots_that_pass_size_check(spark, tmp_path):
    deployment = Deployment(spark, f"{tmp_path}/published")

    def run_refresh(deleted_pmids: str, **options):
        deletions_path = write_feed_file(tmp_path, "deleted.gz", deleted_pmids)
        return daily_refresh(
            spark,
            str(tmp_path),
            deletions_path,
            f"{tmp_path}/staging",
            deployment.folder,
            **options,
        )

    def read_titles(snapshot: Snapshot) -> dict[int, str]:
        return dict(snapshot.read("info").select("pmid", "title").collect())

    initial_titles = dict.fromkeys(range(10, 30), "old")
    write_release(
        tmp_path, 5, *(record(*citation) for citation in initial_titles.items())
    )
    assert not run_refresh("").published
    with pytest.raises(FileNotFoundError):
        deployment.deployed()
    assert run_refresh("", first_deployment=True).published
    reader_snapshot = deployment.deployed()

    write_release(tmp_path, 6, record(10, "new"))
    write_release(tmp_path, 4, record(11, "late"), record(30, "late"))
    assert not run_refresh("12\n13\n14\n15\n", first_deployment=True).published
    with stopping(Snapshot, "write", at_call=4):
        run_refresh("12\n")
    assert read_titles(deployment.deployed()) == initial_titles

    assert run_refresh("12\n").published
    assert read_titles(deployment.deployed()) == {
        p: t for p, t in {**initial_titles, 10: "new", 30: "late"}.items() if p != 12
    }
    assert read_titles(reader_snapshot) == initial_titles
    assert [verdict.published for verdict in deployment.verdicts()] == [
        False,
        True,
        False,
        True,
    ]
    unused = {Path(path).name for path in deployment.unused_folders()}
    assert len(unused) == 3
    assert not unused & {
        Path(retained.folder).name
        for retained in (reader_snapshot, deployment.deployed())
    }


def test_refresh_fails_before_writing_when_deletion_list_is_missing(spark, tmp_path):
    write_release(tmp_path, 1, record(1))
    with pytest.raises(FileNotFoundError, match="deletion list"):
        daily_refresh(
            spark,
            str(tmp_path),
            f"{tmp_path}/none.gz",
            f"{tmp_path}/staging",
            f"{tmp_path}/published",
        )
    assert [path.name for path in tmp_path.iterdir()] == ["updatefiles"]


def test_resumed_build_reuses_completed_tables_and_version_list(spark, tmp_path):
    original_row = {"pmid": 1, "title": "t", "mesh": "D1"}
    snapshot = build_snapshot(
        build_corpus(spark, info=[original_row], mesh=[original_row]),
        Snapshot(spark, str(tmp_path)),
        ["info"],
    )
    with pytest.raises(IncompleteSnapshotError):
        snapshot.read("info")
    revised_corpus = build_corpus(
        spark,
        info=[original_row],
        mesh=[original_row, {"pmid": 1, "section_no": 2, "mesh": "D2"}],
    )
    with stopping(CommitLog, "append"):
        build_snapshot(revised_corpus, snapshot, ["mesh"])
    mtimes_before = get_data_file_mtimes(tmp_path / "info")

    resumed = build_snapshot(revised_corpus, Snapshot(spark, str(tmp_path)))
    assert get_data_file_mtimes(tmp_path / "info") == mtimes_before
    assert_rows_equal(
        describe_tables(resumed).filter("n_rows > 0"),
        [("info", 1, 1, 1), ("mesh", 2, 1, 1)],
    )
    resumed.register_views("resumed_")
    assert_rows_equal(
        spark.sql(
            "SELECT title, mesh FROM resumed_info JOIN resumed_mesh USING (pmid)"
        ),
        [("t", "D1")],
    )


def test_interrupted_abstract_upsert_leaves_index_readable(spark, tmp_path):
    index = AbstractIndex(spark, f"{tmp_path}/index")
    index.import_abstracts(
        create_local_df(
            spark, [(1, "old"), (2, "kept")], "pmid bigint, abstract string"
        )
    )
    write_feed_file(
        tmp_path,
        "baseline/cite25n0009.xml.gz",
        b"before the start index, so never opened",
    )
    write_release(
        tmp_path, 1, record(1, abstract="new"), record(2), record(3, abstract="added")
    )
    with stopping(CommitLog, "append"):
        upsert_abstracts(spark, str(tmp_path), index.folder, start_index=1)
    assert_rows_equal(index.abstracts().drop("file_path"), [(1, "old"), (2, "kept")])
    result = upsert_abstracts(spark, str(tmp_path), index.folder, start_index=1)
    assert_rows_equal(
        index.abstracts().drop("file_path"), [(1, "new"), (2, "kept"), (3, "added")]
    )
    assert_rows_equal(
        result.with_actions().drop("abstract"),
        [(1, "updated"), (2, "kept"), (3, "inserted")],
    )
    assert_rows_equal(
        result.with_file_indexes().drop("abstract"), [(1, 1), (2, None), (3, 1)]
    )
    assert read_quarantined_files(spark, index.folder).isEmpty()


def test_compaction_keeps_emptied_sections_marked_complete(spark, tmp_path):
    history = build_staged_tables(
        spark, mesh=[{"pmid": 1, "mesh": "D1"}], info=[{"pmid": 1, "section_no": 2}]
    )
    target = ParquetStaging(spark, str(tmp_path))
    counts = compact_staging(history, target)
    assert_rows_equal(
        counts,
        [("ids", 1, 1, 0), ("ids", 2, 1, 1), ("mesh", 1, 1, 0), ("info", 2, 1, 1)],
    )
    assert target.sections() == {1, 2}
    with pytest.raises(FileExistsError):
        compact_staging(history, target)


def test_refresh_changes_are_classified_by_type(spark, tmp_path):
    staged = build_staged_tables(
        spark,
        info=[{"pmid": pmid, "section_no": 5, "title": "t"} for pmid in (1, 2, 3, 4)],
    )
    write_release(tmp_path, 6, record(1, "u", "a"), record(2, "t"), record(9))
    write_release(tmp_path, 4, record(4, "late"))
    deleted_df = create_local_df(spark, [(3,)], "pmid bigint")
    changes_df = write_refresh_changes(
        spark, str(tmp_path), deleted_df, staged, f"{tmp_path}/out"
    )
    expected = [
        (1, "changed", 5, 6, "title,abstract"),
        (2, "reissued", 5, 6, ""),
        (3, "removed", 5, None, ""),
    ]
    assert_rows_equal(changes_df, [*expected, (9, "added", None, 6, "")])
