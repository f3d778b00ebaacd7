"""Tests for resuming interrupted abstract loads and restoring deleted citations."""

import pytest
from pyspark.sql.functions import col

from citeflow.operators.corpus import Corpus
from citeflow.operators.snapshot import snapshot_table
from citeflow.operators.versions import filter_sections
from citeflow.plans import abstract_index
from citeflow.plans.abstract_index import (
    AbstractIndex,
    ingest_report,
    load_abstracts,
    upsert_abstracts,
)
from citeflow.plans.merge import MergedSnapshot, replace_deletion_list
from citeflow.schemas import SNAPSHOT_SCHEMAS
from citeflow.session import create_local_df
from citeflow.sources.tables import Tables
from citeflow.storage.commits import CommitLog
from tests.support.awkward import generate_edge_case_tables
from tests.support.builders import (
    PROLOG,
    build_xml_document,
    write_feed_file,
    record,
    build_staged_tables,
    write_tables,
)
from tests.support.compare import assert_rows_equal
from tests.support.faults import stopping


def write_release(feed_dir, section: int, *pmids: int) -> str:
    records = (record(pmid, abstract=f"from {section}") for pmid in pmids)
    return write_feed_file(
        feed_dir, f"updatefiles/cite25n{section}.xml.gz", build_xml_document(*records)
    )


@pytest.fixture
def opened(monkeypatch) -> list[int]:
    """Record the section number of each file scanned by an abstract load."""
    sections = []
    original_scan_files = abstract_index.scan_files

    def spy_scan_files(spark, files, fields):
        sections.extend(file.section_no for file in files)
        return original_scan_files(spark, files, fields)

    monkeypatch.setattr(abstract_index, "scan_files", spy_scan_files)
    return sections


def test_interrupted_load_resumes_and_matches_uninterrupted_load(
    spark, tmp_path, opened
):
    index = AbstractIndex(spark, f"{tmp_path}/index")
    feed_dir = str(tmp_path)
    for section, pmids in {1: [1, 2], 2: [2, 3, 3], 4: [], 6: [3, 4], 7: [4]}.items():
        write_release(tmp_path, section, *pmids)
    # Simulate a truncated download.
    write_feed_file(
        tmp_path, "updatefiles/cite25n3.xml.gz", PROLOG + record(9, abstract="lost")
    )
    with stopping(AbstractIndex, "_write", at_call=4, after_it=True):
        load_abstracts(spark, feed_dir, index.folder, wave_files=2)
    assert_rows_equal(
        index.abstracts().drop("file_path"),
        [(1, "from 1"), (2, "from 2"), (3, "from 2")],
    )

    opened.clear()
    load_abstracts(spark, feed_dir, index.folder)
    layers = index.layers()
    load_abstracts(spark, feed_dir, index.folder)
    assert opened == [6, 7] and index.layers() == layers

    write_release(tmp_path, 5, 1, 4)
    write_release(tmp_path, 3, 2, 3, 9)
    report_df = load_abstracts(spark, feed_dir, index.folder, wave_bytes=1)
    assert opened == [6, 7, 3, 5]
    assert_rows_equal(
        index.abstracts(),
        upsert_abstracts(spark, feed_dir, f"{tmp_path}/unbroken").after,
    )
    assert_rows_equal(report_df, ingest_report(spark, feed_dir))
    expected_outcomes = [
        (1, "loaded", 3),
        (2, "loaded", 2),
        (3, "loaded", 1),
        (3, "repaired", 1),
    ]
    assert_rows_equal(
        index.progress().groupBy("run_no", "outcome").count(), expected_outcomes
    )


def test_new_baseline_overwrites_updates_from_previous_release(spark, tmp_path):
    write_release(tmp_path / "old", 9, 1, 2)
    write_feed_file(
        tmp_path,
        "new/baseline/cite26n1.xml.gz",
        build_xml_document(record(1, abstract="new")),
    )
    for feed_name in ("old", "new"):
        load_abstracts(
            spark,
            f"{tmp_path}/{feed_name}",
            index := AbstractIndex(spark, f"{tmp_path}/index"),
        )
    assert_rows_equal(index.abstracts().drop("file_path"), [(1, "new"), (2, "from 9")])


def test_replacing_deletion_list_matches_full_rebuild(spark, tmp_path):
    tables = Tables(
        spark, write_tables(tmp_path / "tables", **generate_edge_case_tables(seed=4))
    )
    pmids = sorted(
        row.pmid for row in Corpus.resolve(tables.staged, None).versions.collect()
    )
    old_deletions = {*pmids[::3], 10**15}
    new_deletions = {*pmids[::4], 10**16}
    snapshot = MergedSnapshot(spark, f"{tmp_path}/merged")
    path = write_feed_file(tmp_path, "list.gz", "\n".join(map(str, new_deletions)))
    snapshot.merge(
        tables.staged, create_local_df(spark, zip(old_deletions), "pmid bigint")
    )
    with stopping(CommitLog, "append"):
        replace_deletion_list(snapshot, tables.staged, path)
    with pytest.raises(FileNotFoundError):
        replace_deletion_list(snapshot, tables.staged, f"{tmp_path}/missing.gz")
    assert_rows_equal(snapshot.deleted(), zip(old_deletions))

    changes_df = replace_deletion_list(snapshot, tables.staged, path)
    assert_rows_equal(
        changes_df,
        [
            (pmid, "removed" if pmid in new_deletions else "restored")
            for pmid in old_deletions ^ new_deletions
        ],
    )
    assert replace_deletion_list(snapshot, tables.staged, path).isEmpty()
    assert list(snapshot.layers().values())[1:] == [len(old_deletions ^ new_deletions)]
    rebuilt_corpus = Corpus.resolve(
        tables.staged, create_local_df(spark, zip(new_deletions), "pmid bigint")
    )
    assert_rows_equal(snapshot.deleted(), zip(new_deletions))
    assert_rows_equal(snapshot.versions(), rebuilt_corpus.versions)
    for name in SNAPSHOT_SCHEMAS:
        assert_rows_equal(snapshot.read(name), snapshot_table(rebuilt_corpus, name))


def test_empty_deletion_list_restores_citations_and_clears_tombstones_of_unstaged_pmids(
    spark, tmp_path
):
    staged = build_staged_tables(
        spark, info=[{"pmid": 1, "section_no": section} for section in (1, 3, 2)]
    )
    snapshot = MergedSnapshot(spark, f"{tmp_path}/merged")
    snapshot.merge(staged, create_local_df(spark, [(1,), (2,)], "pmid bigint"))
    replace_deletion_list(snapshot, staged, write_feed_file(tmp_path, "empty.gz", ""))
    snapshot.merge(build_staged_tables(spark, info=[{"pmid": 2, "section_no": 4}]))
    assert_rows_equal(
        snapshot.read("info").select("pmid", "section_no"), [(1, 3), (2, 4)]
    )


def test_rolled_back_section_is_excluded_until_merged_again(spark, tmp_path):
    staged = build_staged_tables(
        spark,
        info=[{"pmid": pmid, "section_no": n} for pmid in (1, 2) for n in (1, 2, 3)],
    )
    deletions_df, empty_df = (
        create_local_df(spark, rows, "pmid bigint") for rows in ([(1,)], [])
    )

    def open_snapshot() -> MergedSnapshot:
        return MergedSnapshot(spark, str(tmp_path))

    open_snapshot().merge(staged, deletions_df)
    # Section 2 holds no current versions, so rolling it back only updates metadata.
    open_snapshot().roll_back(staged, 2)
    open_snapshot().roll_back(staged, 3)
    open_snapshot().replace_deletions(staged, empty_df)
    assert_rows_equal(
        open_snapshot().read("info").select("pmid", "section_no"), [(1, 1), (2, 1)]
    )

    open_snapshot().merge(filter_sections(staged, col("section_no") == 2))
    assert open_snapshot().rolled_back() == {3}
    assert_rows_equal(
        open_snapshot().read("info").select("pmid", "section_no"), [(1, 2), (2, 2)]
    )
