"""End-to-end tests on a two-file golden feed with hand-computed expected tables.

Cases by PMID: 101 has inline markup and every list type; 102 loses its abstract and headings in a revision; 103 is on
the deletion list; 104 has a deletion notice but is not on that list; 105 is revised by a record without an article;
106 is duplicated within one file; 107 has a non-numeric year; 108 is a regular revision.
"""

from pathlib import Path

import pytest

from citeflow.plans.abstract_index import (
    AbstractIndex,
    compare_abstract_sources,
    upsert_abstracts,
)
from citeflow.plans.publish import Deployment
from citeflow.plans.refresh import daily_refresh
from citeflow.sources.deletions import read_deleted_pmids
from citeflow.storage.staging import ParquetStaging, TextStaging
from tests.support.builders import write_feed_file
from tests.support.compare import assert_rows_equal

EXPECTED_SNAPSHOT = {
    "versions": [
        (101, 1, 11),
        (102, 2, None),
        (104, 1, None),
        (105, 1, None),
        (106, 2, 61),
        (107, 2, None),
        (108, 2, None),
    ],
    "info": [
        (
            101,
            1,
            "Alder",
            2021,
            "Journal A",
            "H2O in vivo & <i>",
            "AIM: One two three. Four.",
        ),
        (102, 2, "", 1998, "Journal B", "Final", None),
        (104, 1, "", None, "", "Étude", None),
        (105, 1, "", None, "", "Kept", None),
        (106, 2, "", 2019, "", "Copy 1", "First."),
        (106, 2, "", None, "", "Copy 2", "Second."),
        (107, 2, "", None, None, None, None),
        (108, 2, "", None, "", "After", "New."),
    ],
    "acc": [
        (101, "Trials", "NCT001"),
        (101, "Trials", "NCT002"),
        (101, "Trials", "nct003"),
        (101, "", "NCT001"),
        (108, "", "X8"),
    ],
    "mesh": [
        (101, 11, "D1", "N", "Q1", "Y"),
        (101, 11, "D1", "N", "Q2", None),
        (101, 11, "D2", "Y", None, None),
        (106, 61, "D6", "N", None, None),
        (107, None, "D7", "N", None, None),
    ],
    "ids": [
        (101, "PMC11.2"),
        (101, "10.1/a"),
        (106, "PMC61"),
        (106, "10.1/f"),
        (106, "PMC62"),
        (106, "10.1/f"),
        (107, "pmc77"),
        (107, "PMC78"),
    ],
    "type": [(101, "T1")],
}
EXPECTED_ABSTRACTS = {
    101: "AIM: One  two three. Four.",
    102: "Survives.",
    103: "Still indexed.",
    105: "Stray.",
    106: "Second.",
    108: "New.",
}


@pytest.fixture(scope="module")
def feed(tmp_path_factory) -> str:
    feed_dir = tmp_path_factory.mktemp("feed")
    golden_dir = Path(__file__).parent / "golden"
    write_feed_file(
        feed_dir,
        "baseline/cite25n0001.xml.gz",
        (golden_dir / "baseline.xml").read_text(encoding="utf-8"),
    )
    write_feed_file(
        feed_dir,
        "updatefiles/cite25n0002.xml.gz",
        (golden_dir / "update.xml").read_text(encoding="utf-8"),
    )
    write_feed_file(feed_dir, "deleted.gz", "103\n103\n555\n")
    return str(feed_dir)


@pytest.mark.parametrize("staging_format", [ParquetStaging, TextStaging])
def test_initial_load(spark, feed, tmp_path, staging_format):
    staging = staging_format(spark, f"{tmp_path}/staging")
    published_dir = f"{tmp_path}/published"
    assert daily_refresh(
        spark, feed, f"{feed}/deleted.gz", staging, published_dir, first_deployment=True
    ).published
    snapshot = Deployment(spark, published_dir).deployed()
    for name, rows in EXPECTED_SNAPSHOT.items():
        assert_rows_equal(snapshot.read(name), rows)
    expected_authors = [
        (101, 1, "2021", "", "", "", "Hub"),
        (101, 1, "2021", "Birch", "Bo", "B", "Lab 1"),
    ]
    assert_rows_equal(staging.read("authors").drop("line_id"), expected_authors)


def test_abstract_upsert_is_idempotent(spark, feed, tmp_path):
    for _ in range(2):
        result = upsert_abstracts(spark, feed, str(tmp_path))
        assert_rows_equal(
            AbstractIndex(spark, str(tmp_path)).abstracts().drop("file_path"),
            EXPECTED_ABSTRACTS.items(),
        )
        assert_rows_equal(
            result.report.drop("folder"),
            [(0, "cite25n0001.xml.gz", 4, 4), (1, "cite25n0002.xml.gz", 4, 8)],
        )


@pytest.mark.parametrize(
    ("start_index", "pmids", "totals"), [(1, [105, 106, 108], [(4,)]), (2, [], [])]
)
def test_abstract_upsert_skips_files_before_start_index(
    spark, feed, tmp_path, start_index, pmids, totals
):
    result = upsert_abstracts(spark, feed, str(tmp_path), start_index)
    abstracts_df = AbstractIndex(spark, str(tmp_path)).abstracts()
    assert_rows_equal(
        abstracts_df.drop("file_path"),
        [(pmid, EXPECTED_ABSTRACTS[pmid]) for pmid in pmids],
    )
    assert_rows_equal(result.report.select("running_total"), totals)


def test_reports_mismatches_between_abstract_index_and_snapshot(spark, feed):
    mismatches_df = compare_abstract_sources(
        spark, feed, read_deleted_pmids(spark, f"{feed}/deleted.gz")
    )
    expected_reasons = {
        101: "white_space",
        102: "empty_in_snapshot",
        103: "not_in_snapshot",
        105: "empty_in_snapshot",
        106: "other_text",
    }
    assert_rows_equal(mismatches_df.select("pmid", "reason"), expected_reasons.items())
