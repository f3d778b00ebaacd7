"""Tests that compare record parsing and flattening with a brute-force reference implementation."""

from collections import Counter, defaultdict

import pytest

from citeflow.analytics.queries import deletion_audit
from citeflow.operators import queries
from citeflow.plans.queries import validate_records
from citeflow.schemas import STAGED_FIELDS
from citeflow.storage.outputs import read_table
from tests.support.brute_force import Record, number
from tests.support.builders import read_rows
from tests.support.compare import run_reference_sql, assert_rows_equal


@pytest.fixture(scope="session")
def records(data_dir) -> dict[int, Record]:
    return {
        record_id: Record(xml)
        for record_id, _, xml in read_rows(data_dir, "feed_records")
    }


@pytest.fixture(scope="session")
def valid(records) -> dict[int, Record]:
    return {
        record_id: record for record_id, record in records.items() if record.is_valid
    }


@pytest.mark.parametrize("table", STAGED_FIELDS)
def test_flattened_tables(table, spark, data_dir, valid):
    result_df = getattr(queries, f"extract_{table}")(spark, data_dir)
    assert result_df.columns == ["record_id", "pmid", *STAGED_FIELDS[table]]
    assert_rows_equal(
        result_df,
        [
            (record_id, record.pmid, *row)
            for record_id, record in valid.items()
            for row in record.rows(table)
        ],
    )


def test_resolved_year_and_source(spark, data_dir, valid):
    expected = [
        (record_id, record.pmid, *record.year()) for record_id, record in valid.items()
    ]
    assert_rows_equal(queries.resolve_year(spark, data_dir), expected)


def test_abstract_passages(spark, data_dir, valid):
    expected = [
        (record_id, position, record.pmid, label or None, text)
        for record_id, record in valid.items()
        for position, (label, text) in enumerate(record.passages(), start=1)
    ]
    assert_rows_equal(queries.abstract_passages(spark, data_dir), expected)


def test_verbatim_abstracts(spark, data_dir, records):
    expected = [
        (record_id, record.pmid, text)
        for record_id, record in records.items()
        if (text := record.verbatim_abstract())
    ]
    assert_rows_equal(queries.verbatim_abstracts(spark, data_dir), expected)


def test_validation_statuses_and_quarantine_table(spark, data_dir, records, tmp_path):
    statuses_df = validate_records(spark, data_dir, str(tmp_path))
    assert_rows_equal(
        statuses_df,
        [
            (record_id, record.status, record.pmid)
            for record_id, record in records.items()
        ],
    )
    raw_rows = read_rows(data_dir, "feed_records")
    rejected_rows = [
        (record_id, records[record_id].status, xml)
        for record_id, _, xml in raw_rows
        if not records[record_id].is_valid
    ]
    assert_rows_equal(read_table(spark, str(tmp_path)), rejected_rows)


def test_xml_path_counts(spark, data_dir, records):
    counts_by_path = defaultdict(list)
    for root in (record.root for record in records.values() if record.root):
        for path, count in Counter(
            [root.name, *(f"{root.name}/{path}" for path, _ in root.below)]
        ).items():
            counts_by_path[path].append(count)
    expected = [
        (path, sum(counts), len(counts), max(counts))
        for path, counts in counts_by_path.items()
    ]
    assert_rows_equal(queries.xml_path_census(spark, data_dir), expected)


def test_deletion_audit(spark, data_dir, duck, records):
    notices = [
        record.root
        for record in records.values()
        if record.root and record.root.name == "DeleteCitation"
    ]
    notice_pmids = {
        number(node.clean) for notice in notices for node in notice.all("PMID")
    } - {None}
    deleted_pmids = {pmid for (pmid,) in run_reference_sql(duck, "FROM deleted")}
    version_counts = Counter(
        pmid for (pmid,) in run_reference_sql(duck, "SELECT pmid FROM all_versions")
    )
    stored_abstracts = dict(read_rows(data_dir, "abstract_store"))
    expected = [
        (
            pmid,
            pmid in deleted_pmids,
            pmid in notice_pmids,
            version_counts[pmid],
            pmid in version_counts and pmid not in deleted_pmids,
            pmid in stored_abstracts,
        )
        for pmid in deleted_pmids | notice_pmids
    ]
    assert_rows_equal(deletion_audit(spark, data_dir), expected)
