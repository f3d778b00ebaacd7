"""Tests that job results are unchanged when Spark repeatedly loses and recomputes shuffle output."""

from citeflow.analytics.queries import duplicate_citation_clusters
from citeflow.plans.extract import extract_sections
from citeflow.sources import xml_files
from citeflow.sources.feed import get_file_metadata
from citeflow.storage.staging import TextStaging
from tests.support.builders import build_xml_document, write_feed_file, record
from tests.support.compare import assert_rows_equal
from tests.support.faults import losing_shuffles


def test_iterative_job_tolerates_shuffle_loss(spark, sample_dir):
    with losing_shuffles(spark, every_seconds=0.15, times=30):
        actual = duplicate_citation_clusters(spark, sample_dir).collect()
    assert_rows_equal(actual, duplicate_citation_clusters(spark, sample_dir))


def test_repartitioned_file_preserves_rows_and_order_under_shuffle_loss(
    spark, tmp_path, monkeypatch
):
    xml = build_xml_document(*(record(pmid, headings="CAB") for pmid in range(300)))
    files = get_file_metadata(spark, [write_feed_file(tmp_path, "n1.xml.gz", xml)])
    staging = TextStaging(spark, f"{tmp_path}/out")
    monkeypatch.setattr(xml_files, "MAX_TASK_BYTES", 500)
    monkeypatch.setattr(xml_files, "RUN_LENGTH", 8)
    with losing_shuffles(spark, every_seconds=0.15, times=30):
        extract_sections(files, staging)
    rows = staging.read("mesh").orderBy("line_id").select("pmid", "mesh").collect()
    assert rows == [(pmid, code) for pmid in range(300) for code in "CAB"]
