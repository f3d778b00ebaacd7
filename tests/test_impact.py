"""Test that citation and correction links resolve versions as a refresh does. The records and DOIs are synthetic."""

from citeflow.analytics.corrections import correction_links
from citeflow.analytics.impact import citation_links, journal_impact
from citeflow.session import create_local_df
from tests.support.builders import (
    PROLOG,
    build_xml_document,
    write_feed_file,
    record,
    build_staged_tables,
)
from tests.support.compare import assert_rows_equal


def make_citing_record(pmid: int, *cited_pmids: int) -> str:
    """Return the XML for a record in journal J. Its own DOI and the DOIs it cites have the form DOI/<pmid>."""
    id_lists = [
        f'<ArticleIdList><ArticleId IdType="doi">DOI/{suffix}</ArticleId></ArticleIdList>'
        for suffix in (pmid, *cited_pmids)
    ]
    references_xml = "".join(
        f"<Reference>{id_list}</Reference>" for id_list in id_lists[1:]
    )
    record_xml = record(pmid).replace(
        "<Article>", "<Article><Journal><Title>J</Title></Journal>"
    )
    return record_xml.replace(
        "</PubmedData>",
        f"{id_lists[0]}<ReferenceList>{references_xml}</ReferenceList></PubmedData>",
    )


def test_citation_links_use_only_current_records_from_valid_files(spark, tmp_path):
    rows = [
        {"pmid": 1, "doi": "doi/1", "journal": "Old"},
        {"pmid": 5, "section_no": 9, "journal": "Old"},
    ]
    staged = build_staged_tables(spark, ids=rows, info=rows)
    deleted_df = create_local_df(spark, [(6,)], "pmid bigint")
    write_feed_file(
        tmp_path,
        "updatefiles/n2.xml.gz",
        build_xml_document(
            make_citing_record(2, 1, 3),
            make_citing_record(3, 1, 99),
            make_citing_record(5, 1),
            make_citing_record(6, 1),
        ),
    )
    write_feed_file(
        tmp_path, "updatefiles/n3.xml.gz", build_xml_document(make_citing_record(2, 3))
    )
    write_feed_file(
        tmp_path,
        "updatefiles/n4.xml.gz",
        PROLOG + make_citing_record(4, 1) + make_citing_record(3),
    )

    expected_links = [(2, "doi/3", 3, 1), (3, "doi/1", 1, 1), (3, "doi/99", None, 0)]
    assert_rows_equal(citation_links(str(tmp_path), staged, deleted_df), expected_links)
    assert_rows_equal(
        journal_impact(str(tmp_path), staged, deleted_df),
        [("J", 2, 1, 1, 0.5), ("Old", 2, 1, 1, 0.5)],
    )


def make_correction_record(
    pmid: int, targets: dict, trials: tuple[str, ...] = ()
) -> str:
    links = (
        f"<CommentsCorrections{attrs}><PMID>{target}</PMID></CommentsCorrections>"
        for target, attrs in targets.items()
    )
    corrections_xml = (
        f"<CommentsCorrectionsList>{''.join(links)}</CommentsCorrectionsList>"
    )
    return record(pmid, accessions=trials).replace(
        "</MedlineCitation>", f"{corrections_xml}</MedlineCitation>"
    )


def test_correction_links_include_target_status_and_trials_from_both_records(
    spark, tmp_path
):
    trials = [(1, 1, "NCT9"), (1, 2, "NCT3"), (1, 2, "NCT1"), (6, 1, "NCT6")]
    staged = build_staged_tables(
        spark,
        accessions=[
            {"pmid": pmid, "section_no": n, "acc": acc} for pmid, n, acc in trials
        ],
    )
    retraction_attr = ' RefType="RetractionOf"'
    deleted_df = create_local_df(spark, [(6,), (6,), (7,)], "pmid bigint")
    targets = {
        1: retraction_attr,
        " 01 ": retraction_attr,
        2: "",
        3: "",
        6: "",
        7: "",
        8: ' RefType="x"',
        "9x": "",
        "": "",
    }
    write_feed_file(
        tmp_path,
        "updatefiles/n3.xml.gz",
        build_xml_document(
            make_correction_record(2, {4: ""}), make_correction_record(6, {1: ""})
        ),
    )
    write_feed_file(
        tmp_path,
        "updatefiles/n4.xml.gz",
        build_xml_document(
            make_correction_record(2, targets, ("NCT3",)),
            make_correction_record(3, {8: ""}),
        ),
    )
    expected = [
        (2, "RetractionOf", 1, "current", ["NCT1", "NCT3"]),
        (2, "", 3, "current", ["NCT3"]),
    ]
    expected += [
        (2, "", 6, "deleted", ["NCT3"]),
        (2, "", 7, "deleted", ["NCT3"]),
        (2, "x", 8, "unknown", ["NCT3"]),
    ]
    assert_rows_equal(
        correction_links(str(tmp_path), staged, deleted_df),
        [*expected, (3, "", 8, "unknown", [])],
    )
