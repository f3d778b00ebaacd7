"""Test that the file scan matches a whole-document parser across XML layouts and types of corruption.

All input files are synthetic, and many are intentionally corrupted.
"""

import gzip
import random
from collections import Counter

import pytest

from citeflow.plans.quarantine import quarantine_files
from citeflow.sources import xml_files, xml_source
from citeflow.sources.feed import get_file_metadata, list_feed_files
from citeflow.sources.manifest import find_missing_sections
from citeflow.sources.xml_files import FeedScan, scan_citations, scan_files
from citeflow.storage.files import FileSystem
from tests.support.brute_force import parse
from tests.support.builders import (
    EPILOG,
    PROLOG,
    build_xml_document,
    write_feed_file,
    record,
)
from tests.support.compare import assert_rows_equal
from tests.support.settings import settings

A, B = record(1, "a"), record(2, "b")
GZIPPED_DOCUMENT = gzip.compress(build_xml_document(A, B).encode())
ROOT_START_TAG = "<PubmedArticleSet>"

WELL_FORMED_CASES = {
    "regular": (build_xml_document(A, B), ["a", "b"]),
    "no_records": (build_xml_document(), []),
    "empty_root": ("<PubmedArticleSet/>", []),
    "other_root": (f"<Set>{A}{B}</Set>", ["a", "b"]),
    "record_as_root": (A.strip(), ["a"]),
    "wrapped": (build_xml_document(A, f"<Batch>{B}{A}</Batch>"), ["a", "b", "a"]),
    "commented_out": (build_xml_document(A, f"<!-- {B}{B}{B} -->", A), ["a", "a"]),
    "root_tags_in_comments": (
        build_xml_document(A, f"<!-- {ROOT_START_TAG} -->", B, f"<!-- {EPILOG} -->", A),
        ["a", "b", "a"],
    ),
    "end_tag_in_cdata": (
        build_xml_document(A, record(3, "<![CDATA[</PubmedArticle>]]>")),
        ["a", "</PubmedArticle>"],
    ),
    "spaced_end_tag": (
        build_xml_document(A.replace("</PubmedArticle>", "</PubmedArticle\n>"), B),
        ["a", "b"],
    ),
    "empty_record": (build_xml_document(A, "<PubmedArticle/>"), ["a", None]),
    "declared_entity": (
        f'<!DOCTYPE x [<!ENTITY e "c">]>{ROOT_START_TAG}{A}{record(3, "&e;")}{EPILOG}',
        ["a", "c"],
    ),
    "prefix_on_root": (
        f'<PubmedArticleSet xmlns:m="urn:m">{A}{record(3, "<m:i>c</m:i>")}{EPILOG}',
        ["a", "c"],
    ),
    "byte_order_mark": ("\N{ZERO WIDTH NO-BREAK SPACE}" + build_xml_document(A), ["a"]),
    "latin_1": (
        gzip.compress(
            build_xml_document(A, record(3, "é"))
            .replace("utf-8", "latin1")
            .encode("latin-1")
        ),
        ["a", "é"],
    ),
    "two_members": (
        gzip.compress((PROLOG + A).encode()) + gzip.compress((B + EPILOG).encode()),
        ["a", "b"],
    ),
}
MALFORMED_CASES = {
    "no_text": "",
    "error_page": "<html><hr>Busy</html>\n",
    "cut_in_record": PROLOG + A + B[:40],
    "cut_before_end_tag": PROLOG + A + B.removesuffix("</PubmedArticle>\n"),
    "cut_after_end_tag": PROLOG + A + B.strip(),
    "cut_after_citation": PROLOG + A + B.partition("<PubmedData>")[0],
    "inline_mismatch": build_xml_document(A, record(3, "<i>é</b>"), B),
    "bare_ampersand": build_xml_document(record(3, "x & y"), B),
    "unknown_entity": build_xml_document(A, record(3, "&nbsp;")),
    "between_records": build_xml_document(A, "<Open>", B),
    "after_the_root": build_xml_document(A) + B,
    "stray_end_tag": build_xml_document(A) + "</PubmedArticle>",
    "cut_with_byte_order_mark": "\N{ZERO WIDTH NO-BREAK SPACE}" + PROLOG + A,
    "undeclared_prefix": f'<PubmedArticleSet xmlns:m="urn:m">{A}{record(3, "<n:i>c</n:i>")}{EPILOG}',
    "two_documents": build_xml_document(A) + build_xml_document(B),
    "unknown_encoding": build_xml_document(A).replace("utf-8", "made-up"),
}
CORRUPT_GZIP_CASES = {
    "zero_bytes": b"",
    "not_gzip": build_xml_document(A).encode(),
    "cut_archive": GZIPPED_DOCUMENT[:-30],
    "cut_checksum": GZIPPED_DOCUMENT[:-6],
    "wrong_checksum": GZIPPED_DOCUMENT[:-8] + b"\0" * 8,
    "invalid_utf_8": gzip.compress(
        build_xml_document(A, record(3, "é")).encode("latin-1")
    ),
}


def collect_titles_by_file(scan: FeedScan) -> dict[str, list]:
    titles_by_file = {file.name.split(".")[0]: [] for file in scan.sound}
    for row in scan.records().orderBy("ordinal").collect():
        file_titles = titles_by_file[row.file_path.split("/")[1].split(".")[0]]
        assert row.ordinal == len(file_titles)
        file_titles.append(row.article_title)
    return titles_by_file


@pytest.fixture(params=["whole", "in pieces", "through Hadoop"])
def any_way(request, monkeypatch):
    """Parametrize the read mode: whole file, chunked (very large files), or Hadoop (storage Arrow cannot open)."""
    if request.param == "in pieces":
        monkeypatch.setattr(xml_files, "MAX_TASK_BYTES", 140)
    if request.param == "through Hadoop":
        monkeypatch.setattr(xml_files, "is_reachable", lambda _uri: False)


def test_reads_valid_files_and_quarantines_invalid_files(spark, tmp_path, any_way):
    contents = {
        **{name: content for name, (content, _) in WELL_FORMED_CASES.items()},
        **MALFORMED_CASES,
        **CORRUPT_GZIP_CASES,
    }
    files = get_file_metadata(
        spark,
        [
            write_feed_file(tmp_path, f"{name}.xml.gz", content)
            for name, content in contents.items()
        ],
    )
    with scan_files(spark, files, ["article_title"]) as scan:
        assert collect_titles_by_file(scan) == {
            name: titles for name, (_, titles) in WELL_FORMED_CASES.items()
        }
        assert all(scan.quarantined.values())


def test_quarantine_report_has_exact_uncompressed_sizes(spark, tmp_path, any_way):
    for name, content in {
        "sound": build_xml_document(A),
        **MALFORMED_CASES,
        "zero_bytes": b"",
    }.items():
        write_feed_file(tmp_path, f"baseline/{name}.gz", content)
    report_df = quarantine_files(
        spark, list_feed_files(spark, str(tmp_path)), f"{tmp_path}/report"
    )
    expected = [
        (f"baseline/{name}.gz", len(text.encode()))
        for name, text in {**MALFORMED_CASES, "zero_bytes": ""}.items()
    ]
    assert_rows_equal(report_df.drop("error"), expected)


def test_each_file_is_opened_and_decompressed_once(spark, tmp_path, monkeypatch):
    large_xml = build_xml_document(
        *(record(n, f"<m:i>{n**9:x}</m:i>") for n in range(900))
    )
    large_cases = {
        "large": large_xml.replace(
            ROOT_START_TAG, '<PubmedArticleSet xmlns:m="urn:m">'
        ),
        "large_and_bad": large_xml,
    }
    contents = {
        **{name: content for name, (content, _) in WELL_FORMED_CASES.items()},
        **MALFORMED_CASES,
        **CORRUPT_GZIP_CASES,
        **large_cases,
    }
    files = get_file_metadata(
        spark,
        [
            write_feed_file(tmp_path, f"é %41/{name}.gz", content)
            for name, content in contents.items()
        ],
    )
    original_open_text = xml_source._open_text
    read_log_path = tmp_path / "reads"

    def open_text_spy(uri: str, *args: int):
        with read_log_path.open("a") as log:
            log.write(f"{uri}\n")
        return original_open_text(uri, *args)

    monkeypatch.setattr(xml_source, "_open_text", open_text_spy)
    monkeypatch.setattr(xml_files, "MAX_TASK_BYTES", 5_000)
    report_df = quarantine_files(spark.newSession(), files, f"{tmp_path}/report")
    assert report_df.count() == len(MALFORMED_CASES) + len(CORRUPT_GZIP_CASES) + 1
    assert Counter(read_log_path.read_text().splitlines()) == Counter(
        file.uri for file in files
    )


def test_uncompressed_file_splits_yield_each_chunk_once_for_any_boundary(tmp_path):
    xml_bytes = build_xml_document(A, B).encode()
    uri = (tmp_path / "plain.xml").as_uri()
    for content in (xml_bytes, xml_bytes.rpartition(b"\n</")[0]):
        write_feed_file(tmp_path, "plain.xml", content)
        for split_offset in range(1, len(content)):
            splits = [
                xml_source.FileSplit(uri, 0, split_offset),
                xml_source.FileSplit(uri, split_offset),
            ]
            chunks = [
                chunk
                for split in splits
                for _, (chunk, *_) in xml_source._iter_pieces(split)
            ]
            assert len(chunks) == 3 and b"".join(chunks) == content


def test_scan_matches_whole_document_parser_on_fuzzed_input(
    spark, tmp_path, monkeypatch, any_way
):
    monkeypatch.setattr(xml_files, "MIN_TASK_BYTES", 500)
    rng = random.Random(5)
    fragments = [
        "<!--",
        "-->",
        "<![CDATA[",
        "]]>",
        "<X>",
        "</X>",
        "&",
        ROOT_START_TAG,
        EPILOG,
        "<PubmedArticle/>",
        "text",
        A,
        A,
        B,
    ]
    documents = {
        f"f{n}": build_xml_document(*rng.choices(fragments, k=rng.randrange(1, 7)))
        for n in range(250)
    }
    files = get_file_metadata(
        spark,
        [
            write_feed_file(tmp_path, f"{name}.xml.gz", text)
            for name, text in documents.items()
        ],
    )
    expected = {
        name: [
            node.value(".*/ArticleTitle") or None
            for node in root.all("(.*/)?PubmedArticle")
        ]
        for name, text in documents.items()
        if (root := parse(text))
    }
    with scan_files(spark, files, ["article_title"]) as scan:
        assert collect_titles_by_file(scan) == expected


def test_external_entities_are_never_fetched(spark, tmp_path):
    secret_path = write_feed_file(tmp_path, "secret.txt", "private")
    text = f'<!DOCTYPE x [<!ENTITY e SYSTEM "file://{secret_path}">]>{ROOT_START_TAG}{record(1, "&e;")}{EPILOG}'
    with scan_files(
        spark,
        get_file_metadata(spark, [write_feed_file(tmp_path, "a.xml.gz", text)]),
        ["article_title"],
    ) as scan:
        assert not scan.sound


def test_large_files_are_parsed_in_parallel_and_preserve_record_order(
    spark, tmp_path, monkeypatch
):
    titles = [f"t{n}" for n in range(600)]
    text = build_xml_document(*(record(1, title) for title in titles))
    namespaced_text = text.replace(
        ROOT_START_TAG, '<PubmedArticleSet xmlns:m="urn:m">'
    ).replace("t300", "<m:i>t300</m:i>")
    contents = {
        "packed.xml.gz": namespaced_text,
        "plain.xml": text,
        "torn.xml": text.replace("t500", "&"),
    }
    files = get_file_metadata(
        spark,
        [
            write_feed_file(tmp_path, name, content)
            for name, content in contents.items()
        ],
    )
    monkeypatch.setattr(xml_files, "MAX_TASK_BYTES", 100)
    monkeypatch.setattr(xml_files, "RUN_LENGTH", 16)
    small_splits = settings(spark, {"spark.sql.files.maxPartitionBytes": 20_000})
    with small_splits, scan_files(spark, files, ["article_title"]) as scan:
        assert collect_titles_by_file(scan) == {"packed": titles, "plain": titles}
        assert [error[-13:] for error in scan.quarantined.values()] == ["at record 501"]
        partition_counts_df = (
            scan.records()
            .selectExpr("file_path", "spark_partition_id()")
            .distinct()
            .groupBy("file_path")
            .count()
        )
        assert all(count > 4 for _, count in partition_counts_df.collect())


def test_validated_records_are_materialized_and_cleaned_up_on_exit(spark, tmp_path):
    with scan_files(
        spark,
        get_file_metadata(
            spark, [write_feed_file(tmp_path, "a.xml.gz", GZIPPED_DOCUMENT)]
        ),
        ["article_title"],
    ) as scan:
        write_feed_file(tmp_path, "a.xml.gz", CORRUPT_GZIP_CASES["cut_archive"])
        spark.catalog.clearCache()
        assert collect_titles_by_file(scan) == {"a": ["a", "b"]}
        staged_files = scan.records().inputFiles()
    assert staged_files and not any(map(FileSystem(spark).exists, staged_files))


def test_lists_citations_and_finds_missing_sections(spark, tmp_path):
    write_feed_file(
        tmp_path,
        "baseline/cite25n0002.xml.gz",
        build_xml_document("<PubmedArticle></PubmedArticle>", "<Book/>", record(" 7 ")),
    )
    write_feed_file(
        tmp_path, "updatefiles/cite25n0004.xml.gz", MALFORMED_CASES["cut_in_record"]
    )
    write_feed_file(
        tmp_path, "updatefiles/cite25n0005.xml", build_xml_document(record("x"))
    )
    assert_rows_equal(
        scan_citations(spark, str(tmp_path)).drop("folder"),
        [
            ("cite25n0002.xml.gz", 0, 2, "", False, False),
            ("cite25n0002.xml.gz", 1, 2, "7", True, True),
            ("cite25n0005.xml", 0, 5, "x", True, True),
        ],
    )
    assert_rows_equal(
        find_missing_sections(spark, str(tmp_path), {6}), [(1, 1, 1, 0), (3, 5, 3, 1)]
    )


def test_missing_feed_directory_raises_file_not_found(spark, tmp_path):
    with pytest.raises(FileNotFoundError):
        list_feed_files(spark, f"{tmp_path}/nowhere")
