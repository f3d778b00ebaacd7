"""Tests for lookup results and file pruning on stored snapshots."""

import pytest
from pyspark.sql.functions import col, concat, count, lit

from citeflow.cli import main
from citeflow.operators.corpus import Corpus
from citeflow.operators.versions import filter_sections
from citeflow.plans import queries, serving
from citeflow.plans.abstract_index import AbstractIndex
from citeflow.plans.merge import MergedSnapshot, PinnedSnapshot
from citeflow.plans.serving import (
    TABLES_BY_KEY_KIND,
    find_rows,
    index_snapshot,
    serve_lookups,
)
from citeflow.plans.snapshot import build_snapshot
from citeflow.schemas import STAGED_FIELDS
from citeflow.session import create_local_df
from citeflow.sql import get_equivalent_sql
from citeflow.storage.commits import CommitLog
from citeflow.storage.snapshots import Snapshot
from tests.support.builders import build_corpus
from tests.support.compare import assert_rows_equal
from tests.support.faults import stopping
from tests.support.settings import settings


def requests(spark, *pairs: tuple):
    return create_local_df(spark, pairs, "key_kind string, key_value string")


@pytest.fixture(scope="module")
def snapshot(spark, tmp_path_factory):
    """Build an indexed snapshot of 8,000 citations in eight partitions, with every text column set to PMC<pmid>."""

    def build_staged_table(table: str):
        text_columns = dict.fromkeys(STAGED_FIELDS[table], concat(lit("PMC"), "id"))
        return (
            spark.range(8_000)
            .selectExpr("id", "id AS line_id", "id AS pmid", "1 AS section_no")
            .withColumns(text_columns)
        )

    target = Snapshot(spark, str(tmp_path_factory.mktemp("snapshot")))
    return index_snapshot(
        build_snapshot(Corpus.resolve(build_staged_table, None), target)
    )


@pytest.fixture
def files_read(spark, monkeypatch):
    """Record Spark's numFiles scan metric per snapshot directory during lookups, with broadcast joins disabled."""
    file_counts = {}
    original_materialize = serving.materialize

    def spy_materialize(df):
        df.collect()
        scans = df._jdf.queryExecution().executedPlan().collectLeaves()
        for scan in map(scans.apply, range(scans.size())):
            if "parquet" in scan.nodeName() and "/snapshot" in (
                root := str(scan.relation().location().rootPaths())
            ):
                file_counts[root.split("/")[-2]] = (
                    scan.metrics().apply("numFiles").value()
                )
        return original_materialize(df)

    monkeypatch.setattr(serving, "materialize", spy_materialize)
    with settings(
        spark,
        {
            "spark.sql.autoBroadcastJoinThreshold": -1,
            "spark.sql.adaptive.enabled": False,
        },
    ):
        yield file_counts


def test_point_lookup_scans_one_file_per_indexed_column(spark, snapshot, files_read):
    lookup_keys = [
        (kind, "77" if kind in ("pmid", "pmcid") else "PMC77")
        for kind in TABLES_BY_KEY_KIND
    ]
    results_df = serve_lookups(snapshot, requests(spark, *lookup_keys))
    columns = [
        (kind, table) for kind, tables in TABLES_BY_KEY_KIND.items() for table in tables
    ]
    assert_rows_equal(
        results_df.select("key_kind", "table_name", "pmid"),
        [(*column, 77) for column in columns],
    )
    assert list(files_read.values()) == [1] * 11
    assert {
        len(snapshot.access_path(table, kind).rows.inputFiles())
        for kind, table in columns
    } == {8}


def test_large_batch_scans_only_required_key_ranges_and_tables(
    spark, snapshot, files_read
):
    results_df = serve_lookups(
        snapshot,
        requests(spark, *(("pmid", str(pmid)) for pmid in range(6_500, 9_000))),
    )
    assert results_df.agg(count("*"), count("pmid")).first() == (
        5 * 1_500 + 1_000,
        5 * 1_500,
    )
    assert files_read == dict.fromkeys(TABLES_BY_KEY_KIND["pmid"], 2)


@pytest.mark.parametrize(
    "column, key", [("pmcid", "5"), ("qual", "PMC5"), ("mesh_major", "PMC5")]
)
def test_find_rows_returns_typed_rows_for_any_key_column(spark, snapshot, column, key):
    keys_df = create_local_df(
        spark, [(key,), (key,), (None,), ("unknown",)], "key string"
    )
    assert_rows_equal(
        find_rows(snapshot, "mesh", column, keys_df), [(5, 5, *["PMC5"] * 4)]
    )


def test_lookup_results_match_before_during_and_after_indexing(spark, tmp_path):
    mesh = [{"pmid": 7, "mesh": "D1", "qual": "Q1"}] * 2 + [{"pmid": 8, "mesh": "D1"}]
    corpus = build_corpus(
        spark, mesh=mesh, types=[{"pmid": 8, "section_no": 2, "pub_type": "T1"}]
    )
    stored_snapshot = build_snapshot(corpus, Snapshot(spark, str(tmp_path)))
    mesh_values = ["", "D1", "", "Q1", ""]
    unmatched_keys = [
        ("pmid", " 8"),
        ("pmid", "9"),
        ("mesh", "d1"),
        ("pmcid", "PMC7"),
        ("alt", "x"),
    ]
    invalid_keys = [
        ("pmid", ""),
        ("mesh", None),
        (None, "7"),
        ("PMID", "7"),
        ("words", "D1"),
    ]
    requests_df = requests(
        spark,
        ("mesh", "D1"),
        ("mesh", "D1"),
        ("pmid", "008"),
        *unmatched_keys,
        *invalid_keys,
    )
    expected = [
        *[("mesh", "D1", "mesh", 7, mesh_values)] * 2,
        ("pmid", "008", "type", 8, ["T1"]),
    ]
    expected += [(*key, None, None, None) for key in unmatched_keys]
    assert_rows_equal(serve_lookups(stored_snapshot, requests_df), expected)
    with stopping(CommitLog, "append", at_call=3):
        index_snapshot(stored_snapshot)
    assert_rows_equal(serve_lookups(stored_snapshot, requests_df), expected)
    assert_rows_equal(
        serve_lookups(index_snapshot(stored_snapshot), requests_df), expected
    )
    assert (
        len(list(tmp_path.glob("*_by_*/2*"))) == 6 + 1
    ), "only the stopped index is written again"


def test_merged_snapshot_lookups_match_full_rebuild(spark, data_dir, duck):
    expected = duck.sql(get_equivalent_sql(queries.serve_snapshot_lookups))
    assert_rows_equal(
        queries.serve_merged_lookups(spark, data_dir).select(expected.columns),
        expected.fetchall(),
    )


def test_pinned_snapshot_is_isolated_from_later_commits(spark, tmp_path):
    mesh = [
        {"pmid": 7, "mesh": "D1"},
        {"pmid": 8, "mesh": "D1"},
        {"pmid": 7, "section_no": 2, "mesh": "D2"},
    ]
    staged = build_corpus(spark, mesh=mesh).staged
    merged = MergedSnapshot(spark, f"{tmp_path}/merged")
    with pytest.raises(FileNotFoundError):
        main(["sql", "--merged", merged.folder, "SELECT 1"], spark)
    merged.merge(
        filter_sections(staged, col("section_no") < 2),
        create_local_df(spark, [(8,)], "pmid bigint"),
    )
    pinned = PinnedSnapshot(merged)
    assert_rows_equal(
        merged.catch_up(staged, create_local_df(spark, [], "pmid bigint")),
        [(8, "restored")],
    )
    assert_rows_equal(
        find_rows(
            pinned, "mesh", "mesh", create_local_df(spark, [("D1",)], "key string")
        ).select("pmid"),
        [(7,)],
    )
    for command, *args in (
        ["lookup", "mesh", "mesh", "D1", "D2"],
        ["sql", "SELECT * FROM mesh"],
    ):
        main(
            [
                command,
                "--merged",
                merged.folder,
                "--output",
                f"{tmp_path}/{command}",
                *args,
            ],
            spark,
        )
        assert_rows_equal(
            spark.read.parquet(f"{tmp_path}/{command}").select("pmid", "mesh"),
            [(7, "D2"), (8, "D1")],
        )


def test_request_table_is_served_from_abstract_index(spark, tmp_path):
    index_dir, requests_dir, output_dir = (
        f"{tmp_path}/{name}" for name in ("index", "asked", "answers")
    )
    AbstractIndex(spark, index_dir).import_abstracts(
        create_local_df(spark, [(7, "text")], "pmid bigint, abstract string")
    )
    rows = [
        (1, "pmid", "007"),
        (1, "pmid", "007"),
        (2, "pmid", "8"),
        (3, "pmid", None),
        (4, "alt", "7"),
    ]
    create_local_df(
        spark, rows, "request_id bigint, key_kind string, key_value string"
    ).write.parquet(requests_dir)
    main(
        [
            "answer-abstracts",
            "--index",
            index_dir,
            "--requests",
            requests_dir,
            "--output",
            output_dir,
        ],
        spark,
    )
    assert_rows_equal(
        spark.read.parquet(output_dir), [(1, 7, "text"), (2, 8, None), (3, None, None)]
    )
