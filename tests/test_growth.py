"""Scalability tests: driver load, task size and shuffles must stay bounded as input grows. All names are synthetic."""

import re
from collections import Counter

import pytest
from pyspark.sql.functions import col, input_file_name, spark_partition_id

from citeflow.analytics.communities import research_communities
from citeflow.analytics.disambiguation import disambiguate_authors
from citeflow.analytics.network import Network, author_centrality
from citeflow.analytics.quality import staging_integrity
from citeflow.operators.snapshot import snapshot_table
from citeflow.plans.snapshot import build_snapshot
from citeflow.schemas import SNAPSHOT_SCHEMAS
from citeflow.storage.snapshots import Snapshot
from tests.support.builders import build_corpus, build_staged_tables
from tests.support.compare import assert_rows_equal
from tests.support.settings import settings
from tests.support.writes import get_final_plan, n_broadcasts, watching_writes


@pytest.fixture(scope="module")
def network(spark):
    papers = [range(6), range(5, 9), (8, 9), (9, 10, 11), (0, 11)]
    rows = [
        {"pmid": pmid, "last_name": str(author)}
        for pmid, authors in enumerate(papers)
        for author in authors
    ]
    return Network.of(build_corpus(spark, authors=rows))


@pytest.mark.parametrize("largest_listed", [3, 400])
def test_centrality_does_not_broadcast_edges_or_scores(network, largest_listed):
    centrality_df = author_centrality(
        network, iterations=2, largest_listed=largest_listed
    )
    assert n_broadcasts(centrality_df) == 0
    assert sum(row.score for row in centrality_df.collect()) == pytest.approx(1)


def test_snapshot_build_does_not_broadcast_versions(spark, tmp_path):
    tables = {name: [{"pmid": 7}] for name in ("info", "mesh", "types", "accessions")}
    with watching_writes(n_broadcasts, "part") as broadcast_counts:
        build_snapshot(build_corpus(spark, **tables), Snapshot(spark, str(tmp_path)))
    assert broadcast_counts == [0] * 5


def test_snapshot_build_shuffles_each_table_once(spark, tmp_path):
    tables = {name: [{"pmid": 7}] for name in ("info", "mesh", "types", "accessions")}
    corpus = build_corpus(spark, ids=[{"pmid": 7, "doi": "10.0/7"}], **tables)
    with watching_writes(
        lambda df: get_final_plan(df).count("Exchange"), "part"
    ) as shuffle_counts:
        build_snapshot(corpus, Snapshot(spark, str(tmp_path)))
    assert shuffle_counts == [2] * 5, "the staged rows and the version list"


def test_snapshot_build_splits_hot_pmid_and_preserves_edge_case_rows(
    spark, tmp_path, monkeypatch
):
    for name in ("PIECE_PMIDS", "TASK_ROWS", "TASK_TEXT_ROWS"):
        monkeypatch.setattr(f"citeflow.storage.snapshots.{name}", 300, raising=False)
    versions = [(pmid, 1) for pmid in range(-5, 1_200)] + [(7, 2), (7, 2), (None, 1)]
    ids = [
        {"pmid": pmid, "section_no": section, "pmc": f"PMC{section}"}
        for pmid, section in versions
    ]
    mesh = [
        *ids,
        *ids[:9],
        {"pmid": 9_999},
        {"pmid": 8, "section_no": None},
        {"pmid": 8, "mesh": None},
    ]
    mesh += [{"pmid": 600, "mesh": f"D{n}"} for n in range(2_000)]
    corpus = build_corpus(
        spark, ids=ids, mesh=mesh, info=[*ids, {"pmid": 8, "title": None}]
    )
    snapshot = build_snapshot(corpus, Snapshot(spark, str(tmp_path)))
    for name in SNAPSHOT_SCHEMAS:
        df, partition_expr = snapshot.access_path(name, "pmid")
        assert_rows_equal(
            df.filter(col("part") == partition_expr).drop("part"),
            snapshot_table(corpus, name),
        )
    assert (
        max(
            row["count"]
            for row in snapshot.read("mesh")
            .groupBy(input_file_name())
            .count()
            .collect()
        )
        < 400
    )


@pytest.mark.parametrize("n_copies", [3, 500])
def test_duplicate_check_scales_partitions_with_row_count(spark, monkeypatch, n_copies):
    monkeypatch.setattr("citeflow.analytics.quality.ROWS_PER_TASK", 10, raising=False)
    n_tasks = 60 + spark.sparkContext.defaultParallelism
    n_unique = 10 * n_tasks - n_copies
    mesh = [{"pmid": None, "qual": None}] * n_copies + [
        {"pmid": pmid} for pmid in range(n_unique)
    ]
    report_df = staging_integrity(
        build_staged_tables(spark, mesh=mesh, ids=[{"pmid": 0}])
    )
    partition_counts = re.findall(
        r"Exchange hashpartitioning\(.*\bqual_major#.*, (\d+)\)",
        get_final_plan(report_df),
    )
    assert partition_counts == [str(n_tasks)] * (
        2 if n_copies > 10 else 1
    ), "many copies are first counted apart"
    expected = ("mesh", 1, 10 * n_tasks, n_copies, n_copies, n_unique - 1, n_copies - 1)
    assert_rows_equal(report_df, [expected, ("ids", 1, 1, 0, 0, 1, 0)])


def test_community_merge_iterations_do_not_broadcast(network):
    with watching_writes(n_broadcasts) as broadcast_counts:
        communities_df = research_communities(network, block=2)
    assert set(broadcast_counts) == {0} and n_broadcasts(communities_df) == 0
    assert communities_df.count() == 12


def test_disambiguation_only_weights_features_shared_by_same_name_mentions(spark):
    """Two authors co-author one small and one large paper. Every other author name appears only once."""
    authors = [
        {"pmid": pmid, "last_name": name}
        for pmid in (1, 2)
        for name in ("Alder", "Birch")
    ]
    authors += [
        {"pmid": 2, "last_name": f"Once{n}", "affiliation": "Cedar Institute"}
        for n in range(150)
    ]
    with watching_writes(
        lambda df: df.count(), "node", "clue", "weight"
    ) as feature_counts:
        assert disambiguate_authors(
            build_corpus(spark, authors=authors)
        ).count() == len(authors)
    assert max(feature_counts) == 4, "each of the two has the other on both papers"


def test_index_write_splits_hot_key_across_tasks(spark, tmp_path, monkeypatch):
    def get_max_partition_size(df) -> int:
        return max(Counter(df.select(spark_partition_id()).collect()).values())

    monkeypatch.setattr("citeflow.storage.snapshots.PIECE_PMIDS", 200, raising=False)
    monkeypatch.setattr("citeflow.storage.snapshots.PIECE_ROWS", 200, raising=False)
    corpus = build_corpus(
        spark, mesh=[{"pmid": pmid, "mesh": "D1"} for pmid in range(2_000)]
    )
    with settings(spark, {"spark.sql.adaptive.coalescePartitions.enabled": False}):
        snapshot = build_snapshot(corpus, Snapshot(spark, str(tmp_path)))
        with watching_writes(get_max_partition_size, "part") as max_partition_sizes:
            snapshot.write_index("mesh", "mesh")
    assert max(max_partition_sizes) < 700
    assert len(list(tmp_path.glob("mesh/*/part=*/*.parquet"))) > len(
        list(tmp_path.glob("mesh/*/part=*"))
    )
    for column in ("pmid", "mesh"):
        df, partition_expr = snapshot.access_path("mesh", column)
        assert_rows_equal(
            df.filter(col("part") == partition_expr).select("pmid"), zip(range(2_000))
        )
