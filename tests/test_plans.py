"""Tests for physical plan properties that do not affect results but matter for performance at scale."""

import re
from itertools import pairwise

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, lit, md5, when

from citeflow.analytics.queries import journal_year_counts
from citeflow.analytics.vocabulary import tag_heading_mentions
from citeflow.operators import queries
from citeflow.operators.corpus import Corpus
from citeflow.operators.lookup import lookup
from citeflow.operators.skew import skew_join
from citeflow.operators.versions import filter_current_rows, get_latest_versions
from citeflow.plans import export
from citeflow.plans.queries import export_trial_abstracts
from citeflow.session import create_local_df
from citeflow.sources.tables import Tables
from citeflow.storage.keyed import KeyedTables
from citeflow.storage.snapshots import Snapshot, write_for_lookups
from tests.support.builders import build_corpus, build_staged_tables
from tests.support.compare import assert_rows_equal
from tests.support.settings import settings

NO_BROADCAST_CONF = {"spark.sql.autoBroadcastJoinThreshold": -1}
SKEW_JOIN_CONF = {
    **NO_BROADCAST_CONF,
    "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": 1_000,
    "spark.sql.adaptive.advisoryPartitionSizeInBytes": 1_000,
    "spark.sql.shuffle.partitions": 32,
}


@pytest.fixture
def plan_of(capsys):
    def explain(df, mode: str = "simple") -> str:
        df.explain(mode)
        return capsys.readouterr().out.split("== Initial Plan ==")[0]

    return explain


@pytest.fixture
def hot_ids(spark):
    """Return skewed staged ID rows in which one PMID accounts for a third of the rows."""
    pmid = when(col("id") % 3 == 0, 0).otherwise(col("id") % 500)
    columns = {
        "pmid": pmid,
        "section_no": lit(1),
        "line_id": col("id"),
        "pmc": md5(col("id").cast("string")),
    }
    return spark.range(0, 60_000, numPartitions=8).withColumns(columns)


@pytest.mark.parametrize(
    "query",
    [queries.extract_info, queries.extract_accessions, queries.verbatim_abstracts],
)
def test_records_are_parsed_once_and_flattened_without_shuffle(
    query, spark, sample_dir, plan_of
):
    downstream_plan, *upstream_plans = plan_of(query(spark, sample_dir)).split(
        "MapInArrow"
    )
    assert len(upstream_plans) == 1
    assert "Exchange" not in downstream_plan and "Python" not in downstream_plan


def test_report_avoids_text_column_shuffles_and_redundant_exchanges(
    spark, sample_dir, plan_of
):
    with settings(spark, NO_BROADCAST_CONF):
        plan = plan_of(journal_year_counts(spark, sample_dir), "formatted")
    exchange_inputs = re.findall(r"\) Exchange\nInput (.*)", plan)
    assert not any(re.search(r"\babstract#", columns) for columns in exchange_inputs)
    assert "title" not in plan
    assert (
        len(exchange_inputs) == 5
    ), "info, ids, deletions, the version list and the counts"


def test_version_list_join_splits_skewed_partition(spark, hot_ids, plan_of):
    with settings(spark, SKEW_JOIN_CONF):
        result_df = filter_current_rows(hot_ids, get_latest_versions(hot_ids)).agg(
            count("*"), F.max("pmc")
        )
        assert result_df.collect()[0][0] == 60_000
    assert "skew=true" in plan_of(result_df)


def test_skew_join_splits_hot_key_between_aggregations_on_join_key(
    spark, hot_ids, plan_of
):
    counts_df = hot_ids.groupBy("pmid").count()
    with settings(spark, SKEW_JOIN_CONF):
        plain_join_df, skew_join_df = (
            joined_df.groupBy("pmid").agg(F.max("pmc"), F.sum("count"))
            for joined_df in (
                hot_ids.join(counts_df, "pmid"),
                skew_join(hot_ids, counts_df, "pmid"),
            )
        )
        assert sorted(plain_join_df.collect()) == sorted(skew_join_df.collect())
    assert "skew=true" in plan_of(skew_join_df)
    assert "skew=true" not in plan_of(
        plain_join_df
    ), "Spark now splits this by itself, so skew_join can go"


def test_small_lookup_pushes_filter_down_to_sorted_file(spark, tmp_path, plan_of):
    ids_df = spark.range(999, -1, -1, numPartitions=1).select(
        col("id").alias("pmid"), F.hex("id").alias("alt")
    )
    write_for_lookups(ids_df, f"{tmp_path}/ids")
    assert pq.read_table(f"{tmp_path}/ids")["pmid"].to_pylist() == list(range(1_000))
    matched_df = lookup(spark.read.parquet(f"{tmp_path}/ids"), "alt", ["FF", "none"])
    assert [row.pmid for row in matched_df.collect()] == [255]
    assert "PushedFilters: [In(alt" in plan_of(matched_df)


def assert_semi_join_before_shuffle(plan: str, column: str) -> None:
    """Assert that every scan of ``column`` feeds a broadcast semi join before any shuffle or sort."""
    ancestors, scan_count = [], 0
    for line in plan.splitlines():
        depth = re.match(r"[ :+|-]*", line).end()
        ancestors = [
            *((level, node) for level, node in ancestors if level < depth),
            (depth, line),
        ]
        if re.search(rf"FileScan parquet \[[^]]*\b{column}#", line):
            scan_count += 1
            nearest_operator = next(
                node
                for _, node in reversed(ancestors)
                if re.search("Exchange|Sort|Join", node)
            )
            assert (
                "BroadcastHashJoin" in nearest_operator
                and "LeftSemi" in nearest_operator
            ), nearest_operator
    assert scan_count


def test_small_batch_filters_large_state_before_shuffle(spark, tmp_path, plan_of):
    state = KeyedTables(spark, str(tmp_path), {"lead": "pmid bigint, payload string"})
    for layer in "ab":
        state.upsert(
            spark.range(50_000).selectExpr(
                "id AS pmid", f"concat('{layer}', md5(string(id))) AS payload"
            )
        )
    with settings(spark, {"spark.sql.autoBroadcastJoinThreshold": 10_000}):
        joined_df = state.with_stored(spark.range(7, 8).toDF("pmid"))
        assert [row.stored.payload[0] for row in joined_df.collect()] == ["b"]
    assert_semi_join_before_shuffle(plan_of(joined_df), "payload")


@pytest.mark.parametrize(
    "query, text",
    [
        (queries.lookup_abstracts, "abstract"),
        (queries.lookup_accessions, "title"),
        (export_trial_abstracts, "abstract"),
    ],
)
def test_text_columns_are_filtered_before_shuffle(
    query, text, spark, sample_dir, plan_of, monkeypatch
):
    monkeypatch.setattr(export, "replace_table", lambda df, _folder: df)
    with settings(spark, {"spark.sql.autoBroadcastJoinThreshold": 20_000}):
        assert_semi_join_before_shuffle(plan_of(query(spark, sample_dir)), text)


def test_snapshot_files_have_disjoint_pmid_ranges(spark, tmp_path):
    with settings(spark, {"spark.sql.adaptive.coalescePartitions.enabled": False}):
        for name in ("versions", "type"):
            Snapshot(spark, str(tmp_path)).write(
                name, spark.range(5_000).toDF("pmid").repartition(4), run=1
            )
    pmids_per_file = sorted(
        pq.read_table(path)["pmid"].to_pylist()
        for path in tmp_path.glob("type/*/*/*.parquet")
    )
    assert len(pmids_per_file) > 1 and all(
        max(lower) < min(higher) for lower, higher in pairwise(pmids_per_file)
    )
    assert max(map(len, pmids_per_file)) < 1.01 * min(map(len, pmids_per_file))


def test_variable_length_headings_are_matched_only_at_first_word_positions(
    spark, plan_of
):
    rows = [("mesh", f"D{n}", " ".join(["moss"] * n)) for n in range(1, 16)] + [
        ("mesh", "D0", "Moss, green")
    ]
    corpus = build_corpus(
        spark,
        info=[{"pmid": 1, "title": "Moss moss", "abstract": "moss moss moss-green"}],
    )
    tagged_df = tag_heading_mentions(
        corpus,
        create_local_df(spark, rows, "code_kind string, code string, code_name string"),
    )
    assert_rows_equal(
        tagged_df.drop("pmid", "is_assigned"),
        [("D0", 0, 1), ("D1", 2, 3), ("D2", 1, 2), ("D3", 0, 1)],
    )
    assert (
        len(re.findall("Generate", plan_of(tagged_df))) == 2
    ), "the fields and their words"


def test_heading_tagging_does_not_shuffle_text_columns(spark, sample_dir, plan_of):
    code_names_df = create_local_df(
        spark,
        [("mesh", "D1", "Moss")],
        "code_kind string, code string, code_name string",
    )
    with settings(spark, {"spark.sql.files.maxPartitionBytes": 1_000}):
        plan = plan_of(
            tag_heading_mentions(Tables(spark, sample_dir).corpus(), code_names_df),
            "formatted",
        )
    exchange_inputs = re.findall(r"\) Exchange\nInput (.*)", plan)
    assert exchange_inputs and not any(
        re.search(r"\b(title|abstract|words|run)#", columns)
        for columns in exchange_inputs
    )


def test_heading_tagging_deduplicates_to_first_current_row_per_citation(spark):
    info = [
        {"pmid": 1, "title": "moss moss"},
        {"pmid": 1, "section_no": 2, "title": None, "abstract": "moss"},
        {"pmid": 1, "section_no": 2, "title": "moss fern"},
        *[{"pmid": 2, "line_id": 50, "title": "fern, fern", "abstract": None}] * 2,
        {"pmid": 3, "title": None, "abstract": None},
        {"pmid": 3, "title": "moss"},
        {"pmid": 4, "title": "moss"},
        {"pmid": 5, "line_id": None, "title": "moss"},
        {"pmid": None, "title": "moss"},
    ]
    mesh = [{"pmid": 1, "mesh": "D1"}, {"pmid": 2, "mesh": "D2"}]
    corpus = Corpus.resolve(
        build_staged_tables(spark, info=info, mesh=mesh),
        create_local_df(spark, [(4,)], "pmid bigint"),
    )
    rows = [("mesh", "D1", "Moss"), ("mesh", "D2", "Fern")]
    tagged_df = tag_heading_mentions(
        corpus,
        create_local_df(spark, rows, "code_kind string, code string, code_name string"),
    )
    assert_rows_equal(tagged_df, [(1, "D1", 0, 1, False), (2, "D2", 2, 0, True)])
