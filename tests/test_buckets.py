"""Test that bucketed history produces the same snapshot as unbucketed history, without being shuffled."""

import re
from pathlib import Path

import pytest
from pyspark.sql.functions import lit, pmod

from citeflow.operators.corpus import Corpus
from citeflow.operators.snapshot import snapshot_table
from citeflow.operators.versions import filter_sections
from citeflow.plans.compact import compact_staging
from citeflow.plans.snapshot import build_snapshot
from citeflow.schemas import SNAPSHOT_SCHEMAS
from citeflow.sources.tables import Tables
from citeflow.storage import staging as staging_module
from citeflow.storage.commits import CommitLog
from citeflow.storage.snapshots import Snapshot
from citeflow.storage.staging import ParquetStaging, get_distinct_sections
from tests.support.awkward import generate_edge_case_tables
from tests.support.builders import build_staged_tables, write_tables
from tests.support.compare import assert_rows_equal
from tests.support.faults import stopping
from tests.support.settings import settings


def get_operators_above_bucket_scans(df) -> set[str]:
    """Return the physical operator names from each bucketed scan up to the final aggregate or the plan root."""
    ancestors, operators = [], set()
    for line in df._jdf.queryExecution().executedPlan().toString().splitlines():
        indent, operator = re.match(r"([ :+|-]*)(\w*)", line).groups()
        ancestors = [
            *(node for node in ancestors if node[0] < len(indent)),
            (len(indent), operator),
        ]
        if "SelectedBucketsCount" in line:
            path = [operator for _, operator in ancestors]
            operators.update(
                path[
                    next(
                        (
                            i
                            for i, operator in enumerate(path)
                            if "Aggregate" in operator
                        ),
                        0,
                    ) :
                ]
            )
    return operators


def test_rebuild_does_not_shuffle_or_sort_bucketed_history(spark, tmp_path):
    tables = Tables(
        spark, write_tables(tmp_path / "tables", **generate_edge_case_tables(seed=3))
    )
    for remainder, buckets in enumerate([None, 3, None]):
        staged = filter_sections(tables.staged, pmod("section_no", lit(3)) == remainder)
        staging = ParquetStaging(spark, f"{tmp_path}/the mirror's staging", buckets)
        staging.load(staged, dict.fromkeys(get_distinct_sections(staged("ids"))))
    with settings(spark, {"spark.sql.autoBroadcastJoinThreshold": -1}):
        corpus = Corpus.resolve(staging.history(), tables.deleted())
        snapshot = build_snapshot(corpus, Snapshot(spark, f"{tmp_path}/snapshot"))
        assert get_operators_above_bucket_scans(corpus.versions) & {
            "FileScan",
            "Exchange",
        } == {"FileScan"}
        for name in SNAPSHOT_SCHEMAS:
            operators = get_operators_above_bucket_scans(
                snapshot_table(Corpus(corpus.staged, snapshot.versions()), name)
            )
            assert operators & {"ShuffledHashJoin", "Exchange", "Sort"} == {
                "ShuffledHashJoin"
            }
            assert_rows_equal(
                snapshot.read(name), snapshot_table(tables.corpus(), name)
            )


def test_compaction_drops_old_versions_without_shuffle_and_writes_one_file_per_bucket(
    spark, tmp_path, monkeypatch
):
    source, target = (
        ParquetStaging(spark, f"{tmp_path}/{name}", buckets=2)
        for name in ("source", "target")
    )
    for section, pmids in {1: range(20), 2: range(10)}.items():
        source.load(
            build_staged_tables(
                spark, mesh=[{"pmid": pmid, "section_no": section} for pmid in pmids]
            ),
            {section: None},
        )
    operators, original_load = set(), target.load

    def load_spy(staged, sections):
        operators.update(get_operators_above_bucket_scans(staged("mesh")))
        original_load(staged, sections)

    monkeypatch.setattr(target, "load", load_spy)
    with settings(spark, {"spark.sql.autoBroadcastJoinThreshold": -1}):
        report_df = compact_staging(source.history(), target)
    assert operators & {"ShuffledHashJoin", "Exchange", "Sort"} == {"ShuffledHashJoin"}
    assert_rows_equal(
        report_df.filter("table_name = 'mesh'"),
        [("mesh", 1, 20, 10), ("mesh", 2, 10, 10)],
    )
    assert [
        len(list(tmp_path.glob(f"{name}/buckets/mesh/*/part-*")))
        for name in ("source", "target")
    ] == [4, 2]


def test_hot_pmids_are_excluded_from_buckets(spark, tmp_path, monkeypatch):
    rows = [
        {"pmid": pmid, "mesh": f"D{n}"}
        for pmid, n_rows in {1: 40, None: 40, 2: 3}.items()
        for n in range(n_rows)
    ]
    monkeypatch.setattr(staging_module, "HOT_PMID_ROWS", 10)
    staging = ParquetStaging(spark, str(tmp_path), buckets=2)
    staging.load(build_staged_tables(spark, mesh=rows), {1: None})
    history = staging.history()
    assert_rows_equal(history.in_buckets("mesh").groupBy("pmid").count(), [(2, 3)])
    assert_rows_equal(
        history("mesh").groupBy("pmid").count(), [(1, 40), (None, 40), (2, 3)]
    )
    assert_rows_equal(
        snapshot_table(Corpus.resolve(history, None), "mesh").groupBy("pmid").count(),
        [(1, 40), (2, 3)],
    )


def test_reads_only_committed_loads_and_needs_no_persistent_catalog(spark, tmp_path):
    staging = ParquetStaging(spark, str(tmp_path), buckets=2)
    first_batch, second_batch = (
        build_staged_tables(spark, info=[{"pmid": 1, "section_no": section}])
        for section in (1, 2)
    )
    staging.load(first_batch, {1: None})
    earlier_read_df = staging.read("info")
    with stopping(CommitLog, "append"):
        staging.load(second_batch, {2: None})
    staging.load(second_batch, {2: None})
    assert (staging.read("info").count(), earlier_read_df.count()) == (2, 1)
    assert [Path(path).parents[1].name for path in staging.unused_folders()] == [
        "buckets"
    ] * 6

    for table in spark.sql("SHOW TABLES LIKE 'citeflow_*'").collect():
        spark.sql(f"DROP TABLE {table.tableName}")
    assert ParquetStaging(spark, str(tmp_path)).read("info").count() == 2
    with pytest.raises(ValueError, match="has 2 buckets"):
        ParquetStaging(spark, str(tmp_path), buckets=4).load(second_batch, {3: None})
