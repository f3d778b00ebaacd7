"""Tests for keyed tables, merged snapshots, atomic output replacement and scratch storage."""

import random
from types import SimpleNamespace

import pytest
from pyspark.sql.functions import col

from citeflow.operators.snapshot import snapshot_table
from citeflow.operators.versions import filter_sections
from citeflow.plans.merge import MergedSnapshot
from citeflow.schemas import SNAPSHOT_SCHEMAS, VERSIONS_SCHEMA
from citeflow.session import create_local_df
from citeflow.sources.tables import Tables
from citeflow.storage import outputs, scratch
from citeflow.storage.commits import CommitLog, ConcurrentWriteError
from citeflow.storage.files import FileSystem
from citeflow.storage.keyed import KeyedTables
from citeflow.storage.outputs import (
    read_table,
    read_version_list,
    replace_table,
    replace_version_list,
)
from citeflow.storage.scratch import materialize, scratch_generations
from citeflow.storage.staging import ParquetStaging
from tests.support.awkward import generate_edge_case_tables
from tests.support.builders import write_feed_file, build_staged_tables, write_tables
from tests.support.compare import assert_rows_equal
from tests.support.faults import stopping


def test_keyed_tables_preserve_upsert_semantics_across_compactions(spark, tmp_path):
    schemas = {
        "lead": "pmid bigint, step int",
        "child": "pmid bigint, step int",
        "total": "step int",
    }
    tables = KeyedTables(
        spark, str(tmp_path), schemas, summaries=("total",), max_layers=3
    )
    rng, expected = random.Random(3), {}
    for step, size in enumerate([40, 3, 2, 4, 1, 35, 2]):
        updates = {
            pmid: [(pmid, step)] * rng.randrange(3)
            for pmid in rng.sample(range(45), size)
        }
        rows = {"child": sum(updates.values(), []), "total": [(step,)]}
        dependent_dfs = {
            name: create_local_df(spark, rows[name], schemas[name]) for name in rows
        }
        tables.upsert(
            create_local_df(spark, [(pmid, step) for pmid in updates], schemas["lead"]),
            lambda _: dependent_dfs,
        )
        expected.update(updates)
        assert_rows_equal(tables.read("child"), sum(expected.values(), []))
        assert len(tables.layers()) <= 3
        if step == 0:
            base_layer = next(iter(tables.layers()))
        elif step < 5:
            assert (
                base_layer in tables.layers()
            ), "small changes must not rewrite the large layer"
    assert_rows_equal(
        tables.read("lead").select("pmid"), [(pmid,) for pmid in expected]
    )
    assert_rows_equal(tables.read("total"), [(6,)])


def test_out_of_order_merges_match_full_rebuild(spark, tmp_path):
    tables = Tables(
        spark, write_tables(tmp_path / "tables", **generate_edge_case_tables(seed=2))
    )
    snapshot = MergedSnapshot(spark, f"{tmp_path}/merged")
    section_col = col("section_no")
    snapshot.merge(filter_sections(tables.staged, section_col.between(31, 60)))
    snapshot.merge(filter_sections(tables.staged, section_col < 31), tables.deleted())
    snapshot.merge(filter_sections(tables.staged, section_col > 60))
    layers = snapshot.layers()
    snapshot.merge(tables.staged, tables.deleted())
    assert snapshot.layers() == layers
    assert_rows_equal(snapshot.versions(), tables.corpus().versions)
    for name in SNAPSHOT_SCHEMAS:
        assert_rows_equal(snapshot.read(name), snapshot_table(tables.corpus(), name))


def test_citation_removed_by_rollback_can_be_reinserted(spark, tmp_path):
    versions = [(1, 1), (1, 2), (1, 3), (2, 3), (3, 3), (3, 4)]
    staged = build_staged_tables(
        spark,
        info=[{"pmid": pmid, "section_no": section} for pmid, section in versions],
    )
    snapshot = MergedSnapshot(spark, str(tmp_path))
    snapshot.merge(staged)
    assert_rows_equal(
        snapshot.roll_back(staged, 2, 3, 99), [(1, "restored"), (2, "removed")]
    )
    assert_rows_equal(
        snapshot.read("info").select("pmid", "section_no"), [(1, 1), (3, 4)]
    )
    snapshot.merge(build_staged_tables(spark, info=[{"pmid": 2, "section_no": 5}]))
    assert_rows_equal(snapshot.versions().drop("pmcid"), [(1, 1), (2, 5), (3, 4)])


def test_conflicting_write_raises_without_committing(spark, tmp_path):
    staging = ParquetStaging(spark, f"{tmp_path}/staging")
    staged = build_staged_tables(spark, info=[{"pmid": 1}])
    staging.load(staged, {1: "first"})
    with pytest.raises(ConcurrentWriteError):
        staging.load(staged, {1: "second"})
    assert staging.read("info").count() == 1
    assert len(staging.unused_folders()) == 6

    tables = KeyedTables(spark, f"{tmp_path}/keyed", {"lead": "pmid bigint"})

    def upsert_concurrently(_lead_df) -> dict:
        tables.upsert(spark.range(1).toDF("pmid"))
        return {}

    with pytest.raises(ConcurrentWriteError):
        tables.upsert(spark.range(5).toDF("pmid"), upsert_concurrently)
    assert tables.read("lead").count() == 1
    (orphaned_dir,) = tables.unused_folders()
    assert not any(orphaned_dir.endswith(layer) for layer in tables.layers())


def test_replace_table_is_atomic(spark, tmp_path):
    replace_table(spark.range(3), str(tmp_path))
    with stopping(CommitLog, "append"):
        replace_table(spark.range(9), str(tmp_path))
    assert read_table(spark, str(tmp_path)).count() == 3
    assert_rows_equal(replace_table(spark.range(5, 6), str(tmp_path)), [(5,)])


def test_version_list_round_trips_through_text_format(spark, tmp_path):
    versions = [(1, 2, 30), (4, 5, None), (6, 7, None)]
    for rows in ([(9, 9, 9)], versions):
        assert_rows_equal(
            replace_version_list(
                create_local_df(spark, rows, VERSIONS_SCHEMA), f"{tmp_path}/list"
            ),
            rows,
        )
    assert_rows_equal(
        read_version_list(
            spark,
            write_feed_file(tmp_path, "other.gz", "1\t0002\t030\n4\t0005\t\n6\t7\n\n"),
        ),
        versions,
    )


def test_move_raises_if_destination_exists(spark, tmp_path):
    with pytest.raises(FileExistsError):
        FileSystem(spark).move(
            write_feed_file(tmp_path, "a", "a"), write_feed_file(tmp_path, "b", "b")
        )


def test_materialize_writes_to_checkpoint_dir(spark):
    materialized_df = materialize(spark.range(10))
    assert all(
        spark.conf.get("spark.checkpoint.dir") in path
        for path in materialized_df.inputFiles()
    )
    assert materialized_df.count() == 10


@pytest.mark.parametrize("master", ["yarn", "local-cluster[2,1,1024]"])
def test_cluster_requires_explicit_checkpoint_dir(master):
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        scratch._get_default_root(
            SimpleNamespace(sparkContext=SimpleNamespace(master=master))
        )


def test_scratch_generations_retains_only_last_two_dirs(spark):
    with scratch_generations(spark, "loop") as scratch_dirs:
        created_dirs = [next(scratch_dirs) for _ in range(4)]
        assert list(map(FileSystem(spark).exists, created_dirs)) == [
            False,
            False,
            True,
            True,
        ]
    assert not any(map(FileSystem(spark).exists, created_dirs))


def test_append_batch_is_idempotent_across_failures_and_compaction(
    spark, tmp_path, monkeypatch
):
    def raise_interrupted(*_):
        raise InterruptedError

    output_dir, schema = str(tmp_path), "id bigint"
    for batch_id in range(7):
        batch_df = create_local_df(spark, [(batch_id,), (None,)], schema)
        with monkeypatch.context() as patch, pytest.raises(InterruptedError):
            patch.setattr(CommitLog, "append", raise_interrupted)
            outputs.append_batch(batch_df, output_dir, batch_id)
        for _ in range(2):
            outputs.append_batch(batch_df, output_dir, batch_id)
            if batch_id == 4:
                outputs.compact_batches(spark, output_dir)
        result_df = outputs.read_batches(spark, output_dir, schema)
        assert_rows_equal(
            result_df, [(value,) for n in range(batch_id + 1) for value in (n, None)]
        )
        assert (
            len({file.rpartition("/")[0] for file in result_df.inputFiles()})
            == batch_id % 4 + 1
        )
    assert len(outputs.list_unused_batches(spark, output_dir)) == 7 + 5
