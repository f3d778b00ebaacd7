"""Tests that merged snapshot size checks match full rebuilds, and for manual recovery after a rejection."""

from pathlib import Path

import pytest

from citeflow.cli import EXIT_REJECTED, main
from citeflow.operators.corpus import Corpus
from citeflow.plans import queries
from citeflow.plans.merge import MergedSnapshot
from citeflow.plans.publish import Deployment
from citeflow.plans.publish_merged import MergedDeployment
from citeflow.schemas import SNAPSHOT_SCHEMAS
from citeflow.session import create_local_df
from citeflow.sql import get_equivalent_sql
from citeflow.storage.staging import ParquetStaging
from tests.support.builders import write_feed_file, build_staged_tables
from tests.support.compare import assert_rows_equal


def build_staged_section(spark, section_no: int, titles: dict[int, str]):
    rows = [
        {"pmid": pmid, "section_no": section_no, "title": title, "mesh": "D1"}
        for pmid, title in titles.items()
    ]
    return build_staged_tables(spark, info=rows, mesh=rows)


def count_value_bytes(snapshot: MergedSnapshot) -> int:
    rows = [row for name in SNAPSHOT_SCHEMAS for row in snapshot.read(name).collect()]
    return sum(
        len(str(value).encode()) for row in rows for value in row if value is not None
    )


def read_deployed_titles(deployment) -> dict[int, str]:
    return dict(deployment.deployed().read("info").select("pmid", "title").collect())


def test_merged_size_check_results_match_full_rebuild(spark, data_dir, duck):
    expected = duck.sql(get_equivalent_sql(queries.publish_snapshot)).fetchall()
    assert_rows_equal(queries.publish_merged_snapshot(spark, data_dir), expected)


def test_compaction_keeps_sizes_exact_and_retains_deployed_layers(
    spark, tmp_path, monkeypatch
):
    snapshot = MergedSnapshot(spark, str(tmp_path))
    titles = dict.fromkeys(range(1, 5), "déjà vu")
    deployment = MergedDeployment(snapshot)
    monkeypatch.setattr(snapshot, "_max_layers", 1)
    snapshot.merge(build_staged_section(spark, 1, titles))
    assert deployment.publish() is None and not deployment.verdicts()
    accepted, (first_layer,) = deployment.accept(), snapshot.layers()

    snapshot.merge(
        build_staged_section(spark, 2, {1: "x" * 500, 9: "new"}),
        create_local_df(spark, [(2,), (77,)], "pmid bigint"),
    )
    rejected = deployment.publish()
    assert (rejected.published, rejected.size_bytes) == (
        False,
        count_value_bytes(snapshot),
    )
    assert deployment.publish() == rejected and len(deployment.verdicts()) == 2
    retained_folders = set(snapshot.unused_folders()).difference(
        deployment.unused_folders(keep=1)
    )
    assert [Path(path).name for path in retained_folders] == [first_layer]
    assert read_deployed_titles(deployment) == titles
    withheld = deployment.withheld_changes().collect()
    assert_rows_equal(
        [row[:4] for row in withheld],
        [(1, "revised", 1, 2), (2, "removed", 1, None), (9, "added", None, 2)],
    )
    assert (
        sum(row.size_change for row in withheld)
        == rejected.size_bytes - accepted.size_bytes
    )

    assert deployment.accept() == rejected._replace(published=True)
    assert (
        deployment.withheld_changes().isEmpty()
        and deployment.unused_folders(keep=1) == snapshot.unused_folders()
    )


def test_cli_withholds_reports_and_rolls_back_bad_section(spark, tmp_path, capsys):
    staging = ParquetStaging(spark, f"{tmp_path}/staging")
    titles = dict.fromkeys(range(1, 40), "a sound title")
    snapshot_arg = f"--snapshot={tmp_path}/merged"
    staging_arg = f"--staging={staging.folder}"
    deployment = MergedDeployment(MergedSnapshot(spark, f"{tmp_path}/merged"))
    staging.load(build_staged_section(spark, 1, titles), {1: None})
    deployment.merged.merge(staging.history())
    assert main(["accept-merged", snapshot_arg], spark) == 0

    staging.load(build_staged_section(spark, 2, dict.fromkeys(titles, "")), {2: None})
    staging.load(build_staged_section(spark, 3, {40: "a good one"}), {3: None})
    assert (
        main(
            [
                "merge",
                snapshot_arg,
                staging_arg,
                "--deleted",
                write_feed_file(tmp_path, "deleted.gz", ""),
            ],
            spark,
        )
        == EXIT_REJECTED
    )
    assert read_deployed_titles(deployment) == titles
    assert main(["withheld", snapshot_arg, f"--output={tmp_path}/withheld"], spark) == 0
    assert_rows_equal(
        spark.read.parquet(f"{tmp_path}/withheld").groupBy("new_section").count(),
        [(2, 39), (3, 1)],
    )

    assert main(["roll-back", snapshot_arg, staging_arg, "2"], spark) == 0
    assert read_deployed_titles(deployment) == titles | {40: "a good one"}
    capsys.readouterr()
    assert main(["unused", f"--merged={tmp_path}/merged"], spark) == 0
    unused = {Path(path).name for path in capsys.readouterr().out.split()}
    assert {path.name for path in tmp_path.glob("merged/[!_.]*")} - unused == set(
        deployment.merged.layers()
    )


def test_rejected_build_can_be_accepted_without_rebuilding(spark, tmp_path):
    deployment = Deployment(spark, str(tmp_path))
    with pytest.raises(FileNotFoundError):
        deployment.accept()
    deployment.publish(
        Corpus.resolve(build_staged_section(spark, 1, {1: "one"}), None),
        first_deployment=True,
    )
    rejected = deployment.publish(
        Corpus.resolve(build_staged_section(spark, 1, {1: "one", 2: "two"}), None)
    )
    assert not rejected.published and [
        Path(path).name for path in deployment.unused_folders()
    ] == [rejected.snapshot]
    for _ in range(2):
        assert main(["accept", f"--published={tmp_path}"], spark) == 0
    assert deployment.verdicts()[2:] == [rejected._replace(published=True)]
    assert (
        read_deployed_titles(deployment) == {1: "one", 2: "two"}
        and not deployment.unused_folders()
    )
