"""End-to-end CLI tests, from landed feed files to query results."""

import gzip
from pathlib import Path

import pytest

from citeflow.cli import EXIT_REJECTED, main
from citeflow.plans.abstract_index import NoReleasesError
from tests.support.builders import (
    build_xml_document,
    write_feed_file,
    record,
    write_parquet,
)


def test_daily_workflow_end_to_end(spark, tmp_path, capsys):
    def run(command: str) -> tuple[int, str]:
        return main(command.split(), spark), capsys.readouterr().out

    baseline_path = write_feed_file(
        tmp_path,
        "baseline/feed25n1.xml.gz",
        build_xml_document(record(1, "Moss", "On moss.", pmc="PMC7"), record(2)),
    )
    staging_args = f"--staging {tmp_path}/sections --format text"
    published_args = f"--published {tmp_path}/published"
    refresh_command = (
        f"refresh --feed {tmp_path} {staging_args} {published_args} --deleted"
    )

    assert run(f"extract {staging_args} {baseline_path}")[1].startswith("extracted")
    assert (
        run(
            f"{refresh_command} {write_feed_file(tmp_path, 'none.gz', '')} --first-deployment"
        )[0]
        == 0
    )
    assert (
        run(f"{refresh_command} {write_feed_file(tmp_path, 'one.gz', '1')}")[0]
        == EXIT_REJECTED
    )
    assert "Moss" in run(f"lookup {published_args} info pmid 1 99")[1]
    assert (
        main(
            [
                "sql",
                *published_args.split(),
                "SELECT title FROM info JOIN ids USING (pmid)",
            ],
            spark,
        )
        == 0
    )
    assert "Moss" in capsys.readouterr().out
    with pytest.raises(NoReleasesError, match="names like feed25n1.xml.gz"):
        run(f"abstracts --feed {tmp_path} --index {tmp_path}/index")
    assert (
        run(f"abstracts --feed {tmp_path} --index {tmp_path}/index --glob feed*.gz")[0]
        == 0
    )
    assert "On moss." in run(f"abstract --index {tmp_path}/index 1 99")[1]
    assert (
        "rows_after" in run(f"compact {staging_args} --target {tmp_path}/compacted")[1]
    )
    assert (
        "n_citations"
        in run(
            f"analyze journal_year_counts {staging_args} --deleted {tmp_path}/none.gz"
        )[1]
    )
    assert (
        len(run(f"unused {published_args} --index {tmp_path}/index")[1].split()) == 1
    ), "only the rejected snapshot"

    write_feed_file(
        tmp_path, "updatefiles/feed25n2.xml.gz", build_xml_document(record(2))
    )
    assert (
        run(f"follow --feed {tmp_path} {staging_args} --progress {tmp_path}/progress")[
            0
        ]
        == 0
    )
    output_dir = Path(
        run(
            f"versions {staging_args} --deleted {tmp_path}/none.gz --target {tmp_path}/versions"
        )[1].strip()
    )
    lines = [
        line
        for part in output_dir.glob("part-*")
        for line in gzip.decompress(part.read_bytes()).splitlines()
    ]
    assert sorted(lines) == [b"1\t1\t7", b"2\t2\t"]


def test_buckets_indexes_merges_and_progress(spark, tmp_path, capsys):
    def run(command: str) -> str:
        assert main(command.replace("@", f"{tmp_path}/").split(), spark) == 0
        return capsys.readouterr().out

    write_feed_file(
        tmp_path,
        "baseline/cite25n1.xml.gz",
        build_xml_document(record(1, "Moss", "On moss.", ["D1"]), record(2)),
    )
    write_parquet(
        tmp_path / "requests", "key_kind string, key_value string", [("mesh", "D1")]
    )
    one_deletion_path = write_feed_file(tmp_path, "one.gz", "2")
    no_deletions_path = write_feed_file(tmp_path, "none.gz", "")
    run(
        f"refresh --feed @ --staging @s --buckets 2 --published @p --deleted {one_deletion_path} --first-deployment --indexed"
    )
    assert "[, D1, , , ]" in run("answer --published @p --requests @requests")
    assert len(list(tmp_path.glob("p/snapshots/*/*_by_*/_log"))) == 6
    assert "removed" in run(
        f"merge --staging @s --snapshot @m --deleted {one_deletion_path}"
    )
    assert "restored" in run(
        f"merge --staging @s --snapshot @m --deleted {no_deletions_path}"
    )
    run("follow-abstracts --feed @ --index @i --progress @c")
    assert "loaded" in run("progress --index @i") and "NULL" not in run(
        "progress --index @i --batches"
    )


def test_named_query_writes_output(spark, sample_dir, tmp_path):
    assert (
        main(
            [
                "query",
                "journal_year_counts",
                "--tables",
                sample_dir,
                "--output",
                f"{tmp_path}/out",
            ],
            spark,
        )
        == 0
    )
    assert spark.read.parquet(f"{tmp_path}/out").columns[:2] == ["journal", "pub_year"]
