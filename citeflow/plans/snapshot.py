"""Build a snapshot from staging and audit the output."""

from __future__ import annotations

import logging
from collections.abc import Callable, Iterable

from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    coalesce,
    col,
    concat_ws,
    count,
    count_distinct,
    count_if,
    lit,
)

from citeflow.operators.corpus import Corpus
from citeflow.operators.skew import disable_broadcast
from citeflow.operators.snapshot import STAGED_SOURCES, snapshot_table
from citeflow.operators.versions import BucketedHistory
from citeflow.schemas import SNAPSHOT_SCHEMAS, StagedReader
from citeflow.session import run_concurrently, create_local_df, union_all
from citeflow.sources import section_files
from citeflow.storage.snapshots import Snapshot
from citeflow.storage.staging import TextStaging

log = logging.getLogger(__name__)


def _build_current_table(
    staged: StagedReader, snapshot: Snapshot, name: str
) -> DataFrame:
    """Build a table from the snapshot's version list with one shuffle: before the join, or after it if bucketed."""
    if isinstance(staged, BucketedHistory):
        return snapshot_table(
            Corpus(staged, disable_broadcast(snapshot.versions())), name
        )
    source = STAGED_SOURCES[name]
    source_df, versions_df = snapshot.deal_with_versions(staged(source))
    return snapshot.with_part(
        snapshot_table(
            Corpus({source: source_df}.get, disable_broadcast(versions_df)), name
        )
    )


def build_snapshot(
    corpus: Corpus, snapshot: Snapshot, tables: Iterable[str] = tuple(SNAPSHOT_SCHEMAS)
) -> Snapshot:
    """Write the version list and tables that are missing from ``snapshot``, so an interrupted build can resume.

    Tables are built from the stored version list. This keeps them consistent even if new sections or deletions
    arrive between runs, and the list is computed once rather than five times.
    """
    completed = snapshot.finished()
    run_no = 1 + max((table.run for table in completed.values()), default=0)
    if "versions" not in completed:
        snapshot.write("versions", corpus.versions, run_no)
    missing_tables = [name for name in tables if name not in completed]

    def write_table(name: str) -> None:
        snapshot.write(
            name, _build_current_table(corpus.staged, snapshot, name), run_no
        )

    run_concurrently(snapshot.spark, write_table, missing_tables)
    log.info(
        "run %d of %s built %s",
        run_no,
        snapshot.folder,
        ", ".join(missing_tables) or "nothing",
    )
    return snapshot


def load_section_files(
    staging: TextStaging, deleted_df: DataFrame | None, snapshot: Snapshot
) -> int:
    """Build a snapshot directly from section files, reading them once. Return the number of lines without a pmid."""
    split_df = section_files.split_lines(staging.lines()).persist()
    try:
        n_dropped = section_files.count_dropped_lines(split_df)
        build_snapshot(
            Corpus.resolve(
                lambda table: section_files.to_staged_table(split_df, table), deleted_df
            ),
            snapshot,
        )
    finally:
        split_df.unpersist()
    return n_dropped


def snapshot_bytes(snapshot: Snapshot) -> int:
    """Return the logical size of a snapshot: the total bytes of all values in its five tables."""
    return sum(map(snapshot.size, SNAPSHOT_SCHEMAS))


def count_rows_per_pmid(read_table: Callable[[str], DataFrame]) -> DataFrame:
    """Count the rows per table for every pmid in any of the five tables: n_info, n_acc, n_mesh, n_ids and n_type."""
    pmids_df = union_all(
        read_table(name).select("pmid", lit(name).alias("table"))
        for name in SNAPSHOT_SCHEMAS
    )
    count_exprs = [
        count_if(col("table") == name).alias(f"n_{name}") for name in SNAPSHOT_SCHEMAS
    ]
    return pmids_df.groupBy("pmid").agg(*count_exprs)


def describe_citations(read_table: Callable[[str], DataFrame]) -> DataFrame:
    """Return each pmid's section number and pmcid, followed by its counts from ``count_rows_per_pmid``."""
    return read_table("versions").join(count_rows_per_pmid(read_table), "pmid")


def describe_tables(snapshot: Snapshot) -> DataFrame:
    """Return one row per table with the run that built it, its row count and its distinct pmid count."""
    completed = snapshot.finished()
    runs = [(name, completed[name].run) for name in SNAPSHOT_SCHEMAS]
    pmids_df = union_all(
        snapshot.read(name).select(lit(name).alias("table_name"), "pmid")
        for name in SNAPSHOT_SCHEMAS
    )
    counts_df = pmids_df.groupBy("table_name").agg(
        count("*").alias("n_rows"), count_distinct("pmid").alias("n_pmids")
    )
    runs_df = create_local_df(
        snapshot.spark, runs, "table_name string, built_in_run int"
    )
    return runs_df.join(counts_df, "table_name", "left").fillna(0)


def snapshot_as_text(snapshot: Snapshot) -> DataFrame:
    """Return the rows of all tables as (table_name, pmid, row_text), for dumps and comparisons.

    ``row_text`` contains the remaining columns, tab-separated, with nulls written as NULL.
    """

    def serialize_table(name: str) -> DataFrame:
        df = snapshot.read(name)
        values = [
            coalesce(col(column).cast("string"), lit("NULL"))
            for column in df.columns[1:]
        ]
        return df.select(
            lit(name).alias("table_name"),
            "pmid",
            concat_ws("\t", *values).alias("row_text"),
        )

    return union_all(map(serialize_table, SNAPSHOT_SCHEMAS))
