"""Resolve the current version of each citation.

A revision replaces the whole record, so the latest version is resolved once on the narrow ids table and used to filter
every other table. Taking the latest rows of each child table would restore headings or authors that a revision removed.
"""

from __future__ import annotations

from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bitwise_not,
    col,
    expr,
    greatest,
    max_by,
    min_by,
    struct,
)

from citeflow.functions.identifiers import parse_pmcid
from citeflow.operators.skew import skew_join
from citeflow.schemas import VERSION_KEY, StagedReader

# Column used to co-partition a staged table and the versions DataFrame before they are joined.
TASK_COLUMN = "task"


def precedence(column_prefix: str = "") -> Column:
    """Return a sort key for a pmid's staged ids rows whose maximum is the first line of the highest section."""
    return struct(
        f"{column_prefix}section_no",
        bitwise_not(f"{column_prefix}line_id").alias("earliness"),
    )


def get_latest_versions(ids: DataFrame) -> DataFrame:
    """Return each pmid's highest section and the pmcid of its first record there, with no fallback to older ones."""
    return (
        ids.filter(col("pmid").isNotNull())
        .groupBy("pmid")
        .agg(
            F.max("section_no").alias("section_no"),
            max_by(parse_pmcid("pmc"), precedence()).alias("pmcid"),
        )
    )


def drop_deleted(df: DataFrame, deleted_pmids: DataFrame | None) -> DataFrame:
    """Remove all rows of the deleted pmids, regardless of version. Passing ``None`` removes nothing."""
    return (
        df
        if deleted_pmids is None
        else df.join(deleted_pmids.distinct(), "pmid", "left_anti")
    )


def get_current_versions(ids: DataFrame, deleted_pmids: DataFrame | None) -> DataFrame:
    """Return the current version of every non-deleted citation as (pmid, section_no, pmcid)."""
    return drop_deleted(get_latest_versions(ids), deleted_pmids)


def filter_current_rows(df: DataFrame, versions: DataFrame) -> DataFrame:
    """Keep the staged rows that belong to current versions, including duplicates."""
    return skew_join(df, versions, VERSION_KEY, "left_semi")


class BucketedHistory(NamedTuple):
    """Staged tables stored mostly bucketed by pmid. Like any ``StagedReader``, it returns a full table by name.

    The rows of a version are either all bucketed (``in_buckets``) or all unbucketed (``loose``).
    """

    in_buckets: StagedReader
    loose: StagedReader

    def __call__(self, table: str) -> DataFrame:
        return self.in_buckets(table).unionByName(self.loose(table))


def resolve_versions(
    staged: StagedReader, deleted_pmids: DataFrame | None
) -> DataFrame:
    """Apply ``get_current_versions`` to a staged history. Bucketed data is resolved without a shuffle."""
    if not isinstance(staged, BucketedHistory):
        return get_current_versions(staged("ids"), deleted_pmids)
    bucketed_versions, unbucketed_versions = (
        get_current_versions(reader("ids"), deleted_pmids).select(
            "pmid", struct("section_no", "pmcid").alias(name)
        )
        for name, reader in staged._asdict().items()
    )
    joined = bucketed_versions.join(unbucketed_versions, "pmid", "full")
    return joined.withColumn("newest", greatest(*staged._fields)).select(
        "pmid", "newest.*"
    )


def join_versions(
    staged: StagedReader, table: str, versions: DataFrame, how: str
) -> DataFrame:
    """Inner-join or semi-join a staged table with ``versions`` without shuffling bucketed rows.

    Any join key besides pmid would make Spark shuffle the buckets, so section_no is compared with a range predicate.
    The shuffle hash join hashes only each bucket's versions and avoids sorting its rows. Hot pmids are unbucketed, so
    their join can be split across tasks. Inputs already co-partitioned by ``TASK_COLUMN`` are not shuffled either.
    """
    if not isinstance(staged, BucketedHistory):
        keys = (
            [*VERSION_KEY, TASK_COLUMN]
            if TASK_COLUMN in versions.columns
            else VERSION_KEY
        )
        return skew_join(staged(table), versions, keys, how)
    renames = {"pmid": "version_pmid", "section_no": "version_section"}
    join_condition = expr(
        "pmid = version_pmid AND section_no BETWEEN version_section AND version_section"
    )
    bucketed_rows = staged.in_buckets(table).join(
        versions.withColumnsRenamed(renames).hint("shuffle_hash"), join_condition, how
    )
    return bucketed_rows.drop(*renames.values()).unionByName(
        skew_join(staged.loose(table), versions, VERSION_KEY, how)
    )


def first_row_per_version(df: DataFrame, **columns: Column) -> DataFrame:
    """Deduplicate to one row per version, taking ``columns`` from the row with the lowest line_id.

    The columns are computed and partially aggregated map-side, so only they are shuffled, once per version and task.
    """
    aggregations = [
        min_by(column, "line_id").alias(name) for name, column in columns.items()
    ]
    valid_rows = df.filter(col("pmid").isNotNull())
    return (
        valid_rows.groupBy(VERSION_KEY).agg(*aggregations)
        if aggregations
        else valid_rows.select(VERSION_KEY).distinct()
    )


def filter_sections(staged: StagedReader, condition: Column) -> StagedReader:
    """Return a reader that filters the staged history by a condition on ``section_no``."""
    return lambda table: staged(table).filter(condition)
