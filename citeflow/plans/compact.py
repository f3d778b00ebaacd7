"""Compaction: copy staging without superseded versions so that daily rebuilds read less data."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, count_if, lit

from citeflow.operators.versions import join_versions, resolve_versions
from citeflow.schemas import STAGED_FIELDS, VERSION_KEY, StagedReader
from citeflow.session import union_all
from citeflow.storage.scratch import materialize
from citeflow.storage.staging import ParquetStaging, get_distinct_sections


def compact_staging(history: StagedReader, target: ParquetStaging) -> DataFrame:
    """Copy each pmid's latest version to an empty staging area. Return before/after row counts by table and section.

    Deletions are not applied, since a pmid can later be removed from the deletion list. A section left with no rows
    is still marked complete in the target, so its file is not extracted again. ``history`` is not modified. If it is
    bucketed, superseded rows are dropped without a shuffle. A bucketed target has one file per bucket, regardless of
    the number of earlier loads.
    """
    if target.sections():
        raise FileExistsError(f"{target.folder} already holds staged sections")
    latest_versions = materialize(resolve_versions(history, None).select(VERSION_KEY))
    is_bucketed = target.buckets()

    def read_latest_rows(table: str) -> DataFrame:
        rows = join_versions(history, table, latest_versions, "left_semi")
        # Rebalancing coalesces a small section into one file and splits a large one across many tasks.
        return rows if is_bucketed else rows.hint("rebalance", "section_no")

    target.load(read_latest_rows, dict.fromkeys(get_distinct_sections(history("ids"))))
    rows = union_all(
        read(table).select(
            lit(table).alias("table_name"), "section_no", lit(is_copy).alias("is_copy")
        )
        for is_copy, read in ((False, history), (True, target.read))
        for table in STAGED_FIELDS
    )
    return rows.groupBy("table_name", "section_no").agg(
        count_if(~col("is_copy")).alias("rows_before"),
        count_if("is_copy").alias("rows_after"),
    )
