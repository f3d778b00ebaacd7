"""Transforms for building and reconciling the abstract index.

The index intentionally differs from the snapshot: it orders records by file name rather than section, keeps the latest
*non-empty* abstract of a citation, preserves internal whitespace and never applies deletes.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, exists, lit, max_by, struct, when

from citeflow.functions.record import verbatim_abstract
from citeflow.functions.text import normalize_text

ABSTRACT_FIELDS = ("passages_anywhere",)


def extract_verbatim_abstracts(records: DataFrame) -> DataFrame:
    """Filter to records with a pmid and an abstract, and add ``abstract``. An article element is not required."""
    has_text = exists("passages_anywhere", lambda passage: passage["text"] != "")
    return records.filter(col("pmid").isNotNull() & has_text).withColumn(
        "abstract", verbatim_abstract()
    )


def feed_position() -> Column:
    """Return the sort key for feed order. ``file_path`` starts with the folder, so baseline precedes updatefiles."""
    return struct("file_path", "ordinal")


def get_latest_abstracts(abstracts: DataFrame) -> DataFrame:
    """Return the latest verbatim abstract for each pmid in feed order, as (pmid, abstract, file_path)."""
    latest = max_by(struct("abstract", "file_path"), feed_position())
    return abstracts.groupBy("pmid").agg(latest.alias("last")).select("pmid", "last.*")


def classify_upserts(existing: DataFrame, upserts: DataFrame) -> DataFrame:
    """Classify each upserted pmid as inserted, updated or unchanged relative to the existing index."""
    old_abstracts = existing.select("pmid", col("abstract").alias("old_abstract"))
    action = (
        when(col("old_abstract").isNull(), "inserted")
        .when(col("old_abstract") == col("abstract"), "unchanged")
        .otherwise("updated")
    )
    return upserts.join(old_abstracts, "pmid", "left").select(
        "pmid", action.alias("action")
    )


def find_abstract_mismatches(snapshot: DataFrame, index: DataFrame) -> DataFrame:
    """Compare the snapshot and index (pmid, abstract) tables, and return each mismatched pmid with a reason."""
    snapshot_abstract = col("snapshot_abstract")
    index_abstract = col("index_abstract")
    reason = (
        when(col("in_snapshot").isNull(), "not_in_snapshot")
        .when(snapshot_abstract.isNull(), "empty_in_snapshot")
        .when(index_abstract.isNull(), "not_in_index")
        .when(
            normalize_text(snapshot_abstract) == normalize_text(index_abstract),
            "white_space",
        )
        .otherwise("other_text")
    )
    return (
        snapshot.select(
            "pmid",
            col("abstract").alias("snapshot_abstract"),
            lit(True).alias("in_snapshot"),
        )
        .join(
            index.select("pmid", col("abstract").alias("index_abstract")),
            "pmid",
            "full",
        )
        .filter(~snapshot_abstract.eqNullSafe(index_abstract))
        .select("pmid", reason.alias("reason"), snapshot_abstract, index_abstract)
    )
