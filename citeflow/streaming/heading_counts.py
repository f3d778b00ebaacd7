"""Incrementally maintain citation counts per subject heading as revisions replace earlier headings."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_except,
    array_union,
    coalesce,
    col,
    collect_set,
    explode,
    explode_outer,
    lit,
    max_by,
    size,
    when,
)
from pyspark.sql.streaming import StreamingQuery

from citeflow.functions.identifiers import section_number
from citeflow.functions.text import or_null
from citeflow.operators.records import parse_records, filter_valid_citations
from citeflow.operators.skew import ensure_parallelism
from citeflow.operators.versions import drop_deleted
from citeflow.schemas import VERSION_KEY
from citeflow.sources.feed import FEED_FOLDERS
from citeflow.storage.keyed import KeyedTables
from citeflow.streaming.runner import Schedule


class HeadingCounts(KeyedTables):
    """The heading set from each pmid's highest section and the derived citation counts, committed atomically.

    Counts are updated by the delta between a pmid's old and new set, so applying a batch is idempotent.
    """

    def __init__(self, spark: SparkSession, folder: str):
        schemas = {
            "sets": "pmid bigint, section_no int, headings array<string>, replaced_headings array<string>",
            "counts": "mesh string, n_citations bigint",
        }
        super().__init__(spark, folder, schemas, summaries=("counts",))

    def counts(self) -> DataFrame:
        return self.read("counts")

    def apply(self, heading_sets_df: DataFrame) -> None:
        """Upsert (pmid, section_no, headings) rows, one per pmid. A row from the stored section extends its set."""
        read_table = self.reader()
        is_same_section = col("section_no") == col("stored.section_no")
        is_newer = coalesce(col("section_no") > col("stored.section_no"), lit(True))
        has_new_headings = size(array_except("headings", "replaced_headings")) > 0
        headings = when(
            is_same_section, array_union("replaced_headings", "headings")
        ).otherwise(col("headings"))
        changed_df = (
            self.with_stored(heading_sets_df)
            .withColumn("replaced_headings", col("stored.headings"))
            .filter(is_newer | (is_same_section & has_new_headings))
            .select(*VERSION_KEY, headings.alias("headings"), "replaced_headings")
        )
        self.upsert(
            changed_df,
            lambda upserted_df: {
                "counts": _apply_count_deltas(read_table("counts"), upserted_df)
            },
        )


def _apply_count_deltas(counts_df: DataFrame, changed_df: DataFrame) -> DataFrame:
    increments_df = changed_df.select(explode("headings"), lit(1))
    decrements_df = changed_df.select(explode("replaced_headings"), lit(-1))
    totals_df = (
        counts_df.union(increments_df)
        .union(decrements_df)
        .groupBy("mesh")
        .agg(F.sum("n_citations").alias("n_citations"))
    )
    return totals_df.filter(col("n_citations") > 0)


def get_latest_heading_sets(raw_df: DataFrame, files_df: DataFrame) -> DataFrame:
    """Return, for each pmid, the distinct headings of all valid records in its highest section in ``raw_df``."""
    sections_df = files_df.filter(col("folder").isin(*FEED_FOLDERS)).select(
        "file_id", section_number("file_name").alias("section_no")
    )
    return (
        filter_valid_citations(
            parse_records(
                ensure_parallelism(raw_df.select("file_id", "xml_text")), ["headings"]
            )
        )
        .select("file_id", "pmid", col("headings.descriptor.code").alias("codes"))
        .join(sections_df.dropna(), "file_id")
        .select(*VERSION_KEY, explode_outer("codes").alias("mesh"))
        .groupBy(VERSION_KEY)
        .agg(collect_set(or_null("mesh")).alias("headings"))
        .groupBy("pmid")
        .agg(
            F.max("section_no").alias("section_no"),
            max_by("headings", "section_no").alias("headings"),
        )
    )


def stream_heading_counts(
    raw_df: DataFrame,
    files_df: DataFrame,
    deleted_df: DataFrame | None,
    counts: HeadingCounts,
    config: Schedule,
) -> StreamingQuery:
    """Count headings over a stream of (file_id, xml_text), parsing records individually and skipping malformed ones."""

    def apply_batch(batch_df: DataFrame, _batch_id: int) -> None:
        counts.apply(
            drop_deleted(get_latest_heading_sets(batch_df, files_df), deleted_df)
        )

    return config.start(raw_df.writeStream.foreachBatch(apply_batch))
