"""Maintain the version list from a stream of staged records and a stream of deletions."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, lit, max_by, struct
from pyspark.sql.streaming import StreamingQuery

from citeflow.functions.identifiers import parse_pmcid
from citeflow.operators.versions import precedence
from citeflow.schemas import VERSION_KEY, VERSIONS_SCHEMA
from citeflow.session import union_all
from citeflow.sources.deletions import deleted_pmids
from citeflow.storage.keyed import KeyedTables
from citeflow.streaming.runner import Schedule


def _event_priority(prefix: str = "") -> Column:
    return struct(f"{prefix}is_deletion", precedence(prefix).alias("precedence"))


class StoredVersionList(KeyedTables):
    """Store the highest-priority event per pmid: a deletion if any, otherwise the first line of the highest section.

    Priority does not depend on arrival order, so upserts are idempotent and batches can be applied in any order.
    """

    def __init__(self, spark: SparkSession, folder: str):
        super().__init__(
            spark,
            folder,
            {"events": f"{VERSIONS_SCHEMA}, line_id bigint, is_deletion boolean"},
        )

    def versions(self) -> DataFrame:
        return (
            self.read("events")
            .filter(~col("is_deletion"))
            .select(*VERSION_KEY, "pmcid")
        )

    def apply(self, events_df: DataFrame) -> None:
        top_events_df = events_df.groupBy("pmid").agg(
            max_by(struct(*events_df.columns), _event_priority()).alias("event")
        )
        joined_df = self.with_stored(top_events_df.select("event.*"))
        self.upsert(
            joined_df.filter(
                col("stored").isNull()
                | (_event_priority() > _event_priority("stored."))
            ).drop("stored")
        )


def stream_version_list(
    ids_df: DataFrame,
    deletion_lines_df: DataFrame,
    version_list: StoredVersionList,
    config: Schedule,
) -> StreamingQuery:
    """Upsert streams of staged id rows and deletion lines. Deletions take precedence regardless of arrival order."""
    records_df = ids_df.dropna(subset="pmid").select(
        *VERSION_KEY,
        parse_pmcid("pmc").alias("pmcid"),
        "line_id",
        lit(False).alias("is_deletion"),
    )
    deletions_df = deleted_pmids(deletion_lines_df).withColumn("is_deletion", lit(True))
    events_df = union_all([records_df, deletions_df])
    return config.start(
        events_df.writeStream.foreachBatch(
            lambda batch_df, _batch_id: version_list.apply(batch_df)
        )
    )
