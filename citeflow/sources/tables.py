"""Read a mirror stored as a directory of Parquet tables, each at ``<folder>/<name>.parquet``."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

from citeflow.operators.corpus import Corpus
from citeflow.operators.skew import ensure_parallelism
from citeflow.schemas import STAGED_FIELDS, staged_schema
from citeflow.sources.deletions import deleted_pmids

TABLE_SCHEMAS = {
    "feed_files": "file_id bigint, folder string, file_name string, landed_at timestamp, prolog string, epilog string",
    "feed_records": "record_id bigint, file_id bigint, xml_text string",
    "section_lines": "line_id bigint, file_path string, line_text string",
    "deleted_pmids": "line_text string",
    "abstract_store": "pmid bigint, abstract string",
    "lookup_requests": "request_id bigint, requested_at timestamp, key_kind string, key_value string",
    **{f"staged_{table}": staged_schema(table) for table in STAGED_FIELDS},
}


@dataclass(frozen=True)
class Tables:
    """Reads the tables in a directory with explicit schemas, avoiding an eager read for schema inference."""

    spark: SparkSession
    folder: str

    def path(self, name: str) -> str:
        return f"{self.folder}/{name}.parquet"

    def read(self, name: str) -> DataFrame:
        return self.spark.read.schema(TABLE_SCHEMAS[name]).parquet(self.path(name))

    def staged(self, table: str) -> DataFrame:
        """Read one of the six staged tables, including every version of every record."""
        return self.read(f"staged_{table}")

    def raw_records(self) -> DataFrame:
        """Return (record_id, xml_text) for every top-level feed element, partitioned for parallel parsing."""
        return ensure_parallelism(
            self.read("feed_records").select("record_id", "xml_text")
        )

    def deleted(self) -> DataFrame:
        """The pmids on the deletion list."""
        return deleted_pmids(self.read("deleted_pmids"))

    def corpus(self) -> Corpus:
        """Return the current corpus: the latest version of each citation, excluding deleted ones."""
        return Corpus.resolve(self.staged, self.deleted())
