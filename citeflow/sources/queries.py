"""Queries that run the source readers on a directory of Parquet tables. Each takes the session and that directory."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from citeflow.sources import deletions, manifest, section_files
from citeflow.sources.tables import Tables


def feed_manifest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each landed file with its section, file index, element count and whether it arrived out of order."""
    tables = Tables(spark, data_dir)
    return manifest.build_feed_manifest(
        tables.read("feed_files"), tables.read("feed_records")
    )


def scan_section_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse the lines of all section files into rows. Lines without a numeric pmid are counted, logged and dropped."""
    split_df = section_files.split_lines(
        section_files.parse_line_paths(Tables(spark, data_dir).read("section_lines"))
    )
    section_files.count_dropped_lines(split_df)
    return split_df.dropna(subset="pmid")


def scan_deletion_list(spark: SparkSession, data_dir: str) -> DataFrame:
    """The distinct lines of the deletion list; those with a null pmid can never match a citation."""
    return deletions.summarize_deletion_lines(
        Tables(spark, data_dir).read("deleted_pmids")
    )
