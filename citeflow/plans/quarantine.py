"""Quarantine files and records that cannot be loaded, so that a load can continue without them."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, when

from citeflow.operators.records import classify_records
from citeflow.session import create_local_df
from citeflow.sources.feed import FeedFile
from citeflow.sources.xml_files import scan_files
from citeflow.storage.commits import CommitLog
from citeflow.storage.outputs import replace_table
from citeflow.storage.scratch import materialize


def _quarantine_log(spark: SparkSession, folder: str) -> CommitLog:
    return CommitLog(spark, f"{folder}/.quarantine")


def log_quarantined(
    spark: SparkSession, folder: str, errors: Mapping[FeedFile, str]
) -> None:
    """Append the files that failed to load to the quarantine log in a job's output folder."""
    if errors:
        _quarantine_log(spark, folder).append(
            {file.label: [file.size, error] for file, error in errors.items()}
        )


def read_quarantined_files(spark: SparkSession, folder: str) -> DataFrame:
    """Return every file ever quarantined by a job writing to ``folder``, with its latest size on disk and error."""
    latest = {
        label: details
        for entry in _quarantine_log(spark, folder).entries()
        for label, details in entry.items()
    }
    rows = [(label, *details) for label, details in latest.items()]
    return create_local_df(
        spark, rows, "file_path string, file_bytes bigint, error string"
    )


def quarantine_files(
    spark: SparkSession, files: Sequence[FeedFile], report_dir: str
) -> DataFrame:
    """Validate files without loading them, and write a report of those that cannot be decompressed or parsed.

    One malformed record quarantines the whole file. ``text_bytes`` is the size of the text that could be decompressed.
    """
    with scan_files(spark, files) as scan:
        rows = [
            (file.label, scan.text_bytes[file], error)
            for file, error in scan.quarantined.items()
        ]
    return replace_table(
        create_local_df(
            spark, rows, "file_path string, text_bytes bigint, error string"
        ),
        report_dir,
    )


def validate_records(raw_df: DataFrame, quarantine_dir: str) -> DataFrame:
    """Return the status and pmid of each (record_id, xml_text), and write rejected records to ``quarantine_dir``.

    The XML is parsed once, and the raw text is retained only for rejected records.
    """
    is_rejected = col("status") != "valid"
    classified = classify_records(
        raw_df.select("record_id", "xml_text", col("xml_text").alias("text"))
    )
    statuses = materialize(
        classified.withColumn("text", when(is_rejected, col("text")))
    )
    rejected = (
        statuses.filter(is_rejected)
        .select("record_id", "status", "text")
        .toDF("record_id", "reason", "xml_text")
    )
    replace_table(rejected, quarantine_dir)
    return statuses.drop("text")
