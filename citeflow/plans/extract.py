"""Extract landed XML files into staged sections."""

from __future__ import annotations

import logging
from collections import Counter
from collections.abc import Collection, Iterator, Mapping, Sequence
from contextlib import contextmanager
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, concat_ws, count_if, lit, when

from citeflow.functions.identifiers import section_number
from citeflow.operators.flatten import required_fields, stage_records
from citeflow.plans.quarantine import log_quarantined
from citeflow.schemas import STAGED_FIELDS, StagedReader, staged_schema
from citeflow.session import create_local_df, union_all
from citeflow.sources.feed import FeedFile, deduplicate_by_section
from citeflow.sources.xml_files import scan_files
from citeflow.storage.staging import ParquetStaging, Staging

log = logging.getLogger(__name__)


@dataclass(frozen=True)
class NewSections:
    """The new sections parsed from a set of files, ready to be staged.

    ``outcomes`` maps every file to the first of these that applies: ignored (not gzip), no_section,
    already_staged, quarantined, duplicate_section (an earlier valid file has the same section), extracted.
    """

    staged: StagedReader
    outcomes: dict[FeedFile, str]
    quarantined: dict[FeedFile, str]

    @property
    def sources(self) -> list[FeedFile]:
        return [
            file for file, outcome in self.outcomes.items() if outcome == "extracted"
        ]


def _get_skip_reason(file: FeedFile, completed_sections: Collection[int]) -> str | None:
    if not file.is_packed:
        return "ignored"
    if file.section_no is None:
        log.warning("skipped %s: its name has no section number", file.path)
        return "no_section"
    return "already_staged" if file.section_no in completed_sections else None


@contextmanager
def read_new_sections(
    spark: SparkSession,
    files: Sequence[FeedFile],
    completed_sections: Collection[int] = (),
    tables: Collection[str] = tuple(STAGED_FIELDS),
) -> Iterator[NewSections]:
    """Parse the files of sections not yet staged into ``tables`` in one pass. Other files are never opened."""
    outcomes = {file: _get_skip_reason(file, completed_sections) for file in files}
    candidates = [file for file in files if outcomes[file] is None]
    if not candidates:
        yield NewSections(
            lambda table: create_local_df(spark, [], staged_schema(table)), outcomes, {}
        )
        return
    with scan_files(spark, candidates, required_fields(*tables)) as scan:
        outcomes.update(dict.fromkeys(scan.quarantined, "quarantined"))
        outcomes.update(dict.fromkeys(scan.sound, "duplicate_section"))
        sources = deduplicate_by_section(scan.sound)
        outcomes.update(dict.fromkeys(sources, "extracted"))
        yield NewSections(
            stage_records(scan.records(sources)), outcomes, scan.quarantined
        )


def extract_sections(
    files: Sequence[FeedFile], staging: Staging
) -> dict[FeedFile, str]:
    """Stage each pending section from its first valid file, and return the outcome of every file.

    This is idempotent. Completed sections are skipped, partially written ones are rewritten, and quarantined files
    are retried, since a valid copy may have landed.
    """
    with read_new_sections(staging.spark, files, staging.sections()) as new_sections:
        log_quarantined(staging.spark, staging.folder, new_sections.quarantined)
        if new_sections.sources:
            staging.append(new_sections.staged, new_sections.sources)
    log.info(
        "extraction into %s: %s",
        staging.folder,
        dict(Counter(new_sections.outcomes.values())),
    )
    return new_sections.outcomes


def extraction_report(
    landed_files: DataFrame, outcomes: Mapping[FeedFile, str], staging: Staging
) -> DataFrame:
    """Report the section, outcome and staged record count for every landed (file_id, folder, file_name).

    Files missing from ``outcomes`` are reported as ignored.
    """
    outcome_rows = [
        (file.folder, file.name, outcome) for file, outcome in outcomes.items()
    ]
    outcomes_df = create_local_df(
        staging.spark, outcome_rows, "folder string, file_name string, outcome string"
    )
    n_records = when(col("outcome") == "extracted", col("count"))
    return (
        landed_files.withColumn("section_no", section_number("file_name"))
        .join(outcomes_df, ["folder", "file_name"], "left")
        .join(staging.read("info").groupBy("section_no").count(), "section_no", "left")
        .select("file_id", "section_no", "outcome", n_records.alias("n_records"))
        .fillna({"outcome": "ignored", "n_records": 0})
    )


def describe_sections(landed_files: DataFrame, staging: ParquetStaging) -> DataFrame:
    """Return each completed section's source file_id and its row count in each staged table."""
    rows = union_all(
        staging.read(table).select("section_no", lit(table).alias("table"))
        for table in STAGED_FIELDS
    )
    count_exprs = {
        f"n_{table}": count_if(col("table") == table) for table in STAGED_FIELDS
    }
    row_counts = rows.groupBy("section_no").agg(
        *[expr.alias(name) for name, expr in count_exprs.items()]
    )
    files = landed_files.select(
        concat_ws("/", "folder", "file_name").alias("file_path"), "file_id"
    )
    return (
        create_local_df(
            staging.spark, staging.sources().items(), "section_no int, file_path string"
        )
        .join(files, "file_path", "left")
        .join(row_counts, "section_no", "left")
        .drop("file_path")
        .fillna(0, list(count_exprs))
    )
