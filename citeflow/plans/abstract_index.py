"""The abstract index: one row per pmid with its latest non-empty abstract from the feed."""

from __future__ import annotations

import logging
from collections.abc import Collection, Mapping, Sequence
from dataclasses import dataclass
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, concat_ws, lit, max_by, struct

from citeflow.functions.record import assemble_abstract
from citeflow.functions.text import or_null
from citeflow.operators.abstracts import (
    ABSTRACT_FIELDS,
    find_abstract_mismatches,
    get_latest_abstracts,
    classify_upserts,
    extract_verbatim_abstracts,
)
from citeflow.operators.records import filter_valid_citations
from citeflow.operators.versions import drop_deleted
from citeflow.plans.quarantine import log_quarantined
from citeflow.session import create_local_df
from citeflow.sources.feed import (
    RELEASE_GLOB,
    FeedFile,
    deduplicate_by_section,
    group_files,
    list_feed_files,
    filter_release_files,
)
from citeflow.sources.xml_files import FeedScan, scan_files
from citeflow.storage.keyed import KeyedTables
from citeflow.storage.scratch import materialize

log = logging.getLogger(__name__)

# A long load commits after this many files or this many compressed bytes per core, whichever comes first.
MAX_FILES_PER_WAVE = 2_000
WAVE_BYTES_PER_CORE = 256 << 20


class NoReleasesError(ValueError):
    """Raised, before anything is written, when the release glob matches no file in the feed."""


class ProcessedFile(NamedTuple):
    """Checkpoint entry for a file with a given size and modification time.

    ``outcome`` is loaded, quarantined, or repaired (loaded after an earlier copy was quarantined). A batch job
    records its ``run_no``, and a streaming job its ``batch_id``.
    """

    file_bytes: int
    modified: int
    outcome: str
    n_abstracts: int
    error: str | None
    run_no: int | None = None
    batch_id: int | None = None


class AbstractIndex(KeyedTables):
    """The persisted abstract index. ``file_path`` is a row's source feed file, or null for an imported row."""

    def __init__(self, spark: SparkSession, folder: str):
        super().__init__(
            spark,
            folder,
            {"abstracts": "pmid bigint, abstract string, file_path string"},
        )

    def abstracts(self) -> DataFrame:
        return self.read("abstracts")

    def import_abstracts(self, abstracts: DataFrame) -> None:
        """Upsert a table of (pmid, abstract) with unique pmids, such as the index of an earlier release."""
        self.upsert(
            abstracts.select(
                "pmid", "abstract", lit(None).cast("string").alias("file_path")
            )
        )

    def finished_files(self) -> dict[str, ProcessedFile]:
        """Return the checkpoint entry of each processed file, keyed by its path relative to the feed."""
        return {
            label: ProcessedFile(*fields)
            for note in self.notes()
            for label, fields in note.items()
        }

    def progress(self) -> DataFrame:
        """Return ``finished_files`` as a DataFrame."""
        schema = (
            "file_path string, file_bytes bigint, modified bigint, outcome string, n_abstracts bigint, error string,"
            " run_no int, batch_id bigint"
        )
        return create_local_df(
            self.spark,
            [(label, *file) for label, file in self.finished_files().items()],
            schema,
        )

    def file_yields(self) -> DataFrame:
        """Return each processed file's outcome, abstract count and abstracts still in the index (``n_indexed``)."""
        indexed_counts = (
            self.abstracts().groupBy("file_path").agg(F.count("*").alias("n_indexed"))
        )
        files = self.progress().select("file_path", "outcome", "n_abstracts")
        return files.join(indexed_counts, "file_path", "left").fillna(0)

    def ingest_report(self, releases: Sequence[FeedFile]) -> DataFrame:
        """Return the ``ingest_stats`` of the processed releases, using only the checkpoint."""
        counts = {
            label: file.n_abstracts
            for label, file in self.finished_files().items()
            if not file.error
        }
        return _running_totals(self.spark, counts, releases)

    def unfinished(self, files: Sequence[FeedFile]) -> list[FeedFile]:
        """Return the files that have not been loaded or quarantined, or that have changed since."""
        fingerprints = {
            label: (file.file_bytes, file.modified)
            for label, file in self.finished_files().items()
        }
        return [
            file
            for file in files
            if fingerprints.get(file.label) != (file.size, file.modified)
        ]

    def load(
        self,
        files: Sequence[FeedFile],
        protected_paths: Collection[str] | None = None,
        **run_info: int,
    ) -> None:
        """Upsert the files' abstracts and checkpoint them in one commit. ``run_info`` is a run_no or a batch_id.

        A stored abstract is not overwritten if its source file comes later in the feed. If ``protected_paths`` is
        given, this applies only to abstracts from those files.
        """
        with scan_files(self.spark, files, ABSTRACT_FIELDS) as scan:
            log_quarantined(self.spark, self.folder, scan.quarantined)
            counts = _count_abstracts_per_file(scan)
            processed = self.finished_files()
            checkpoint = {}
            for file in files:
                error, prior = scan.quarantined.get(file), processed.get(file.label)
                outcome = (
                    "quarantined"
                    if error
                    else "repaired" if prior and prior.outcome != "loaded" else "loaded"
                )
                fields = (
                    file.size,
                    file.modified,
                    outcome,
                    counts.get(file.label, 0),
                    error,
                )
                checkpoint[file.label] = ProcessedFile(*fields, **run_info)
            abstracts = get_latest_abstracts(extract_verbatim_abstracts(scan.records()))
            if protected_paths is None or protected_paths:
                stored = col("stored.file_path")
                is_stale = (stored > col("file_path")) & (
                    protected_paths is None or stored.isin(*protected_paths)
                )
                abstracts = (
                    self.with_stored(abstracts)
                    .filter(~is_stale.eqNullSafe(True))
                    .drop("stored")
                )
            self.upsert(abstracts, note=checkpoint)


@dataclass(frozen=True)
class IndexRun:
    """Result of an abstract job run: the index before and after, the upserted rows, and the ``ingest_stats``."""

    before: DataFrame
    after: DataFrame
    written: DataFrame
    report: DataFrame
    n_releases: int

    def with_actions(self) -> DataFrame:
        """Return the index with each row's action: inserted, updated, unchanged, or kept (not written by this run)."""
        rows = self.after.join(
            classify_upserts(self.before, self.written), "pmid", "left"
        )
        return rows.select(
            "pmid", "abstract", coalesce("action", lit("kept")).alias("action")
        )

    def with_file_indexes(self) -> DataFrame:
        """Return the index with the ``file_index`` of each row's source file, or null if this run did not write it."""
        file_indexes = self.report.select(
            concat_ws("/", "folder", "file_name").alias("file_path"), "file_index"
        )
        return self.after.join(file_indexes, "file_path", "left").select(
            "pmid", "abstract", "file_index"
        )


def find_releases(spark: SparkSession, feed_dir: str, glob: str) -> list[FeedFile]:
    """List the feed files matching ``glob``. Raise ``NoReleasesError`` if none match but the feed has section files."""
    files = list_feed_files(spark, feed_dir)
    releases = filter_release_files(files, glob)
    log.info(
        "%d of the %d files in %s match %s", len(releases), len(files), feed_dir, glob
    )
    if not releases and (
        example := next((file for file in files if file.section_no is not None), None)
    ):
        raise NoReleasesError(
            f"no file in {feed_dir} matches {glob}; the files have names like {example.name}"
        )
    return releases


def _count_abstracts_per_file(scan: FeedScan) -> dict[str, int]:
    """Count and log the abstracts in each valid file. Every record counts, even if its pmid is a duplicate."""
    counts_by_path = dict(
        extract_verbatim_abstracts(scan.records())
        .groupBy("file_path")
        .count()
        .collect()
    )
    counts = {file.label: counts_by_path.get(file.label, 0) for file in scan.sound}
    for label, count in counts.items():
        log.info("%s: %d abstracts", label, count)
    return counts


def _running_totals(
    spark: SparkSession, counts: Mapping[str, int], releases: Sequence[FeedFile]
) -> DataFrame:
    rows, total = [], 0
    for file_index, file in enumerate(releases):
        if file.label in counts:
            total += counts[file.label]
            rows.append((file_index, file.folder, file.name, counts[file.label], total))
    log.info("%d abstracts in %d of %d files", total, len(rows), len(releases))
    schema = "file_index int, folder string, file_name string, n_abstracts bigint, running_total bigint"
    return create_local_df(spark, rows, schema)


def ingest_stats(scan: FeedScan, releases: Sequence[FeedFile]) -> DataFrame:
    """Return the position in ``releases``, abstract count and running total for each valid file in a scan."""
    return _running_totals(
        scan.records().sparkSession, _count_abstracts_per_file(scan), releases
    )


def load_abstracts(
    spark: SparkSession,
    feed_dir: str,
    index: AbstractIndex | str,
    glob: str = RELEASE_GLOB,
    wave_files: int = MAX_FILES_PER_WAVE,
    wave_bytes: float | None = None,
) -> DataFrame:
    """Load unprocessed releases in waves (batches of files) and return the ingest report for all processed files.

    Each wave commits its abstracts and checkpoint atomically. After an interruption, readers see every committed
    wave, and a rerun resumes without reopening processed files. Late-arriving and repaired files are also loaded and
    keep their precedence in feed order, so the index matches that of an uninterrupted run. A valid file that is
    replaced is reloaded too; rows are never deleted, so abstracts found only in its old copy remain.
    """
    index = AbstractIndex(spark, index) if isinstance(index, str) else index
    releases = find_releases(spark, feed_dir, glob)
    processed = index.finished_files()
    run_no = 1 + max((file.run_no or 0 for file in processed.values()), default=0)
    wave_bytes = (
        wave_bytes or WAVE_BYTES_PER_CORE * spark.sparkContext.defaultParallelism
    )
    waves = group_files(index.unfinished(releases), wave_bytes, wave_files)
    for wave_no, wave in enumerate(waves, start=1):
        protected_paths = [
            file.label
            for file in releases
            if file.label in processed and file.label > wave[0].label
        ]
        index.load(wave, protected_paths, run_no=run_no)
        log.info(
            "run %d committed wave %d of %d, up to %s",
            run_no,
            wave_no,
            len(waves),
            wave[-1].label,
        )
    return index.ingest_report(releases)


def upsert_abstracts(
    spark: SparkSession,
    feed_dir: str,
    index_dir: str,
    start_index: int = 0,
    glob: str = RELEASE_GLOB,
) -> IndexRun:
    """Upsert a feed's abstracts into the index at ``index_dir``, creating it if needed.

    Releases before ``start_index`` are not opened, and those that cannot be parsed are skipped and reported. The
    upsert is a single commit, so an interruption leaves the index unchanged; prefer ``load_abstracts`` for long loads.
    """
    if start_index < 0:
        raise ValueError(f"the start index must not be negative: {start_index}")
    releases = find_releases(spark, feed_dir, glob)
    index = AbstractIndex(spark, index_dir)
    before = index.abstracts()
    with scan_files(spark, releases[start_index:], ABSTRACT_FIELDS) as scan:
        log_quarantined(spark, index_dir, scan.quarantined)
        written = index.upsert(
            get_latest_abstracts(extract_verbatim_abstracts(scan.records()))
        )
        return IndexRun(
            before,
            index.abstracts(),
            written,
            ingest_stats(scan, releases),
            len(releases),
        )


def ingest_report(
    spark: SparkSession, feed_dir: str, glob: str = RELEASE_GLOB
) -> DataFrame:
    """Return the ``ingest_stats`` of a whole feed without writing an index."""
    releases = find_releases(spark, feed_dir, glob)
    with scan_files(spark, releases, ABSTRACT_FIELDS) as scan:
        return ingest_stats(scan, releases)


def compare_abstract_sources(
    spark: SparkSession,
    feed_dir: str,
    deleted: DataFrame | None,
    glob: str = RELEASE_GLOB,
) -> DataFrame:
    """Find abstracts that differ between a snapshot and an index built only from this feed. Parses the feed once."""
    files = list_feed_files(spark, feed_dir)
    releases = set(filter_release_files(files, glob))
    files_to_scan = [file for file in files if file in releases or file.is_section_file]
    with scan_files(spark, files_to_scan, ["passages", *ABSTRACT_FIELDS]) as scan:
        index = get_latest_abstracts(
            extract_verbatim_abstracts(
                scan.records(filter_release_files(scan.sound, glob))
            )
        )
        latest_abstract = max_by(
            or_null(assemble_abstract()), struct("section_no", -col("ordinal"))
        )
        records = filter_valid_citations(
            scan.records(deduplicate_by_section(scan.sound))
        )
        snapshot = drop_deleted(
            records.groupBy("pmid").agg(latest_abstract.alias("abstract")), deleted
        )
        return materialize(find_abstract_mismatches(snapshot, index))
