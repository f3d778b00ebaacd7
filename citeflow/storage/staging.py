"""Staging storage: the full version history of every record, in six tables written once per section."""

from __future__ import annotations

import gzip
from collections import defaultdict
from collections.abc import Mapping, Sequence
from functools import partial
from typing import Protocol

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import (
    col,
    concat_ws,
    count,
    floor,
    lit,
    monotonically_increasing_id,
    struct,
)

from citeflow.operators.skew import skew_join
from citeflow.operators.versions import BucketedHistory
from citeflow.schemas import (
    ORDINAL_BITS,
    STAGED_FIELDS,
    StagedReader,
    staged_columns,
    staged_schema,
)
from citeflow.session import (
    run_concurrently,
    full_parallelism,
    create_local_df,
    union_all,
)
from citeflow.sources import section_files
from citeflow.sources.feed import FeedFile
from citeflow.storage.buckets import read_buckets, write_buckets
from citeflow.storage.commits import CommitLog, ConcurrentWriteError
from citeflow.storage.direct import concatenate, is_reachable
from citeflow.storage.files import FileSystem, generate_unique_name
from citeflow.storage.scratch import materialize_with_metrics

# Each bucket is read by a single task, so pmids with more rows than this in one load are stored unbucketed.
HOT_PMID_ROWS = 100_000

# Records per gzip member in a text section. Each member is compressed by a single task.
MEMBER_RECORDS = 10_000


class Staging(Protocol):
    """Format-independent interface to a staging area."""

    spark: SparkSession
    folder: str

    def sections(self) -> set[int]:
        """Return the committed section numbers."""

    def read(self, table: str) -> DataFrame:
        """Read one table across all committed sections."""

    def history(self) -> StagedReader:
        """Return a reader for all tables, using the most efficient layout for version resolution."""

    def append(self, staged: StagedReader, sources: Sequence[FeedFile]) -> None:
        """Append the sections of ``sources``. Each becomes visible only once all six of its tables are written."""


class ParquetStaging:
    """Staging stored as ``<table>/load=<id>/section_no=<n>/*.parquet``. A load is visible once it is in the commit log.

    If ``buckets`` is set, this and all later loads are bucketed by pmid under ``buckets/<table>/load=<id>`` instead.
    Each load is then shuffled once, at staging time, and rebuilds join the history without a shuffle. The bucket count
    cannot be changed later, so aim for about 1 GB of the largest table per bucket.
    """

    def __init__(self, spark: SparkSession, folder: str, buckets: int | None = None):
        self.spark = spark
        self.folder = folder
        self._buckets = buckets
        self._log = CommitLog(spark, folder)

    def buckets(self) -> int | None:
        """Return the bucket count, or None if staging is not bucketed."""
        stored_buckets = next(
            (entry["buckets"] for entry in self._log.entries() if "buckets" in entry),
            self._buckets,
        )
        if self._buckets not in (None, stored_buckets):
            raise ValueError(
                f"{self.folder} has {stored_buckets} buckets; compact it into a new folder to change that"
            )
        return stored_buckets

    def sources(self) -> dict[int, str | None]:
        """Map each committed section to its source file, or to None if the source is unknown."""
        return {
            section: file
            for entry in self._log.entries()
            for section, file in entry["sections"]
        }

    def sections(self) -> set[int]:
        return set(self.sources())

    def read(self, table: str) -> DataFrame:
        return self.history()(table)

    def history(self) -> StagedReader:
        """Return a point-in-time reader over the committed loads."""
        entries = self._log.entries()
        unbucketed_reader = partial(self._loose, entries)
        bucketed_entries = [entry for entry in entries if "buckets" in entry]
        return (
            BucketedHistory(
                partial(self._in_buckets, bucketed_entries), unbucketed_reader
            )
            if bucketed_entries
            else unbucketed_reader
        )

    def _in_buckets(self, entries: list[dict], table: str) -> DataFrame:
        folder = f"{self.folder}/buckets/{table}"
        load_ids = [entry["bucketed"] for entry in entries]
        return read_buckets(
            self.spark, folder, load_ids, staged_schema(table), entries[0]["buckets"]
        )

    def _loose(self, entries: list[dict], table: str) -> DataFrame:
        schema = staged_schema(table)
        adopted_paths = [
            entry["adopted"][table]
            for entry in entries
            if table in entry.get("adopted", ())
        ]
        dfs = [self.spark.read.schema(schema).parquet(path) for path in adopted_paths]
        if load_paths := [
            self._path(table, entry["load"]) for entry in entries if "load" in entry
        ]:
            reader = self.spark.read.schema(f"{schema}, load string").option(
                "basePath", f"{self.folder}/{table}"
            )
            dfs.append(reader.parquet(*load_paths))
        return union_all(dfs or [create_local_df(self.spark, [], schema)]).select(
            *staged_columns(table)
        )

    def append(self, staged: StagedReader, sources: Sequence[FeedFile]) -> None:
        self.load(staged, {file.section_no: file.label for file in sources})

    def load(self, staged: StagedReader, sections: Mapping[int, str | None]) -> None:
        """Write the six tables, then commit them atomically."""
        load_id, entry, unbucketed_reader = (
            generate_unique_name(),
            {"sections": sorted(sections.items())},
            staged,
        )
        if buckets := self.buckets():
            unbucketed_reader = self._write_buckets(staged, load_id, buckets)
            entry |= {"bucketed": load_id, "buckets": buckets}
        if unbucketed_reader:
            run_concurrently(
                self.spark,
                lambda table: self._write(table, unbucketed_reader(table), load_id),
                STAGED_FIELDS,
            )
            entry["load"] = load_id
        if conflicts := self.sections() & set(sections):
            raise ConcurrentWriteError(
                f"sections {sorted(conflicts)} have meanwhile been staged in {self.folder}"
            )
        self._log.append(entry)

    def _write_buckets(
        self, staged: StagedReader, load_id: str, buckets: int
    ) -> StagedReader | None:
        """Write the bucketed tables without hot pmids. Return a reader for the excluded rows, if there are any."""
        counts_df = (
            union_all(staged(table).select("pmid") for table in STAGED_FIELDS)
            .groupBy("pmid")
            .count()
        )
        # Null pmids also share one bucket. Wrapping the join key in a struct makes the join null-safe.
        join_key = struct("pmid").alias("key")
        hot_keys_df, metrics = materialize_with_metrics(
            counts_df.filter(col("count") > HOT_PMID_ROWS).select(join_key),
            n=count("*"),
        )

        def filter_by_hot_keys(table: str, how: str) -> DataFrame:
            filtered_df = (
                skew_join(staged(table).select("*", join_key), hot_keys_df, "key", how)
                if metrics["n"]
                else staged(table)
            )
            return filtered_df.select(*staged_columns(table))

        def write_table(table: str) -> None:
            write_buckets(
                filter_by_hot_keys(table, "left_anti"),
                f"{self.folder}/buckets/{table}",
                load_id,
                buckets,
            )

        run_concurrently(self.spark, write_table, STAGED_FIELDS)
        return partial(filter_by_hot_keys, how="left_semi") if metrics["n"] else None

    def adopt(self, paths: Mapping[str, str]) -> None:
        """Register existing Parquet tables in place, and mark the sections in their ids table as committed."""
        ids_df = self.spark.read.schema(staged_schema("ids")).parquet(paths["ids"])
        resolved_paths = {
            table: FileSystem(self.spark).describe(path).path
            for table, path in paths.items()
        }
        self._log.append(
            {
                "adopted": resolved_paths,
                "sections": [
                    (section, None) for section in get_distinct_sections(ids_df)
                ],
            }
        )

    def unused_folders(self) -> list[str]:
        """List the folders of uncommitted loads, including any load still in progress."""
        committed_names = {
            f"load={entry.get(key)}"
            for entry in self._log.entries()
            for key in ("load", "bucketed")
        }
        folders = [
            f"{self.folder}/{prefix}{table}"
            for prefix in ("", "buckets/")
            for table in STAGED_FIELDS
        ]
        return [
            path
            for folder in folders
            for path in FileSystem(self.spark).other_folders(folder, committed_names)
        ]

    def _path(self, table: str, load_id: str) -> str:
        return f"{self.folder}/{table}/load={load_id}"

    def _write(self, table: str, df: DataFrame, load_id: str) -> None:
        df.select(*staged_columns(table)).write.partitionBy("section_no").parquet(
            self._path(table, load_id)
        )


class TextStaging:
    """Staging stored as one folder per section, named by its digits, with six gzip text files in record order.

    Each section is assembled in a hidden folder and renamed into place, so the file system must support atomic folder
    renames. The layout is independent of section size: a large table is compressed in parallel, and the gzip members
    are concatenated into a single file. If sections are also too large for one task to read, set ``part_records`` to
    store every table as a folder of ordered part files with that many records each.
    """

    def __init__(
        self, spark: SparkSession, folder: str, part_records: int | None = None
    ):
        self.spark = spark
        self.folder = folder
        self._part_records = part_records
        self._files = FileSystem(spark)

    def sections(self) -> set[int]:
        folder_names = [
            entry.name for entry in self._files.list(self.folder) if entry.is_folder
        ]
        return {int(name) for name in folder_names if name.isascii() and name.isdigit()}

    def lines(self, table: str | None = None) -> DataFrame:
        """Read the raw lines of one table, or of all tables by default."""
        if not self._files.exists(self.folder):
            return create_local_df(self.spark, [], section_files.LINES_SCHEMA)
        return section_files.read_section_lines(self.spark, self.folder, table)

    def read(self, table: str) -> DataFrame:
        return section_files.to_staged_table(
            section_files.split_lines(self.lines(table)), table
        )

    def history(self) -> StagedReader:
        return self.read

    def append(self, staged: StagedReader, sources: Sequence[FeedFile]) -> None:
        with self._files.work_folder(self.folder, ".incoming-") as work_dir:
            uri = self._files.describe(work_dir).uri
            records_per_part = self._part_records or (
                MEMBER_RECORDS if is_reachable(uri) else 1 << ORDINAL_BITS
            )
            parts = self._write_parts(
                staged, sources, f"{work_dir}/parts", records_per_part
            )
            if not self._part_records:
                parts.update(self._joined(parts, work_dir, uri))

            def commit_section(file: FeedFile) -> None:
                temp_dir = f"{work_dir}/{file.section_digits}"
                for table, name in section_files.FILE_NAMES.items():
                    self._assemble(parts[file.section_no, table], f"{temp_dir}/{name}")
                self._files.move(temp_dir, f"{self.folder}/{file.section_digits}")

            run_concurrently(self.spark, commit_section, sources)

    def _joined(
        self, parts: dict[tuple, dict[int, str]], folder: str, uri: str
    ) -> dict[tuple, dict[int, str]]:
        """Concatenate each multi-part table into one file. Concatenated gzip members form a valid gzip file."""
        multipart_tables = {
            key: sorted(paths.items()) for key, paths in parts.items() if len(paths) > 1
        }
        file_names = concatenate(
            self.spark,
            [
                [self._files.uri(path) for _, path in table_parts]
                for table_parts in multipart_tables.values()
            ],
            uri,
        )
        return {
            key: {0: f"{folder}/{name}"}
            for key, name in zip(multipart_tables, file_names, strict=True)
        }

    def _write_parts(
        self, staged: StagedReader, sources: Sequence[FeedFile], folder: str, size: int
    ) -> dict[tuple, dict[int, str]]:
        """Write all lines in one job, with one file per section, table and part. Return the paths by those keys."""
        section_digits = [(file.section_no, file.section_digits) for file in sources]
        digits_df = create_local_df(
            self.spark, section_digits, "section_no int, digits string"
        )
        part_expr = floor(col("line_id") % (1 << ORDINAL_BITS) / size)
        lines_df = union_all(
            staged(table)
            .withColumn("within_record", monotonically_increasing_id())
            .join(digits_df, "section_no")
            .select(
                concat_ws("-", "section_no", lit(table), part_expr).alias("target"),
                "line_id",
                "within_record",
                section_files.format_line(table, col("digits")).alias("line"),
            )
            for table in STAGED_FIELDS
        )
        n_partitions = full_parallelism(self.spark)
        sorted_df = lines_df.repartition(n_partitions, "target").sortWithinPartitions(
            "target", "line_id", "within_record"
        )
        writer = (
            sorted_df.select("target", "line")
            .write.option("maxRecordsPerFile", 0)
            .partitionBy("target")
        )
        writer.text(folder, compression="gzip")

        parts = defaultdict(dict)
        for path in self._files.glob(folder, "target=*/part-*"):
            section, table, part_no = (
                path.split("/")[-2].removeprefix("target=").split("-")
            )
            parts[int(section), table][int(part_no)] = path
        return parts

    def _assemble(self, parts: dict[int, str], target: str) -> None:
        for part_no, path in (parts or {0: None}).items():
            destination = (
                f"{target}/{section_files.PART_NAME_TEMPLATE.format(part_no)}"
                if self._part_records
                else target
            )
            if path:
                self._files.move(path, destination)
            else:
                self._files.create(destination, gzip.compress(b""))


def get_distinct_sections(ids: DataFrame) -> list[int]:
    """Return the sorted distinct sections of a staged table. There is one per feed file, so collecting is safe."""
    return sorted(
        row.section_no for row in ids.select("section_no").distinct().collect()
    )
