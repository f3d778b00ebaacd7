"""Read gzip and plain XML files into one row per citation record, and quarantine those that are not well-formed.

Each file is read once (``xml_source``) and is never loaded fully into memory. A regular-sized file is streamed through
one parser in the task that decompresses it. A larger file is split after each record end tag, and its fragments are
parsed across the cluster. It is valid if the first fragment opens the root, the last closes it and all of them parse.

Some valid XML cannot be split this way, for example an end tag inside a comment or entities declared in the prolog.
Large files like this are detected and are the only ones read a second time, using a single parser.
"""

from __future__ import annotations

import logging
import math
from collections import defaultdict
from collections.abc import Iterable, Iterator, Sequence
from contextlib import contextmanager
from functools import partial
from itertools import accumulate, pairwise
from typing import NamedTuple

from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, floor, struct, substring_index, when

from citeflow.functions.record import record_pmid, build_record_schema
from citeflow.functions.xml import Field
from citeflow.session import create_local_df, union_all
from citeflow.sources.feed import FeedFile, group_files, list_feed_files
from citeflow.sources.xml_pieces import ParseOutcome, parse_pieces, build_parsed_schema
from citeflow.sources.xml_source import (
    FileSplit,
    read_pieces,
    read_records,
    read_records_through_hadoop,
)
from citeflow.storage.direct import is_reachable
from citeflow.storage.scratch import materialize, scratch_folder

log = logging.getLogger(__name__)

# Compressed bytes per task: the total file size divided by the number of cores, clamped to these bounds.
MIN_TASK_BYTES = 2 << 20
MAX_TASK_BYTES = 64 << 20

# Fragments are shuffled in contiguous runs of this length, so each task sees few files and writes few part files.
RUN_LENGTH = 1_024


def _parse_files(
    spark: SparkSession, files: Sequence[FeedFile], shape: Field
) -> DataFrame:
    """Parse files in evenly sized tasks. Gzip is not splittable, so large archives are shuffled after decompression."""
    if not all(map(is_reachable, {file.uri.rpartition("/")[0] for file in files})):
        return read_records_through_hadoop(spark, files, shape)
    num_cores = spark.sparkContext.defaultParallelism
    total_bytes = sum(file.size for file in files)
    task_bytes = min(max(total_bytes / num_cores, MIN_TASK_BYTES), MAX_TASK_BYTES)
    split_bytes = spark._jsparkSession.sessionState().conf().filesMaxPartitionBytes()
    large_gzip = [file for file in files if file.is_packed and file.size > task_bytes]
    large_plain = [
        file for file in files if not file.is_packed and file.size > split_bytes
    ]
    fragment_dfs = []
    if large_gzip:
        num_partitions = max(
            num_cores, math.ceil(sum(file.size for file in large_gzip) / task_bytes)
        )
        run_id = floor(col("position") / RUN_LENGTH)
        fragment_dfs.append(
            read_pieces(
                spark, (FileSplit(file.uri) for file in large_gzip)
            ).repartition(num_partitions, "uri", run_id)
        )
    if large_plain:
        splits = (
            FileSplit(file.uri, *bounds)
            for file in large_plain
            for bounds in pairwise([*range(0, file.size, split_bytes), None])
        )
        fragment_dfs.append(read_pieces(spark, splits))
    parsed_dfs = [
        df.mapInArrow(partial(parse_pieces, shape=shape), build_parsed_schema(shape))
        for df in fragment_dfs
    ]
    # Schedule the largest files first so that tasks finish at about the same time.
    small_files = sorted(
        set(files).difference(large_gzip, large_plain),
        key=lambda file: (-file.size, file.path),
    )
    return union_all(
        [
            *parsed_dfs,
            read_records(
                spark,
                group_files(small_files, min(total_bytes / num_cores, task_bytes)),
                shape,
            ),
        ]
    )


def _collect_block_summaries(parsed_df: DataFrame) -> dict[str, list[Row]]:
    """Collect one summary row per block, grouped by file URI and sorted by block."""
    position = col("position")
    summary_df = parsed_df.groupBy("uri", "block").agg(
        F.min(position).alias("first"),
        F.max(position).alias("last"),
        F.sum("text_bytes").alias("text_bytes"),
        F.max(when(col("opens"), position)).alias("opens_at"),
        F.min(when(col("closes"), position)).alias("closes_at"),
        F.min(
            when(col("fault").isNotNull(), struct(position, "fault", "certain"))
        ).alias("problem"),
        F.max(when(col("decides"), struct("fault"))).alias("decision"),
    )
    blocks_by_uri = defaultdict(list)
    for row in sorted(summary_df.collect(), key=lambda row: row.block):
        blocks_by_uri[row.uri].append(row)
    return blocks_by_uri


def _compute_block_offsets(blocks: list[Row]) -> dict[int, int]:
    """Map each block of a file to the offset that converts a fragment's position to its 0-based index in the file."""
    start_indexes = accumulate(
        (block.last - block.first + 1 for block in blocks), initial=0
    )
    return {
        block.block: start_index - block.first
        for block, start_index in zip(blocks, start_indexes, strict=False)
    }


def _validate_blocks(blocks: list[Row]) -> tuple[bool, str | None]:
    """Return whether a file's block summaries are conclusive and, if so, its error message (None if it is valid)."""
    if not blocks:
        return True, "the file is empty"
    first_block = blocks[0]
    last_block = blocks[-1]
    offsets = _compute_block_offsets(blocks)
    if last_block.decision:
        return True, last_block.decision.fault
    if [block.opens_at for block in blocks if block.opens_at is not None] != [
        first_block.first
    ]:
        return False, None
    error_block = next((block for block in blocks if block.problem), None)
    if error_block and error_block.problem.certain:
        return (
            True,
            f"{error_block.problem.fault} at record {error_block.problem.position + offsets[error_block.block] + 1}",
        )
    close_positions = [
        block.closes_at for block in blocks if block.closes_at is not None
    ]
    root_is_open = (
        not first_block.problem or first_block.problem.position > first_block.first
    )
    if root_is_open and not close_positions:
        return (
            True,
            f"the file breaks off at record {last_block.last + offsets[last_block.block] + 1}",
        )
    return not error_block and close_positions == [last_block.last], None


class _ParseResult(NamedTuple):
    """Result of one parsing pass. ``shifts`` holds block offsets of valid files, ``faults`` errors of invalid ones."""

    parsed: DataFrame
    shifts: dict[FeedFile, dict[int, int]]
    faults: dict[FeedFile, str]
    text_bytes: dict[FeedFile, int]


def _judge(files: Sequence[FeedFile], parsed_df: DataFrame, path: str) -> _ParseResult:
    result = _ParseResult(materialize(parsed_df, path), {}, {}, {})
    blocks_by_uri = _collect_block_summaries(result.parsed)
    for file in files:
        is_conclusive, error = _validate_blocks(blocks_by_uri[file.uri])
        result.text_bytes[file] = sum(
            block.text_bytes for block in blocks_by_uri[file.uri]
        )
        if is_conclusive and error:
            result.faults[file] = error
        elif is_conclusive:
            result.shifts[file] = _compute_block_offsets(blocks_by_uri[file.uri])
    return result


def _add_provenance_columns(
    result: _ParseResult, files: Sequence[FeedFile]
) -> DataFrame:
    block_rows = [
        (file.uri, block, offset, file.label, file.section_no)
        for file in files
        for block, offset in result.shifts.get(file, {}).items()
    ]
    schema = "uri string, block long, shift long, file_path string, section_no int"
    return (
        result.parsed.filter(~col("closes"))
        .join(
            create_local_df(result.parsed.sparkSession, block_rows, schema),
            ["uri", "block"],
        )
        .withColumn("ordinal", col("position") + col("shift"))
        .drop("uri", "block", "position", "shift", "text_bytes", *ParseOutcome._fields)
    )


class FeedScan:
    """The result of ``scan_files``. ``sound`` lists the well-formed files; ``quarantined`` maps the rest to an error.

    ``text_bytes`` maps every file to the number of uncompressed bytes that could be read from it.
    """

    def __init__(self, files: Sequence[FeedFile], passes: Sequence[_ParseResult]):
        self._passes = [result for result in passes if result.shifts] or passes[:1]
        self.quarantined = {
            file: error for result in passes for file, error in result.faults.items()
        }
        self.sound = [file for file in files if file not in self.quarantined]
        self.text_bytes = passes[0].text_bytes

    def records(self, files: Sequence[FeedFile] | None = None) -> DataFrame:
        """Return the records, including invalid ones, of the given well-formed files (all of them by default).

        Besides ``pmid`` and the record fields, each row has provenance columns: ``file_path`` within the feed,
        ``section_no`` and ``ordinal``, the record's 0-based index in its file.
        """
        record_dfs = [
            _add_provenance_columns(result, self.sound if files is None else files)
            for result in self._passes
        ]
        return union_all(record_dfs).withColumn("pmid", record_pmid())


@contextmanager
def scan_files(
    spark: SparkSession, files: Iterable[FeedFile], fields: Iterable[str] = ()
) -> Iterator[FeedScan]:
    """Parse files once, extracting the given record fields. The records are available until the ``with`` block exits.

    Records are materialized to scratch storage rather than cached, so the validation results and the records come
    from the same read even if an executor is lost or a file is replaced in the meantime.
    """
    files, shape = list(dict.fromkeys(files)), build_record_schema(fields)
    with scratch_folder(spark, "scan") as scratch_dir:
        passes = [
            first_pass := _judge(
                files, _parse_files(spark, files, shape), f"{scratch_dir}/first"
            )
        ]
        if retry_files := [
            file
            for file in files
            if file not in first_pass.shifts and file not in first_pass.faults
        ]:
            passes.append(
                _judge(
                    retry_files,
                    read_records(spark, group_files(retry_files, 0), shape),
                    f"{scratch_dir}/second",
                )
            )
        scan = FeedScan(files, passes)
        for file, error in scan.quarantined.items():
            log.warning("quarantined %s (%d bytes): %s", file.path, file.size, error)
        yield scan


def scan_citations(spark: SparkSession, feed_dir: str) -> DataFrame:
    """List every record, valid or not, in a feed's well-formed XML files, along with its location."""
    files = [
        file
        for file in list_feed_files(spark, feed_dir)
        if file.name.endswith((".xml", ".xml.gz"))
    ]
    with scan_files(spark, files, ["has_data"]) as scan:
        inventory_df = scan.records().select(
            substring_index("file_path", "/", 1).alias("folder"),
            substring_index("file_path", "/", -1).alias("file_name"),
            "ordinal",
            "section_no",
            "pmid_text",
            "has_article",
            "has_data",
        )
        return materialize(inventory_df)
