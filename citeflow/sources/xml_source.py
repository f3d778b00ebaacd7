"""A Spark data source for gzip and plain XML files that gathers everything needed to validate a file in one read.

Spark's text reader hides how a file ends, byte order marks and decompression errors, so validating a file with it
takes a second read. This source returns a file's records, trailing bytes, uncompressed size and any gzip error at once.
If the schema has record fields, it parses whole files for them. Otherwise it emits fragments to be parsed downstream.
"""

from __future__ import annotations

import io
import json
import sys
from collections.abc import Iterable, Iterator, Sequence
from contextlib import contextmanager
from typing import NamedTuple

import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.datasource import DataSource, DataSourceReader, InputPartition
from pyspark.sql.types import StructType

from citeflow.functions.record import RECORD_FIELDS
from citeflow.functions.xml import Field, struct
from citeflow.session import register_source
from citeflow.sources.feed import FeedFile
from citeflow.sources.xml_pieces import (
    PIECE_SCHEMA,
    RECORD_END,
    ChunkedTextReader,
    cut,
    parse_file,
    build_parsed_schema,
    extract_root_namespaces,
    to_batches,
)
from citeflow.storage.direct import locate
from citeflow.storage.files import escape_glob

cloudpickle.register_pickle_by_value(sys.modules[__name__])

_BUFFER_BYTES = 1 << 20


class FileSplit(NamedTuple):
    """The fragments that begin in the byte range [``start``, ``end``). Only uncompressed files are splittable."""

    uri: str
    start: int = 0
    end: int | None = None


@contextmanager
def _open_text(uri: str, start: int = 0) -> Iterator[ChunkedTextReader]:
    filesystem, path = locate(uri)
    with io.BufferedReader(filesystem.open_input_file(path), _BUFFER_BYTES) as stream:
        stream.seek(start)
        yield ChunkedTextReader(stream, uri.endswith(".gz"))


def _iter_records(split: FileSplit, shape: Field) -> Iterator[tuple]:
    with _open_text(split.uri) as reader:
        yield from parse_file(split.uri, reader, shape)


def _iter_pieces(split: FileSplit) -> Iterator[tuple]:
    """Yield a split's fragments, each with the root's namespace declarations so that it can be parsed independently."""
    offset = max(split.start - len(RECORD_END), 0)
    namespaces = None
    with _open_text(split.uri, offset) as reader:
        fragments = cut(reader)
        if split.start:
            offset += len(next(fragments))
            with _open_text(split.uri) as header_reader:
                namespaces = b"".join(extract_root_namespaces(next(cut(header_reader))))
        for position, fragment in enumerate(fragments):
            if split.end is not None and offset >= split.end:
                break
            namespaces = (
                b"".join(extract_root_namespaces(fragment))
                if namespaces is None
                else namespaces
            )
            offset += len(fragment)
            yield (split.uri, split.start, position, len(fragment)), (
                fragment,
                namespaces,
                reader.damage,
            )


class _CitationXmlReader(DataSourceReader):
    def __init__(self, tasks: list[list], schema: StructType):
        self._tasks, self._schema = tasks, schema

    def partitions(self) -> Sequence[InputPartition]:
        return list(map(InputPartition, self._tasks))

    def read(self, partition: InputPartition) -> Iterator[pa.RecordBatch]:
        fields = {
            name: RECORD_FIELDS[name]
            for name in self._schema.names
            if name in RECORD_FIELDS
        }
        splits = map(FileSplit._make, partition.value)
        rows = (
            row
            for split in splits
            for row in (
                _iter_records(split, struct(**fields))
                if fields
                else _iter_pieces(split)
            )
        )
        return to_batches(rows, self._schema)


class CitationXml(DataSource):
    """Data source for citation XML. The ``tasks`` option is a JSON list of the splits that each task reads."""

    def schema(self) -> StructType:
        return PIECE_SCHEMA

    def reader(self, schema: StructType) -> DataSourceReader:
        return _CitationXmlReader(json.loads(self.options["tasks"]), schema)


def _load_xml_source(
    spark: SparkSession, tasks: Sequence[Sequence[FileSplit]], schema: StructType
) -> DataFrame:
    return spark.read.load(
        format=register_source(spark, CitationXml),
        schema=schema,
        tasks=json.dumps(tasks),
    )


def read_pieces(spark: SparkSession, splits: Iterable[FileSplit]) -> DataFrame:
    """Read ``PIECE_SCHEMA`` rows, with one task per split. The last fragment of a corrupt archive carries the error."""
    return _load_xml_source(spark, [[split] for split in splits], PIECE_SCHEMA)


def read_records(
    spark: SparkSession, file_groups: Sequence[Sequence[FeedFile]], shape: Field
) -> DataFrame:
    """Read one row per record plus one status row per file, with one task per file group."""
    if not file_groups:
        return spark.createDataFrame([], build_parsed_schema(shape))
    return _load_xml_source(
        spark,
        [[FileSplit(file.uri) for file in group] for group in file_groups],
        build_parsed_schema(shape),
    )


def read_records_through_hadoop(
    spark: SparkSession, files: Sequence[FeedFile], shape: Field
) -> DataFrame:
    """Like ``read_records``, for storage that only Spark can access.

    Each task holds a whole file in memory, still compressed, and empty files produce no rows.
    """

    def parse_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for uri, content in zip(
                batch["file_path"].to_pylist(), batch["content"], strict=True
            ):
                reader = ChunkedTextReader(
                    pa.BufferReader(content.as_buffer()), uri.endswith(".gz")
                )
                yield from to_batches(
                    parse_file(uri, reader, shape), build_parsed_schema(shape)
                )

    binary_df = spark.read.load(
        [escape_glob(file.path) for file in files], "binaryFile"
    )
    return binary_df.select("_metadata.file_path", "content").mapInArrow(
        parse_batches, build_parsed_schema(shape)
    )
