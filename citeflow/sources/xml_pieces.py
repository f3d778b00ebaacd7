"""Executor-side code for the XML scan: decompress a file, then parse it whole or split it into fragments (pieces)."""

from __future__ import annotations

import gzip
import re
import sys
import zlib
from collections.abc import Iterable, Iterator
from itertools import islice
from typing import BinaryIO, NamedTuple
from xml.etree.ElementTree import Element, ParseError, TreeBuilder, XMLParser
from xml.parsers.expat import ErrorString

import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql.types import (
    BinaryType,
    BooleanType,
    LongType,
    StringType,
    StructField,
    StructType,
)
from pyspark.sql.pandas.types import to_arrow_schema

from citeflow.functions.record import RECORD_ELEMENT, SET_ELEMENT
from citeflow.functions.xml import SLICE_ROWS, Field, slice_batches, to_columns

cloudpickle.register_pickle_by_value(sys.modules[__name__])

SET_START = f"<{SET_ELEMENT}".encode()
SET_END = f"</{SET_ELEMENT}".encode()
RECORD_END = f"</{RECORD_ELEMENT}>".encode()

READ_BYTES = 1 << 14

# Prolog constructs that affect how later records parse: DTD declarations, a default namespace, a non-UTF-8 encoding.
_CONTEXT_DEPENDENT_PATTERN = re.compile(
    rb"""\[|xmlns(?!:)|encoding\s*=\s*["'](?!utf-8["'])""", re.IGNORECASE
)
_NAMESPACE_DECLARATION_PATTERN = re.compile(
    rb"""\sxmlns:[\w.-]+\s*=\s*(?:"[^"]*"|'[^']*')"""
)

# Besides ParseError, the parser raises LookupError or ValueError for an unknown or unsupported encoding.
_PARSE_ERRORS = (ParseError, LookupError, ValueError)

# Raised for corrupt archives. Any other error, such as a lost connection, fails the task so that Spark retries it.
_DECOMPRESSION_ERRORS = (gzip.BadGzipFile, EOFError, zlib.error)

_SPARK_TYPES = {
    str: StringType(),
    int: LongType(),
    bool: BooleanType(),
    bytes: BinaryType(),
}


def _build_struct_fields(**field_types: type) -> list[StructField]:
    return [
        StructField(name, _SPARK_TYPES[python_type])
        for name, python_type in field_types.items()
    ]


# (block, position) is the sort key within a file, and text_bytes sums to the file's uncompressed size.
_LOCATION_FIELDS = _build_struct_fields(
    uri=str, block=int, position=int, text_bytes=int
)
_OUTCOME_FIELDS = _build_struct_fields(
    opens=bool, closes=bool, fault=str, certain=bool, decides=bool
)
PIECE_SCHEMA = StructType(
    _LOCATION_FIELDS + _build_struct_fields(piece=bytes, prefixes=bytes, damage=str)
)


class ParseOutcome(NamedTuple):
    """Parse status of a row. ``certain`` marks a ``fault`` that is an error after any sequence of regular fragments.

    ``decides`` marks a row whose ``fault``, or lack of one, applies to the whole file.
    """

    opens: bool = False
    closes: bool = False
    fault: str | None = None
    certain: bool = False
    decides: bool = False


def build_parsed_schema(shape: Field) -> StructType:
    return StructType([*_LOCATION_FIELDS, *_OUTCOME_FIELDS, *shape.data_type])


class ChunkedTextReader:
    """Read an open file in uncompressed chunks. ``size`` and ``damage`` (any gzip error) are final once exhausted."""

    def __init__(self, stream: BinaryIO, is_compressed: bool):
        self.size, self.damage = 0, None
        self._read = (
            gzip.GzipFile(fileobj=stream, mode="rb").read1
            if is_compressed
            else stream.read
        )

    def __iter__(self) -> Iterator[bytes]:
        try:
            while not self.damage and (chunk := self._read(READ_BYTES)):
                self.size += len(chunk)
                yield chunk
        except _DECOMPRESSION_ERRORS as error:
            self.damage = f"the file cannot be unpacked: {error}"


def _pop_completed_records(parent: Element) -> Iterator[Element]:
    """Yield and remove the completed records of a partially built tree. Only a last child can still be open."""
    while len(parent) and parent.tag != RECORD_ELEMENT:
        for child in parent[:-1]:
            yield from child.iter(RECORD_ELEMENT)
        del parent[:-1]
        parent = parent[0]


def parse_file(
    uri: str, reader: ChunkedTextReader, shape: Field
) -> Iterator[tuple[tuple, tuple | None]]:
    """Stream a whole file through one parser, buffering few records at a time. The last row is the file's status."""
    builder = TreeBuilder()
    wrapper = builder.start("", {})
    parser = XMLParser(target=builder)

    def iter_records() -> Iterator[Element]:
        for chunk in reader:
            parser.feed(chunk)
            yield from _pop_completed_records(wrapper)
        parser.close()
        yield from wrapper.iter(RECORD_ELEMENT)

    position = 0
    error_message = None
    default_outcome = ParseOutcome()
    try:
        for record in iter_records():
            yield (uri, 0, position, 0, *default_outcome), shape.read(record)
            position += 1
    except _PARSE_ERRORS as error:
        error_message = str(error) if reader.size else "the file is empty"
        # Drain the reader so that the remaining bytes count towards the uncompressed size.
        all(reader)
    yield (
        uri,
        0,
        position,
        reader.size,
        *ParseOutcome(closes=True, fault=reader.damage or error_message, decides=True),
    ), None


def cut(chunks: Iterable[bytes]) -> Iterator[bytes]:
    """Split a byte stream after each record end tag. The last fragment is the remainder, which may be empty."""
    buffer = bytearray()
    for chunk in chunks:
        search_start = max(len(buffer) - len(RECORD_END), 0)
        buffer += chunk
        while (tag_index := buffer.find(RECORD_END, search_start)) >= 0:
            yield bytes(buffer[: tag_index + len(RECORD_END)])
            del buffer[: tag_index + len(RECORD_END)]
            search_start = 0
    yield bytes(buffer)


def _extract_prolog(fragment: bytes) -> bytes:
    """Return a fragment up to the end of the root start tag, or empty bytes if it has no such tag."""
    root_index = fragment.rfind(SET_START)
    return fragment[: fragment.find(b">", root_index)] if root_index >= 0 else b""


def extract_root_namespaces(fragment: bytes) -> list[bytes]:
    """Return the root element's namespace prefix declarations, if the fragment contains its start tag."""
    return _NAMESPACE_DECLARATION_PATTERN.findall(
        _extract_prolog(fragment).rpartition(SET_START)[2]
    )


def _parse_piece(
    fragment: bytes, namespaces: bytes, shape: Field
) -> tuple[ParseOutcome, tuple | None]:
    """Parse one fragment, assuming that the only open element before it is the root, which declares ``namespaces``."""
    prolog = _extract_prolog(fragment)
    opens_root = SET_START in fragment
    closes_root = SET_END in fragment
    inconclusive_result = ParseOutcome(opens_root, closes_root, "unusual layout"), None
    if opens_root and (
        _CONTEXT_DEPENDENT_PATTERN.search(prolog)
        or prolog.count(b"xmlns") != len(extract_root_namespaces(fragment))
    ):
        return inconclusive_result
    parser = XMLParser()
    try:
        parser.feed(
            fragment if opens_root else SET_START + namespaces + b">" + fragment
        )
    except ParseError as error:
        return (
            ParseOutcome(
                opens_root, closes_root, ErrorString(error.code), certain=True
            ),
            None,
        )
    except _PARSE_ERRORS:
        return inconclusive_result
    try:
        parser.feed(b"" if closes_root else SET_END + b">")
        records = list(parser.close().iter(RECORD_ELEMENT))
    except ParseError:
        return inconclusive_result
    if len(records) != (0 if closes_root else 1):
        return inconclusive_result
    return ParseOutcome(opens_root, closes_root), (
        shape.read(records[0]) if records else None
    )


def to_batches(
    rows: Iterator[tuple[tuple, tuple | None]], schema: StructType
) -> Iterator[pa.RecordBatch]:
    """Convert (metadata, payload) rows to Arrow record batches. The payload may be None."""
    arrow_schema = to_arrow_schema(schema)
    while chunk := list(islice(rows, SLICE_ROWS)):
        metadata, payloads = zip(*chunk, strict=True)
        fields = list(arrow_schema)
        metadata_width = len(metadata[0])
        yield pa.record_batch(
            to_columns(metadata, fields[:metadata_width])
            + to_columns(payloads, fields[metadata_width:]),
            schema=arrow_schema,
        )


def parse_pieces(
    batches: Iterator[pa.RecordBatch], shape: Field
) -> Iterator[pa.RecordBatch]:
    """Parse each ``PIECE_SCHEMA`` row into one output row. Rows may arrive in any order."""

    def iter_parsed_rows() -> Iterator[tuple]:
        for batch in slice_batches(batches):
            for *location, fragment, namespaces, gzip_error in zip(
                *(column.to_pylist() for column in batch.columns), strict=True
            ):
                error_result = gzip_error and (
                    ParseOutcome(closes=True, fault=gzip_error, decides=True),
                    None,
                )
                outcome, record = error_result or _parse_piece(
                    fragment, namespaces, shape
                )
                yield (*location, *outcome), record

    return to_batches(iter_parsed_rows(), build_parsed_schema(shape))
