"""Declarative mappings from XML elements to typed columns.

Spark's ``from_xml`` keeps only the last text node of an element that has both attributes and inline markup, keeps
only the last of a repeated element, and cannot match descendants at any depth. Tasks therefore parse each record with
the standard library parser, which never fetches a DTD or an external entity, and extract text and attributes using
the fields defined here. All rules applied to the extracted values are Spark expressions.

A path is a slash-separated sequence of element names, with each step matching direct children. A leading ``//`` makes
the first step match at any depth.
"""

from __future__ import annotations

import sys
from collections import Counter
from collections.abc import Callable, Iterable, Iterator, Sequence
from operator import methodcaller
from typing import Any, NamedTuple
from xml.etree.ElementTree import Element
from xml.parsers import expat

import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql.types import (
    ArrayType,
    BooleanType,
    DataType,
    StringType,
    StructField,
    StructType,
)

# Pickle this module by value so that executors do not need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

SLICE_ROWS = 500


class Field(NamedTuple):
    """A Spark data type and a function that extracts a value of that type from an element."""

    data_type: DataType
    read: Callable[[Element], Any]


def _clean_text(element: Element) -> str:
    return " ".join(
        ("".join(element.itertext()) if len(element) else element.text or "").split()
    )


# Both text fields extract all text in an element, including text inside inline markup. TEXT collapses whitespace like
# XPath's normalize-space; VERBATIM_TEXT only trims it.
TEXT = Field(StringType(), _clean_text)
VERBATIM_TEXT = Field(StringType(), lambda element: "".join(element.itertext()).strip())
NAME = Field(StringType(), lambda element: element.tag)


def _compile_find_all(path: str) -> Callable[[Element], list[Element]]:
    """Compile ``path`` into a function that returns all matches under an element, in document order."""
    if path.startswith("//"):
        first_tag, _, rest = path[2:].partition("/")
        tag, find_rest = path.rpartition("/")[2], (
            _compile_find_all(rest) if rest else lambda element: [element]
        )

        def find_descendants(element: Element) -> list[Element]:
            matches = {
                match for start in element.iter(first_tag) for match in find_rest(start)
            }
            return (
                [match for match in element.iter(tag) if match in matches]
                if matches
                else []
            )

        return find_descendants

    tag, _, rest = path.partition("/")
    if not rest:
        return methodcaller("findall", tag)
    find_rest = _compile_find_all(rest)
    return lambda element: [
        match for child in element.findall(tag) for match in find_rest(child)
    ]


def _compile_find_first(path: str) -> Callable[[Element], Element | None]:
    """Compile ``path`` into a function that returns the first match under an element, or None."""
    if "/" not in path:
        return methodcaller("find", path)
    find_all = _compile_find_all(path)
    return lambda element: next(iter(find_all(element)), None)


def attribute(name: str) -> Field:
    """Return a field that extracts an attribute, or '' if it is missing."""
    return Field(StringType(), methodcaller("get", name, ""))


def exists(path: str) -> Field:
    """Return a boolean field that is true if any element matches ``path``, even an empty one."""
    find_all = _compile_find_all(path)
    return Field(BooleanType(), lambda element: bool(find_all(element)))


def first(path: str, field: Field, default: Any = None) -> Field:
    """Return a field that extracts ``field`` from the first match of ``path``, or ``default`` if there is none."""
    find, read = _compile_find_first(path), field.read
    return Field(
        field.data_type,
        lambda element: default if (match := find(element)) is None else read(match),
    )


def text(path: str) -> Field:
    """Return a field that extracts the text of the first match of ``path``, or '' if there is none."""
    return first(path, TEXT, "")


def each(path: str, field: Field = TEXT) -> Field:
    """Return an array field that extracts ``field`` from every match of ``path``."""
    find_all = _compile_find_all(path)
    read = field.read
    return Field(
        ArrayType(field.data_type), lambda element: list(map(read, find_all(element)))
    )


def each_except(path: str, excluded_path: str) -> Field:
    """Return an array field with the text of every element that matches ``path`` but not ``excluded_path``."""
    find_all = _compile_find_all(path)
    find_excluded = _compile_find_all(excluded_path)

    def read(element: Element) -> list[str]:
        excluded = set(find_excluded(element))
        return [
            _clean_text(match) for match in find_all(element) if match not in excluded
        ]

    return Field(ArrayType(StringType()), read)


def struct(**fields: Field) -> Field:
    """Return a struct field that extracts several fields from the same element."""
    readers = [field.read for field in fields.values()]
    data_type = StructType(
        [StructField(name, field.data_type) for name, field in fields.items()]
    )
    return Field(data_type, lambda element: tuple([read(element) for read in readers]))


def slice_batches(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Split batches into small slices to limit memory use and let Spark process one while the next is parsed."""
    for batch in batches:
        for start in range(0, len(batch), SLICE_ROWS):
            yield batch.slice(start, SLICE_ROWS)


def to_columns(
    values: Sequence[tuple | None], fields: Sequence[pa.Field]
) -> list[pa.Array]:
    """Convert the tuples extracted by a ``struct`` field to Arrow columns. None becomes a row of nulls."""
    return pa.array(values, pa.struct(fields)).flatten()


def count_paths(document: str) -> list[tuple[str, int]]:
    """Count the occurrences of each element path, preserving namespace prefixes. Return [] for malformed XML."""
    counts: Counter[str] = Counter()
    path_stack: list[str] = []

    def handle_start_element(name: str, _attributes: dict) -> None:
        if "}" in name:
            _namespace, local_name, *prefix = name.split("}")
            name = ":".join([*prefix, local_name])
        path = f"{path_stack[-1]}/{name}" if path_stack else name
        path_stack.append(path)
        counts[path] += 1

    parser = expat.ParserCreate(namespace_separator="}")
    parser.namespace_prefixes = True
    parser.StartElementHandler = handle_start_element
    parser.EndElementHandler = lambda _name: path_stack.pop()
    try:
        parser.Parse(document, True)
    except expat.ExpatError:
        return []
    return list(counts.items())
