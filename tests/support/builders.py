"""Builders for small test feeds and tables. All records, names and identifiers in the tests are synthetic."""

from __future__ import annotations

import gzip
import os
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq

from citeflow.operators.corpus import Corpus
from citeflow.schemas import ID_COLUMNS, staged_columns, staged_schema
from citeflow.session import create_local_df
from citeflow.sources.tables import TABLE_SCHEMAS

PROLOG = (
    '<?xml version="1.0" encoding="utf-8"?>\n'
    '<!DOCTYPE PubmedArticleSet SYSTEM "https://dtd.invalid/citations.dtd">\n<PubmedArticleSet>\n'
)
EPILOG = "</PubmedArticleSet>\n"

_ARROW_TYPES = {
    "bigint": pa.int64(),
    "int": pa.int32(),
    "string": pa.string(),
    "timestamp": pa.timestamp("us", "UTC"),
}


def record(
    pmid, title="A title", abstract="", headings=(), accessions=(), pmc=""
) -> str:
    """Return the XML for a simple, valid record."""
    headings_xml = "".join(
        f'<MeshHeading><DescriptorName UI="{code}"/></MeshHeading>' for code in headings
    )
    accessions_xml = "".join(
        f"<AccessionNumber>{number}</AccessionNumber>" for number in accessions
    )
    return (
        f"<PubmedArticle><MedlineCitation><PMID>{pmid}</PMID><Article><ArticleTitle>{title}</ArticleTitle>"
        f"<Abstract><AbstractText>{abstract}</AbstractText></Abstract>{accessions_xml}</Article>"
        f"<MeshHeadingList>{headings_xml}</MeshHeadingList></MedlineCitation><PubmedData><ArticleIdList>"
        f'<ArticleId IdType="pmc">{pmc}</ArticleId></ArticleIdList></PubmedData></PubmedArticle>\n'
    )


def build_xml_document(*records: str) -> str:
    return PROLOG + "".join(records) + EPILOG


def write_feed_file(
    folder: Path, name: str, content: str | bytes, day: int | None = None
) -> str:
    """Write a feed file and return its path.

    Text is gzipped if the name ends in .gz; bytes are written as is. ``day`` sets the mtime in days since the epoch.
    """
    path = folder / name
    path.parent.mkdir(parents=True, exist_ok=True)
    if isinstance(content, str):
        content = (
            gzip.compress(content.encode())
            if name.endswith(".gz")
            else content.encode()
        )
    path.write_bytes(content)
    if day is not None:
        os.utime(path, (day * 86_400, day * 86_400))
    return str(path)


def write_parquet(path: Path, schema: str, rows) -> None:
    fields = [
        (name, _ARROW_TYPES[type_name])
        for name, type_name in map(str.split, schema.split(","))
    ]
    row_dicts = [
        {name: value for (name, _), value in zip(fields, row, strict=True)}
        for row in rows
    ]
    path.parent.mkdir(parents=True, exist_ok=True)
    pq.write_table(pa.Table.from_pylist(row_dicts, pa.schema(fields)), path)


def write_tables(folder: Path, **rows_by_table) -> str:
    """Write every mirror table to ``folder`` as Parquet. Tables that are not provided are written empty."""
    for name, schema in TABLE_SCHEMAS.items():
        write_parquet(folder / f"{name}.parquet", schema, rows_by_table.get(name, ()))
    return str(folder)


def read_rows(data_dir: str, table_name: str) -> list[tuple]:
    return [
        tuple(row.values())
        for row in pq.read_table(f"{data_dir}/{table_name}.parquet").to_pylist()
    ]


def build_staged_tables(spark, **tables: list[dict]):
    """Return a staged table reader built from partial rows, with defaults for omitted columns.

    If ``ids`` is not provided, it is generated with one row per (pmid, section_no) version.
    """
    versions = dict.fromkeys(
        (row["pmid"], row.get("section_no", 1))
        for rows in tables.values()
        for row in rows
    )
    blank_ids = dict.fromkeys(ID_COLUMNS, "")
    tables.setdefault(
        "ids",
        [
            {"pmid": pmid, "section_no": section, **blank_ids}
            for pmid, section in versions
        ],
    )

    def read_table(table: str):
        row_dicts = [
            {"line_id": index, "section_no": 1, **row}
            for index, row in enumerate(tables.get(table, []))
        ]
        rows = [
            [row.get(name, "") for name in staged_columns(table)] for row in row_dicts
        ]
        return create_local_df(spark, rows, staged_schema(table))

    return read_table


def build_corpus(spark, **tables: list[dict]) -> Corpus:
    return Corpus.resolve(build_staged_tables(spark, **tables), None)
