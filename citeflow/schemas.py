"""Schemas of the staged and published tables."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame

# The identifier types that have a dedicated column, in column order.
ID_COLUMNS = ("pmc", "doi", "pii", "mid", "pmcid", "medline", "pmpid")

# The string columns of the six staged tables. Every row also has a pmid and a section_no.
STAGED_FIELDS = {
    "info": ("firstauthor", "pub_year", "journal", "title", "abstract"),
    "ids": ID_COLUMNS,
    "mesh": ("mesh", "mesh_major", "qual", "qual_major"),
    "authors": ("pub_year", "last_name", "fore_name", "initials", "affiliation"),
    "types": ("pub_type",),
    "accessions": ("bank", "acc"),
}

# The staged tables with one row per record. Their line_id orders the records within a section.
ORDERED_TABLES = ("info", "ids")

# The number of low bits in an extracted record's line_id that hold its file position. The high bits hold its section.
ORDINAL_BITS = 33

# The composite key that identifies one version of a citation.
VERSION_KEY = ["pmid", "section_no"]

VERSIONS_SCHEMA = "pmid bigint, section_no int, pmcid bigint"

# The five published tables, in build order.
SNAPSHOT_SCHEMAS = {
    "info": "pmid bigint, section_no int, firstauthor string, pub_year int, journal string, title string,"
    " abstract string",
    "acc": "pmid bigint, bank string, acc string",
    "mesh": "pmid bigint, pmcid bigint, mesh string, mesh_major string, qual string, qual_major string",
    "ids": "pmid bigint, alt string",
    "type": "pmid bigint, pub_type string",
}

# Returns a staged table by name. Tables are opened lazily, so a job reads only those it needs.
StagedReader = Callable[[str], DataFrame]


def staged_columns(table: str) -> dict[str, str]:
    """Return the column names and SQL types of a staged table."""
    order_columns = {"line_id": "bigint"} if table in ORDERED_TABLES else {}
    return {
        **order_columns,
        "pmid": "bigint",
        "section_no": "int",
        **dict.fromkeys(STAGED_FIELDS[table], "string"),
    }


def staged_schema(table: str) -> str:
    """Return the schema of a staged table as a DDL string."""
    return ", ".join(
        f"{name} {data_type}" for name, data_type in staged_columns(table).items()
    )
