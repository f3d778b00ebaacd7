"""Build the five typed snapshot tables of current citations and measure their size."""

from __future__ import annotations

from functools import reduce
from operator import add

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    array_distinct,
    coalesce,
    col,
    explode,
    lit,
    lower,
    octet_length,
    when,
)

from citeflow.functions.identifiers import parse_year
from citeflow.functions.text import is_non_empty, or_empty, or_null
from citeflow.operators.corpus import Corpus
from citeflow.operators.versions import first_row_per_version, join_versions
from citeflow.schemas import ID_COLUMNS, STAGED_FIELDS, VERSION_KEY


def apply_schema(table: str) -> list[Column]:
    """Return the expressions that convert a staged table's string columns to the published schema.

    Trailing empty fields become null and other empty fields become '', just as when a line of a section file is
    trimmed and split. Parquet and text inputs therefore give the same result. The year is parsed as a number.
    """
    columns = []
    has_remaining_values = lit(False)
    for name in reversed(STAGED_FIELDS[table]):
        has_remaining_values = is_non_empty(name) | has_remaining_values
        value = (
            parse_year(name)
            if name == "pub_year"
            else when(has_remaining_values, or_empty(name))
        )
        columns.append(value.alias(name))
    return columns[::-1]


def unpivot_ids(ids: DataFrame) -> DataFrame:
    """Unpivot the ID columns into (pmid, section_no, alt), with one row per distinct non-empty ID in each input row."""
    alt_ids = array_distinct(array(*ID_COLUMNS))
    return ids.select(*VERSION_KEY, explode(alt_ids).alias("alt")).filter(
        is_non_empty("alt")
    )


def enrich_mesh(corpus: Corpus) -> DataFrame:
    """Filter MeSH heading rows to current versions and add each citation's pmcid, in a single join."""
    headings = join_versions(corpus.staged, "mesh", corpus.versions, "inner")
    return headings.select(*VERSION_KEY, "pmcid", *apply_schema("mesh"))


def typed_current_rows(corpus: Corpus, table: str) -> DataFrame:
    """Return the current rows of a staged table as pmid, section_no and the table's typed columns."""
    return corpus.current(table).select(*VERSION_KEY, *apply_schema(table))


# Maps each snapshot table to its staged source table.
STAGED_SOURCES = {
    "info": "info",
    "acc": "accessions",
    "mesh": "mesh",
    "ids": "ids",
    "type": "types",
}

# Maps each snapshot table to a function that builds its rows, including their source section_no.
VERSIONED_ROWS = {
    "info": lambda corpus: typed_current_rows(corpus, "info"),
    "acc": lambda corpus: typed_current_rows(corpus, "accessions"),
    "mesh": enrich_mesh,
    "ids": lambda corpus: unpivot_ids(corpus.current("ids")),
    "type": lambda corpus: typed_current_rows(corpus, "types"),
}


def published_columns(df: DataFrame, table: str) -> list[str]:
    """Return the published columns of ``VERSIONED_ROWS[table]``. Only the info table exposes section_no."""
    return [
        column for column in df.columns if column != "section_no" or table == "info"
    ]


def snapshot_table(corpus: Corpus, table: str) -> DataFrame:
    """Build one of the published tables: info, acc, mesh, ids or type."""
    df = VERSIONED_ROWS[table](corpus)
    return df.select(published_columns(df, table))


def id_crosswalk(corpus: Corpus) -> DataFrame:
    """Return one row per current pmid with the pmcid, lowercase DOI and publisher IDs of its first record."""
    ids = first_row_per_version(
        corpus.staged("ids"),
        doi=lower(or_null("doi")),
        pii=or_null("pii"),
        mid=or_null("mid"),
    )
    return ids.join(corpus.versions, VERSION_KEY).select(
        "pmid", "pmcid", "doi", "pii", "mid"
    )


def row_bytes(columns: list[str]) -> Column:
    """Compute a compression-independent row size: the UTF-8 bytes of all non-null values, with integers in decimal."""
    sizes = [
        coalesce(octet_length(col(name).cast("string")), lit(0)).cast("bigint")
        for name in columns
    ]
    return reduce(add, sizes)
