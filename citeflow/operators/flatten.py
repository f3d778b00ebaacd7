"""Flatten valid records into the six staged tables. No transform shuffles, and the staged tables contain no nulls.

Each flattener takes valid records and ``keys``, the columns copied from a record to each of its output rows.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_append,
    col,
    explode,
    explode_outer,
    inline,
    lit,
    posexplode,
    regexp_extract_all,
    shiftleft,
    struct,
    try_element_at,
    when,
)

from citeflow.functions import record
from citeflow.functions.identifiers import TRIAL_MENTION_PATTERN
from citeflow.functions.text import or_empty, or_null
from citeflow.operators.records import filter_valid_citations
from citeflow.schemas import (
    ID_COLUMNS,
    ORDINAL_BITS,
    STAGED_FIELDS,
    VERSION_KEY,
    StagedReader,
)


def extract_info(records: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Return one row per record with its first author, year, journal, title and labelled abstract."""
    return records.select(
        *keys,
        record.first_author().alias("firstauthor"),
        record.resolve_year().alias("pub_year"),
        col("journal_title").alias("journal"),
        record.resolve_title().alias("title"),
        record.assemble_abstract().alias("abstract"),
    )


def pivot_ids(records: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Return one row per record with a column per identifier type, keeping each type's last value even if empty."""

    def get_last_id(id_type: str) -> Column:
        matching_ids = F.filter(
            "article_ids", lambda identifier: identifier["kind"] == id_type
        )
        return or_empty(try_element_at(matching_ids, lit(-1))["text"])

    return records.select(
        *keys, *[get_last_id(id_type).alias(id_type) for id_type in ID_COLUMNS]
    )


def explode_mesh(records: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Return one row per MeSH heading and qualifier. A heading with no qualifiers gets one row with those fields ''."""
    return (
        records.select(*keys, inline("headings"))
        .filter(col("descriptor").isNotNull())
        .select(*keys, "descriptor", explode_outer("qualifiers").alias("qualifier"))
        .select(
            *keys,
            col("descriptor.code").alias("mesh"),
            col("descriptor.major").alias("mesh_major"),
            or_empty("qualifier.code").alias("qual"),
            or_empty("qualifier.major").alias("qual_major"),
        )
    )


def explode_authors(records: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Return one row per author with a non-empty first affiliation, including the record's publication year."""
    with_year = records.select(
        *keys, record.resolve_year().alias("pub_year"), "authors"
    )
    return with_year.select(*keys, "pub_year", inline("authors")).filter(
        col("affiliation") != ""
    )


def explode_types(records: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Return one row per publication type with a non-empty code."""
    return records.select(*keys, explode("type_codes").alias("pub_type")).filter(
        col("pub_type") != ""
    )


def explode_accessions(records: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Return one row per accession, or per trial id it mentions. Accessions outside any data bank get bank ''."""
    default_bank = struct(
        lit("").alias("name"), col("stray_accessions").alias("numbers")
    )
    trial_ids = regexp_extract_all("number", lit(TRIAL_MENTION_PATTERN), lit(0))
    accessions = when(col("number").rlike(TRIAL_MENTION_PATTERN), trial_ids).otherwise(
        array("number")
    )
    return (
        records.select(*keys, inline(array_append("banks", default_bank)))
        .select(*keys, col("name").alias("bank"), explode("numbers").alias("number"))
        .select(*keys, "bank", explode(accessions).alias("acc"))
        .filter(col("acc") != "")
    )


def explode_passages(records: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Return one row per non-empty abstract passage, numbered from 1, with its label or null."""
    non_empty_passages = F.filter("passages", lambda passage: passage["text"] != "")
    return records.select(
        *keys, posexplode(non_empty_passages).alias("place", "part")
    ).select(
        *keys,
        (col("place") + 1).alias("passage_no"),
        or_null("part.label").alias("label"),
        col("part.text").alias("passage"),
    )


class Flattener(NamedTuple):
    """The transform that builds one staged table, and the record fields it requires."""

    rows: Callable[[DataFrame, Sequence[str]], DataFrame]
    fields: tuple[str, ...]


FLATTENERS = {
    "info": Flattener(
        extract_info,
        (
            "authors",
            *record.YEAR_FIELDS,
            "journal_title",
            "article_title",
            "vernacular_title",
            "passages",
        ),
    ),
    "ids": Flattener(pivot_ids, ("article_ids",)),
    "mesh": Flattener(explode_mesh, ("headings",)),
    "authors": Flattener(explode_authors, ("authors", *record.YEAR_FIELDS)),
    "types": Flattener(explode_types, ("type_codes",)),
    "accessions": Flattener(explode_accessions, ("banks", "stray_accessions")),
}


def required_fields(*tables: str) -> list[str]:
    """Return the record fields to parse for the given staged tables, or for all six by default."""
    return [
        field for table in tables or STAGED_FIELDS for field in FLATTENERS[table].fields
    ]


def stage_records(records: DataFrame) -> StagedReader:
    """Return a staged table reader over scanned records, which must have ``section_no`` and ``ordinal`` (file position).

    Every row gets its record's ``line_id``, which is unique and monotonically increasing within a section.
    """
    line_id = shiftleft(col("section_no").cast("bigint"), ORDINAL_BITS) + col("ordinal")
    valid_records = filter_valid_citations(records).withColumn("line_id", line_id)
    return lambda table: FLATTENERS[table].rows(
        valid_records, ["line_id", *VERSION_KEY]
    )
