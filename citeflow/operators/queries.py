"""Queries that run the operators on a directory of Parquet tables. Each takes a SparkSession and that directory."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from citeflow.functions import record
from citeflow.operators import abstracts, flatten, lookup, records, snapshot
from citeflow.sources.tables import Tables

_RECORD_KEYS = ["record_id", "pmid"]


def _read_raw_records(
    spark: SparkSession, data_dir: str, required_element: str
) -> DataFrame:
    return records.prefilter_by_element(
        Tables(spark, data_dir).raw_records(), required_element
    )


def _parse_valid_records(raw_df: DataFrame, *fields: str) -> DataFrame:
    return records.filter_valid_citations(records.parse_records(raw_df, fields))


def _flatten_table(raw_df: DataFrame, table: str) -> DataFrame:
    flattener = flatten.FLATTENERS[table]
    return flattener.rows(_parse_valid_records(raw_df, *flattener.fields), _RECORD_KEYS)


def extract_info(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the first author, year, journal, title and labelled abstract of every valid record."""
    return _flatten_table(_read_raw_records(spark, data_dir, "MedlineCitation"), "info")


def extract_ids(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the alternate IDs of every valid record, with one column per ID type."""
    return _flatten_table(_read_raw_records(spark, data_dir, "MedlineCitation"), "ids")


def extract_mesh(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the MeSH headings of every valid record, with one row per descriptor and qualifier."""
    return _flatten_table(_read_raw_records(spark, data_dir, "DescriptorName"), "mesh")


def extract_authors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the authors who have an affiliation from every valid record."""
    return _flatten_table(_read_raw_records(spark, data_dir, "Affiliation"), "authors")


def extract_types(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the publication type codes of every valid record."""
    return _flatten_table(
        _read_raw_records(spark, data_dir, "PublicationType"), "types"
    )


def extract_accessions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the data bank accessions and trial IDs of every valid record."""
    return _flatten_table(
        _read_raw_records(spark, data_dir, "AccessionNumber"), "accessions"
    )


def resolve_year(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the publication year of every valid record and the source field it came from."""
    return _parse_valid_records(
        _read_raw_records(spark, data_dir, "MedlineCitation"), *record.YEAR_FIELDS
    ).select(
        *_RECORD_KEYS,
        record.resolve_year().alias("pub_year"),
        record.year_source().alias("year_source"),
    )


def abstract_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Split abstracts into labelled passages, so that methods or conclusions can be analysed separately."""
    passages = flatten.explode_passages(
        _parse_valid_records(
            _read_raw_records(spark, data_dir, "AbstractText"), "passages"
        ),
        _RECORD_KEYS,
    )
    return passages.select("record_id", "passage_no", "pmid", "label", "passage")


def verbatim_abstracts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each record's abstract as published, preserving labels and internal whitespace."""
    parsed_df = records.parse_records(
        _read_raw_records(spark, data_dir, "AbstractText"), abstracts.ABSTRACT_FIELDS
    )
    return abstracts.extract_verbatim_abstracts(parsed_df).select(
        *_RECORD_KEYS, "abstract"
    )


def xml_path_census(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the occurrences of each XML element path in the feed."""
    return records.xml_path_census(Tables(spark, data_dir).raw_records())


def snapshot_info(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the snapshot table of current citations."""
    return snapshot.snapshot_table(Tables(spark, data_dir).corpus(), "info")


def snapshot_acc(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the snapshot table of accessions and trial IDs."""
    return snapshot.snapshot_table(Tables(spark, data_dir).corpus(), "acc")


def snapshot_mesh(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the snapshot table of MeSH headings, with the pmcid of each citation."""
    return snapshot.snapshot_table(Tables(spark, data_dir).corpus(), "mesh")


def snapshot_ids(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the snapshot table that maps alternate IDs to pmids."""
    return snapshot.snapshot_table(Tables(spark, data_dir).corpus(), "ids")


def snapshot_type(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the snapshot table of publication types."""
    return snapshot.snapshot_table(Tables(spark, data_dir).corpus(), "type")


def current_authors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the typed author and affiliation rows of current citations, which are not part of the snapshot."""
    return snapshot.typed_current_rows(
        Tables(spark, data_dir).corpus(), "authors"
    ).drop("section_no")


def id_crosswalk(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one row per current pmid with its main identifiers, for joining other datasets to the citations."""
    return snapshot.id_crosswalk(Tables(spark, data_dir).corpus())


def lookup_citations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the full current citation for each pmid request."""
    tables = Tables(spark, data_dir)
    return lookup.lookup_citations(tables.corpus(), tables.read("lookup_requests"))


def lookup_alt_ids(spark: SparkSession, data_dir: str) -> DataFrame:
    """Resolve each requested DOI, PMC ID or publisher ID to its pmids."""
    tables = Tables(spark, data_dir)
    return lookup.lookup_alt_ids(tables.corpus(), tables.read("lookup_requests"))


def lookup_accessions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the papers that reference a requested trial ID, accession or data bank."""
    tables = Tables(spark, data_dir)
    return lookup.lookup_accessions(tables.corpus(), tables.read("lookup_requests"))


def lookup_headings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the citations indexed under each requested MeSH descriptor or qualifier."""
    tables = Tables(spark, data_dir)
    return lookup.lookup_headings(tables.corpus(), tables.read("lookup_requests"))


def lookup_archive_numbers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the MeSH headings of the full-text articles requested by pmcid."""
    tables = Tables(spark, data_dir)
    return lookup.lookup_archive_numbers(
        tables.corpus(), tables.read("lookup_requests")
    )


def lookup_abstracts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the stored abstract for each pmid request."""
    tables = Tables(spark, data_dir)
    return lookup.lookup_abstracts(
        tables.read("abstract_store"), tables.read("lookup_requests")
    )
