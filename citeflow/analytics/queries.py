"""Entry points for the analytics queries. Each takes a Spark session and a directory of Parquet tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from citeflow.analytics import (
    authors,
    communities,
    disambiguation,
    headings,
    history,
    institutions,
    literature,
    network,
    quality,
    related,
    search,
    sketches,
    trials,
)
from citeflow.sources.tables import Tables
from citeflow.storage.outputs import replace_table
from citeflow.storage.scratch import new_scratch_path


def version_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return every version of every citation, with the range of sections in which it was valid."""
    tables = Tables(spark, data_dir)
    return history.version_history(tables.staged("ids"), tables.deleted())


def section_churn(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count new and revised citations per section, and how many of them are still current."""
    tables = Tables(spark, data_dir)
    return history.section_churn(tables.staged("ids"), tables.deleted())


def citations_as_of(spark: SparkSession, data_dir: str, cutoff: int = 60) -> DataFrame:
    """Return a point-in-time snapshot of the citations as of section ``cutoff``, for reproducing past analyses."""
    tables = Tables(spark, data_dir)
    return history.citations_as_of(tables.staged("info"), tables.staged("ids"), cutoff)


def revision_field_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each revision's changes to the first author, year, journal, title or abstract."""
    return history.revision_field_changes(Tables(spark, data_dir).staged("info"))


def heading_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the subject headings that each revision added or removed."""
    tables = Tables(spark, data_dir)
    return history.heading_changes(tables.staged("mesh"), tables.staged("ids"))


def staging_integrity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the rows that indicate a failed extraction, per staged table and section."""
    return quality.staging_integrity(Tables(spark, data_dir).staged)


def deletion_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """The deletion list against the feed's own notices, and where withdrawn citations are still served."""
    tables = Tables(spark, data_dir)
    feed_records = tables.read("feed_records")
    abstract_index = tables.read("abstract_store")
    return quality.deletion_audit(
        tables.deleted(), feed_records, tables.staged("ids"), abstract_index
    )


def repeated_citations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find pmids with duplicate records in the snapshot, and report whether the duplicates conflict."""
    return quality.repeated_citations(Tables(spark, data_dir).corpus())


def shared_identifiers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find identifiers that map to more than one current citation."""
    return quality.shared_identifiers(Tables(spark, data_dir).corpus())


def duplicate_citation_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster pmids that refer to the same work, based on shared DOIs and PMC numbers."""
    return quality.duplicate_citation_clusters(Tables(spark, data_dir).corpus())


def journal_year_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count current citations per journal and year."""
    return literature.journal_year_counts(Tables(spark, data_dir).corpus())


def field_completeness(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the completeness of citation fields per year."""
    return literature.field_completeness(Tables(spark, data_dir).corpus())


def publication_type_trends(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count citations per publication type and year, and how many reference a registered trial."""
    return literature.publication_type_trends(Tables(spark, data_dir).corpus())


def databank_usage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count citing papers and cited accessions per data bank and year."""
    return literature.databank_usage(Tables(spark, data_dir).corpus())


def trial_publications(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return every clinical trial with the papers that report it."""
    return trials.trial_publications(Tables(spark, data_dir).corpus())


def trial_families(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster trials that are reported together."""
    return trials.trial_families(Tables(spark, data_dir).corpus())


def heading_trends(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute yearly trends for each subject heading."""
    return headings.heading_trends(Tables(spark, data_dir).corpus())


def journal_major_topics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the five most frequent major-topic headings per journal."""
    return headings.journal_major_topics(Tables(spark, data_dir).corpus())


def heading_cooccurrence(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return heading pairs that co-occur in at least three citations, with their lift."""
    return headings.heading_cooccurrence(Tables(spark, data_dir).corpus())


def frequent_heading_sets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find frequent itemsets of two to four headings."""
    return headings.frequent_heading_sets(Tables(spark, data_dir).corpus())


def hidden_heading_links(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top ten indirect links per heading: headings that share neighbours but never co-occur with it."""
    return headings.hidden_heading_links(Tables(spark, data_dir).corpus())


def related_citations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return up to five related citations per citation, by Jaccard similarity of their headings."""
    return related.related_citations(Tables(spark, data_dir).corpus())


def subject_search(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the citations that match each saved subject search."""
    tables = Tables(spark, data_dir)
    return search.subject_search(
        tables.corpus(),
        search.saved_searches(tables.read("lookup_requests"), "subjects"),
    )


def ranked_text_search(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the ten most relevant citations for each saved free-text search."""
    tables = Tables(spark, data_dir)
    return search.ranked_text_search(
        tables.corpus(), search.saved_searches(tables.read("lookup_requests"), "words")
    )


def author_profiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize papers, active years and affiliations per author name."""
    return authors.author_profiles(Tables(spark, data_dir).corpus())


def affiliation_spells(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each author's affiliation history."""
    return authors.affiliation_spells(Tables(spark, data_dir).corpus())


def coauthor_pairs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return pairs of authors who have published together more than once."""
    return authors.coauthor_pairs(Tables(spark, data_dir).corpus())


def author_centrality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each author's PageRank in the co-authorship network."""
    return network.author_centrality(
        network.Network.of(Tables(spark, data_dir).corpus())
    )


def collaboration_distance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each author's shortest co-authorship distance from the most prolific author."""
    return network.collaboration_distance(
        network.Network.of(Tables(spark, data_dir).corpus())
    )


def research_communities(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect communities of authors who mostly publish with each other."""
    return communities.research_communities(
        network.Network.of(Tables(spark, data_dir).corpus())
    )


def disambiguate_authors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Resolve each author mention to the most likely person."""
    return disambiguation.disambiguate_authors(Tables(spark, data_dir).corpus())


def resolve_institutions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Resolve each address of each distinct affiliation to an institution and country."""
    return institutions.resolve_institutions(Tables(spark, data_dir).corpus())


def institution_output(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count total and joint papers per resolved institution and year."""
    return institutions.institution_output(Tables(spark, data_dir).corpus())


def approx_authors_per_journal(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the number of distinct authors per journal."""
    return sketches.approx_authors_per_journal(Tables(spark, data_dir).corpus())


def approx_citation_growth(
    spark: SparkSession, data_dir: str, sketch_dir: str | None = None
) -> DataFrame:
    """Write one sketch per section, then estimate cumulative distinct citations from the stored sketches alone."""
    section_sketches = sketches.section_sketches(Tables(spark, data_dir).staged("ids"))
    return sketches.approx_citation_growth(
        replace_table(
            section_sketches, sketch_dir or new_scratch_path(spark, "sketches")
        )
    )


def approx_abstract_lengths(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the median and upper quantiles of abstract length per year."""
    return sketches.approx_abstract_lengths(Tables(spark, data_dir).corpus())
