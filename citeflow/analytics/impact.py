"""Citation graph and journal impact metrics. Cited DOIs are resolved to pmids using the current identifiers.

References are not staged, so outgoing links are only available for records still in the feed. Versions are resolved
as in a refresh: across both the staged sections and the feed's new sections, excluding invalid files.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_distinct, inline, lower

from citeflow.functions.text import is_non_empty, or_null
from citeflow.operators.corpus import Corpus
from citeflow.operators.flatten import required_fields, stage_records
from citeflow.operators.records import filter_valid_citations
from citeflow.operators.skew import skew_join
from citeflow.operators.versions import filter_current_rows
from citeflow.schemas import StagedReader
from citeflow.session import union_all
from citeflow.sources.feed import deduplicate_by_section, list_feed_files
from citeflow.sources.xml_files import scan_files
from citeflow.storage.scratch import materialize
from citeflow.storage.staging import get_distinct_sections

_FIELDS = ("cited_ids", *required_fields("info"))


@contextmanager
def after_refresh(
    feed_dir: str,
    staged: StagedReader,
    deleted: DataFrame | None,
    fields: Iterable[str],
) -> Iterator[tuple[Corpus, DataFrame]]:
    """Yield the corpus as it would be after a refresh, and its current feed records parsed with ``fields``."""
    spark = staged("ids").sparkSession
    staged_sections = set(get_distinct_sections(staged("ids")))
    pending_files = [
        file
        for file in list_feed_files(spark, feed_dir)
        if file.is_section_file and file.section_no not in staged_sections
    ]
    with scan_files(spark, pending_files, [*fields, *required_fields("ids")]) as scan:
        records = scan.records(deduplicate_by_section(scan.sound))
        newly_staged = stage_records(records)
        corpus = Corpus.resolve(
            lambda table: union_all([staged(table), newly_staged(table)]), deleted
        )
        corpus = Corpus(corpus.staged, materialize(corpus.versions))
        yield corpus, filter_current_rows(
            filter_valid_citations(records), corpus.versions
        )


def _resolve_citation_links(corpus: Corpus, records: DataFrame) -> DataFrame:
    cited_dois = (
        records.select("pmid", inline("cited_ids"))
        .filter((col("kind") == "doi") & is_non_empty("text"))
        .select("pmid", lower("text").alias("doi"))
        .distinct()
    )
    doi_lookup = (
        corpus.current("ids")
        .filter(is_non_empty("doi"))
        .groupBy(lower("doi").alias("doi"))
        .agg(
            F.min("pmid").alias("cited_pmid"), count_distinct("pmid").alias("n_holders")
        )
    )
    links = skew_join(cited_dois, doi_lookup, "doi", "left").fillna({"n_holders": 0})
    return links.select("pmid", "doi", "cited_pmid", "n_holders")


def citation_links(
    feed_dir: str, staged: StagedReader, deleted: DataFrame | None
) -> DataFrame:
    """Return one row per pmid and DOI cited by its current version, with the pmid that the DOI currently resolves to.

    DOIs are compared in lower case. ``n_holders`` counts the current pmids with the DOI; ``cited_pmid`` is the lowest
    of them, or null for a work outside the corpus.
    """
    with after_refresh(feed_dir, staged, deleted, _FIELDS) as (corpus, records):
        return materialize(_resolve_citation_links(corpus, records))


def journal_impact(
    feed_dir: str, staged: StagedReader, deleted: DataFrame | None
) -> DataFrame:
    """Return each journal's counts of papers, cited papers, inbound links and links per paper, excluding self-links."""
    with after_refresh(feed_dir, staged, deleted, _FIELDS) as (corpus, records):
        links = _resolve_citation_links(corpus, records).filter(
            col("pmid") != col("cited_pmid")
        )
        inbound_counts = (
            links.groupBy("cited_pmid").agg(count_distinct("pmid")).toDF("pmid", "n")
        )
        return materialize(
            corpus.citations(journal=or_null("journal"))
            .dropna(subset="journal")
            .join(inbound_counts, "pmid", "left")
            .groupBy("journal")
            .agg(
                count("*").alias("n_papers"),
                count("n").alias("n_cited"),
                F.sum("n").alias("n_links"),
            )
            .fillna({"n_links": 0})
            .withColumn("links_per_paper", col("n_links") / col("n_papers"))
        )
