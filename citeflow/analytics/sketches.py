"""Approximate aggregations using fixed-size, mergeable sketches, so memory per group is independent of row count."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    length,
    percentile_approx,
    xxhash64,
)

from citeflow.functions.identifiers import parse_year
from citeflow.functions.text import is_non_empty, or_empty, or_null
from citeflow.operators.corpus import Corpus
from citeflow.schemas import VERSION_KEY

# HyperLogLog sketches with 2^14 registers: at most 16 KB each, with a standard error of 0.8 percent.
SKETCH_BITS = 14

# The rank error of a quantile is at most 1 / QUANTILE_ACCURACY of the group's row count.
QUANTILE_ACCURACY = 2_000


def approx_authors_per_journal(corpus: Corpus) -> DataFrame:
    """Return each journal's exact count of citations with an author and its approximate distinct author count."""
    authors = corpus.staged("authors").filter(is_non_empty("last_name"))
    author_hashes = authors.select(
        *VERSION_KEY, xxhash64("last_name", or_empty("fore_name")).alias("author")
    )
    citation_sketches = author_hashes.groupBy(VERSION_KEY).agg(
        hll_sketch_agg("author", SKETCH_BITS).alias("authors")
    )
    return (
        corpus.citations(journal=or_null("journal"))
        .dropna(subset="journal")
        .join(citation_sketches, VERSION_KEY)
        .groupBy("journal")
        .agg(
            count("*").alias("n_citations"),
            hll_sketch_estimate(hll_union_agg("authors")).alias("approx_authors"),
        )
    )


def section_sketches(ids: DataFrame) -> DataFrame:
    """Return each section's record count and an HLL ``sketch`` of its pmids. The result never changes once computed."""
    return (
        ids.dropna(subset="pmid")
        .groupBy("section_no")
        .agg(
            count("*").alias("n_records"),
            hll_sketch_agg("pmid", SKETCH_BITS).alias("sketch"),
        )
    )


def approx_citation_growth(sketches: DataFrame) -> DataFrame:
    """Estimate per-section and cumulative distinct citations, reading only the sketches (one small row per section)."""
    cumulative_sketch = hll_union_agg("sketch").over(Window.orderBy("section_no"))
    return sketches.select(
        "section_no",
        "n_records",
        hll_sketch_estimate("sketch").alias("approx_in_section"),
        hll_sketch_estimate(cumulative_sketch).alias("approx_so_far"),
    )


def approx_abstract_lengths(corpus: Corpus) -> DataFrame:
    """Return each year's abstract count, and the maximum and approximate p50, p90 and p99 lengths in characters."""
    quantiles = {"p50": 0.5, "p90": 0.9, "p99": 0.99}
    estimates = percentile_approx("length", list(quantiles.values()), QUANTILE_ACCURACY)
    return (
        corpus.citations(pub_year=parse_year("pub_year"), length=length("abstract"))
        .filter(col("length") > 0)
        .groupBy("pub_year")
        .agg(
            count("*").alias("n_abstracts"),
            F.max("length").alias("max_length"),
            *[estimates[i].alias(name) for i, name in enumerate(quantiles)],
        )
    )
