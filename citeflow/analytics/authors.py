"""Author analytics keyed by exact name: publication counts, affiliation history and frequent co-authors."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bitwise_not,
    coalesce,
    col,
    count,
    count_distinct,
    count_if,
    lag,
    lit,
    struct,
    when,
)

from citeflow.functions.identifiers import parse_year
from citeflow.functions.text import or_null
from citeflow.operators.corpus import AUTHOR_COLUMNS, Corpus
from citeflow.operators.pairs import collect_groups, find_overlapping_pairs


def _get_author_mentions(corpus: Corpus) -> DataFrame:
    return corpus.author_rows().select(
        *AUTHOR_COLUMNS,
        "pmid",
        parse_year("pub_year").alias("year"),
        or_null("affiliation").alias("affiliation"),
    )


def author_profiles(corpus: Corpus) -> DataFrame:
    """Return each author's paper count, first and last active year, affiliation count and latest affiliation."""
    paper_counts = (
        corpus.authorships().groupBy(AUTHOR_COLUMNS).agg(count("*").alias("n_papers"))
    )
    per_affiliation = (
        _get_author_mentions(corpus)
        .groupBy(*AUTHOR_COLUMNS, "affiliation")
        .agg(
            F.min("year").alias("first_year"),
            F.max(struct("year", "pmid")).alias("latest"),
        )
    )
    recency_key = struct(
        coalesce(-col("latest.year"), lit(1)), bitwise_not("latest.pmid"), "affiliation"
    )
    career_stats = per_affiliation.groupBy(AUTHOR_COLUMNS).agg(
        F.min("first_year").alias("first_year"),
        F.max("latest.year").alias("last_year"),
        count("affiliation").alias("n_affiliations"),
        F.min(when(col("affiliation").isNotNull(), recency_key))["affiliation"].alias(
            "latest_affiliation"
        ),
    )
    return paper_counts.join(career_stats, AUTHOR_COLUMNS)


def affiliation_spells(corpus: Corpus) -> DataFrame:
    """Split each author's history into numbered periods with the same primary affiliation.

    A year's primary affiliation is the one on the most papers. Rows are aggregated to one per author and year before
    windowing, so window partitions stay small even for prolific authors.
    """
    yearly_affiliations = (
        _get_author_mentions(corpus)
        .dropna()
        .groupBy(*AUTHOR_COLUMNS, "year", "affiliation")
        .agg(count_distinct("pmid").alias("papers"))
        .groupBy(*AUTHOR_COLUMNS, "year")
        .agg(
            F.min(struct(-col("papers"), "affiliation"))["affiliation"].alias(
                "affiliation"
            )
        )
    )
    window = Window.partitionBy(AUTHOR_COLUMNS).orderBy("year")
    return (
        yearly_affiliations.withColumn(
            "moved", ~col("affiliation").eqNullSafe(lag("affiliation").over(window))
        )
        .withColumn("spell_no", count_if("moved").over(window).cast("int"))
        .groupBy(*AUTHOR_COLUMNS, "spell_no", "affiliation")
        .agg(
            F.min("year").alias("first_year"),
            F.max("year").alias("last_year"),
            count("*").alias("n_years"),
        )
    )


def coauthor_pairs(corpus: Corpus, min_papers: int = 2) -> DataFrame:
    """Return author pairs with at least ``min_papers`` shared papers.

    A paper with k authors adds 1 / (k - 1) to the pair's ``strength``.
    """
    memberships = corpus.authorships().select(
        col("pmid").alias("group"), struct(*AUTHOR_COLUMNS).alias("member")
    )
    name_cols = [
        col(side)[field].alias(f"{field}_{side}")
        for side in "ab"
        for field in AUTHOR_COLUMNS
    ]
    pairs = find_overlapping_pairs(collect_groups(memberships), min_papers)
    return pairs.select(*name_cols, col("n_shared").alias("n_papers"), "strength")
