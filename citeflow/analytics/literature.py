"""Counts and trends over the current citations, by journal, year, publication type and data bank."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_append,
    bool_or,
    coalesce,
    col,
    collect_set,
    count_distinct,
    count_if,
    explode,
    grouping,
    lit,
)

from citeflow.functions.identifiers import is_trial_id, parse_year
from citeflow.functions.text import is_non_empty, or_empty, or_null
from citeflow.operators.corpus import Corpus
from citeflow.operators.skew import skew_join
from citeflow.schemas import VERSION_KEY
from citeflow.session import create_local_df, union_all


def dated_citations(corpus: Corpus) -> DataFrame:
    """Return the citations with a valid publication year, parsed into ``pub_year``."""
    return corpus.citations(pub_year=parse_year("pub_year")).filter(
        col("pub_year").isNotNull()
    )


def yearly_shares(
    citations: DataFrame, codes: Column, code_col: str, *extra_aggs: Column
) -> DataFrame:
    """Compute ``n_citations``, ``extra_aggs`` and ``year_share`` (share of the year's citations) per code and year.

    Every citation is also counted under a null code, which gives the yearly total in the same pass.
    """
    codes_with_null = array_append(coalesce(codes, array()), lit(None).cast("string"))
    year_total = F.max("n_citations").over(Window.partitionBy("pub_year"))
    return (
        citations.withColumn(code_col, explode(codes_with_null))
        .groupBy(code_col, "pub_year")
        .agg(F.count("*").alias("n_citations"), *extra_aggs)
        .withColumn("year_share", col("n_citations") / year_total)
        .dropna(subset=code_col)
    )


def journal_year_counts(corpus: Corpus) -> DataFrame:
    """Count citations, and those with an abstract, per journal and year.

    Empty journals and invalid years are grouped under null.
    """
    return (
        corpus.citations(
            journal=or_null("journal"),
            pub_year=parse_year("pub_year"),
            has_text=is_non_empty("abstract"),
        )
        .groupBy("journal", "pub_year")
        .agg(
            F.count("*").alias("n_citations"),
            count_if("has_text").alias("n_with_abstract"),
        )
    )


def field_completeness(corpus: Corpus) -> DataFrame:
    """Count citations with an abstract, headings, DOI, full text, affiliation or accession, per year and in total."""
    source_tables = {
        "mesh": "mesh",
        "doi": "ids",
        "affiliation": "authors",
        "acc": "accessions",
    }
    populated = union_all(
        corpus.staged(table)
        .filter(is_non_empty(field))
        .select(*VERSION_KEY, lit(True).alias(field))
        for field, table in source_tables.items()
    )
    flags = populated.groupBy(VERSION_KEY).agg(
        *[bool_or(field).alias(field) for field in source_tables]
    )
    counts = {
        "n_citations": F.count("*"),
        "n_abstract": count_if("abstract"),
        "n_headings": count_if("mesh"),
        "n_doi": count_if("doi"),
        "n_full_text": F.count("pmcid"),
        "n_affiliation": count_if("affiliation"),
        "n_accession": count_if("acc"),
    }
    yearly_counts = (
        corpus.citations(
            pub_year=parse_year("pub_year"), abstract=is_non_empty("abstract")
        )
        .join(flags, VERSION_KEY, "left")
        .rollup("pub_year")
        .agg(
            (grouping("pub_year") == 1).alias("is_total"),
            *[count.alias(name) for name, count in counts.items()],
        )
    )
    # A rollup over empty input has no grand total row, so add a row of zeros to guarantee one.
    zero_total = create_local_df(
        yearly_counts.sparkSession, [(True,)], "is_total boolean"
    ).withColumns(dict.fromkeys(counts, lit(0)))
    return (
        union_all([yearly_counts, zero_total])
        .groupBy("is_total", "pub_year")
        .agg(*[F.sum(name).alias(name) for name in counts])
    )


def publication_type_trends(corpus: Corpus) -> DataFrame:
    """Return the citation count, yearly share and number referencing a trial, per publication type and year."""
    attributes = union_all(
        [
            corpus.staged("types")
            .filter(is_non_empty("pub_type"))
            .select(*VERSION_KEY, "pub_type"),
            corpus.staged("accessions")
            .filter(is_trial_id("acc"))
            .select(*VERSION_KEY, lit(True).alias("trial")),
        ]
    )
    per_version = attributes.groupBy(VERSION_KEY).agg(
        collect_set("pub_type").alias("types"), bool_or("trial").alias("trial")
    )
    citations = dated_citations(corpus).join(per_version, VERSION_KEY, "left")
    shares = yearly_shares(
        citations, col("types"), "pub_type", count_if("trial").alias("n_with_trial")
    )
    return shares.select(
        "pub_type", "pub_year", "n_citations", "year_share", "n_with_trial"
    )


def databank_usage(corpus: Corpus) -> DataFrame:
    """Count citing papers, cited accessions and accessions cited for the first time, per data bank and year."""
    accessions = (
        corpus.staged("accessions")
        .filter(is_non_empty("acc"))
        .withColumn("bank", or_empty("bank"))
    )
    cited = skew_join(accessions, dated_citations(corpus), VERSION_KEY)
    usage = cited.groupBy("bank", "pub_year").agg(
        count_distinct("pmid").alias("n_citations"),
        count_distinct("acc").alias("n_accessions"),
    )
    first_years = cited.groupBy("bank", "acc").agg(F.min("pub_year").alias("pub_year"))
    first_cited = first_years.groupBy("bank", "pub_year").agg(
        F.count("*").alias("n_first_cited")
    )
    return usage.join(first_cited, ["bank", "pub_year"], "left").fillna(
        {"n_first_cited": 0}
    )
