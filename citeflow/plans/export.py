"""Export the current citations for downstream systems."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    array,
    bool_or,
    coalesce,
    col,
    collect_set,
    concat,
    sort_array,
    struct,
    when,
)

from citeflow.functions.identifiers import parse_year
from citeflow.functions.text import is_non_empty, or_empty, or_null
from citeflow.operators.corpus import Corpus, is_major_topic
from citeflow.operators.lookup import select_citations
from citeflow.operators.skew import skew_join
from citeflow.operators.snapshot import unpivot_ids
from citeflow.schemas import VERSION_KEY
from citeflow.storage.outputs import replace_table
from citeflow.storage.scratch import materialize


def export_trial_abstracts(
    corpus: Corpus, index: DataFrame, export_dir: str
) -> DataFrame:
    """Overwrite the export with one row per trial and paper that references it, and return the written table.

    If a paper's latest version has no abstract, fall back to the index. ``abstract_source`` records which was used.
    """
    primary, fallback = col("own"), col("stored")
    source = (
        when(primary.isNotNull(), "snapshot")
        .when(fallback.isNotNull(), "index")
        .otherwise("none")
    )
    trials = materialize(corpus.trials())
    fields = {
        "pub_year": parse_year("pub_year"),
        "title": or_null("title"),
        "own": or_null("abstract"),
    }
    index_abstracts = skew_join(index, trials, "pmid", "left_semi").select(
        "pmid", or_null("abstract").alias("stored")
    )
    papers = (
        select_citations(corpus, trials.select("pmid"), **fields)
        .join(index_abstracts, "pmid", "left")
        .select(
            "pmid",
            "pub_year",
            "title",
            coalesce(primary, fallback).alias("abstract"),
            source.alias("abstract_source"),
        )
    )
    return replace_table(
        skew_join(trials, papers, "pmid").select("trial_id", *papers.columns),
        export_dir,
    )


def build_citation_documents(corpus: Corpus) -> DataFrame:
    """Build one nested row per citation, with sorted, deduplicated arrays of its authors, headings and identifiers."""
    corpus = Corpus(corpus.staged, materialize(corpus.versions))
    author_cols = ["last_name", "fore_name", "initials", "affiliation"]
    qualifiers = sort_array(collect_set(or_null("qual"))).alias("qualifiers")
    headings = (
        corpus.current("mesh")
        .filter(is_non_empty("mesh"))
        .groupBy(*VERSION_KEY, "mesh")
    )
    array_fields = {
        "authors": (
            corpus.current("authors").fillna("").filter(concat(*author_cols) != ""),
            struct(*author_cols),
        ),
        "headings": (
            headings.agg(bool_or(is_major_topic()).alias("is_major"), qualifiers),
            struct("mesh", "is_major", "qualifiers"),
        ),
        "accessions": (
            corpus.current("accessions").filter(is_non_empty("acc")),
            struct(or_empty("bank").alias("bank"), "acc"),
        ),
        "pub_types": (corpus.current("types"), or_null("pub_type")),
        "alt_ids": (unpivot_ids(corpus.current("ids")), col("alt")),
    }
    fields = {
        "pub_year": parse_year("pub_year"),
        **{name: or_null(name) for name in ("journal", "title", "abstract")},
    }
    documents = corpus.citations(**fields)
    for name, (rows, element) in array_fields.items():
        aggregated = rows.groupBy(VERSION_KEY).agg(
            sort_array(collect_set(element)).alias(name)
        )
        documents = documents.join(aggregated, VERSION_KEY, "left").withColumn(
            name, coalesce(name, array())
        )
    return documents.select("pmid", "pmcid", *fields, *array_fields)


def export_citation_documents(corpus: Corpus, export_dir: str) -> DataFrame:
    """Overwrite the export with ``build_citation_documents`` output as JSON Lines, and return the written table."""
    return replace_table(build_citation_documents(corpus), export_dir, "json")
