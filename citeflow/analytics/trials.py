"""Clinical trials and the papers that report them."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    collect_list,
    count,
    count_distinct,
    sort_array,
)

from citeflow.functions.identifiers import parse_year
from citeflow.operators.components import connected_components, link_by_key
from citeflow.operators.corpus import Corpus
from citeflow.operators.skew import skew_join
from citeflow.storage.scratch import materialize


def trial_publications(corpus: Corpus) -> DataFrame:
    """Return the citations that reference each trial, with their total count, full-text count and year range."""
    return (
        skew_join(
            corpus.trials(), corpus.citations(pub_year=parse_year("pub_year")), "pmid"
        )
        .groupBy("trial_id")
        .agg(
            sort_array(collect_list("pmid")).alias("pmids"),
            count("*").alias("n_papers"),
            count("pmcid").alias("n_full_text"),
            F.min("pub_year").alias("first_year"),
            F.max("pub_year").alias("last_year"),
        )
    )


def trial_families(corpus: Corpus) -> DataFrame:
    """Group trials that share a paper, directly or transitively, so evidence is not counted twice."""
    trial_papers = materialize(corpus.trials())
    components = connected_components(
        link_by_key(trial_papers, "trial_id", ["pmid"])
    ).toDF("trial_id", "family_id")
    with_family = skew_join(trial_papers, components, "trial_id", "left").withColumn(
        "family_id", coalesce("family_id", "trial_id")
    )
    family_counts = with_family.groupBy("family_id").agg(
        count_distinct("trial_id").alias("n_trials"),
        count_distinct("pmid").alias("n_papers"),
    )
    trials = with_family.select("trial_id", "family_id").distinct()
    return skew_join(trials, family_counts, "family_id").select(
        "trial_id", *family_counts.columns
    )
