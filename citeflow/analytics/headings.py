"""MeSH heading analytics: trends, journal profiles, co-occurrence and frequent itemsets."""

from __future__ import annotations

import math

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count,
    desc,
    explode,
    least,
    lit,
    posexplode_outer,
    row_number,
    stack,
)

from citeflow.analytics.literature import dated_citations, yearly_shares
from citeflow.functions.text import or_null
from citeflow.operators.corpus import Corpus, heading_sets, is_major_topic
from citeflow.operators.pairs import find_overlapping_pairs
from citeflow.operators.skew import skew_join, ensure_parallelism
from citeflow.schemas import VERSION_KEY
from citeflow.session import full_parallelism, union_all
from citeflow.storage.scratch import materialize, materialize_with_metrics


def heading_trends(corpus: Corpus) -> DataFrame:
    """Return citation count, full-text count, share of indexed citations and prior-year count per heading and year."""
    indexed = dated_citations(corpus).join(
        heading_sets(corpus.staged("mesh")), VERSION_KEY
    )
    prior_year_window = (
        Window.partitionBy("mesh").orderBy("pub_year").rangeBetween(-1, -1)
    )
    shares = yearly_shares(
        indexed, col("headings"), "mesh", count("pmcid").alias("n_full_text")
    )
    return shares.withColumn(
        "n_previous_year",
        coalesce(F.sum("n_citations").over(prior_year_window), lit(0)),
    )


def journal_major_topics(corpus: Corpus, per_journal: int = 5) -> DataFrame:
    """Return each journal's most frequent major-topic headings, breaking ties by the lower MeSH code."""
    topics = heading_sets(corpus.staged("mesh").filter(is_major_topic()))
    rank = row_number().over(
        Window.partitionBy("journal").orderBy(desc("n_citations"), "mesh")
    )
    return (
        corpus.citations(journal=or_null("journal"))
        .dropna(subset="journal")
        .join(topics, VERSION_KEY)
        .select("journal", explode("headings").alias("mesh"))
        .groupBy("journal", "mesh")
        .agg(count("*").alias("n_citations"))
        .select("journal", rank.alias("topic_no"), "mesh", "n_citations")
        .filter(col("topic_no") <= per_journal)
    )


def _materialize_heading_sets(corpus: Corpus) -> tuple[DataFrame, int]:
    """Materialize (pmid, headings) for the indexed pmids and return the DataFrame with its row count."""
    sets_df, metrics = materialize_with_metrics(
        corpus.heading_sets().select("pmid", "headings"), n=count("*")
    )
    return sets_df, metrics["n"]


def heading_frequencies(sets_df: DataFrame) -> DataFrame:
    """Return (mesh, n), where ``n`` is the number of heading sets that contain the heading."""
    return (
        sets_df.select(explode("headings").alias("mesh"))
        .groupBy("mesh")
        .agg(count("*").alias("n"))
    )


def _count_cooccurrences(sets_df: DataFrame, min_citations: int) -> DataFrame:
    """Return (mesh_a, mesh_b, n_both, n_a, n_b) for heading pairs that co-occur in at least ``min_citations`` sets."""
    groups = sets_df.select("pmid", F.size("headings"), "headings").toDF(
        "group", "size", "members"
    )
    frequencies = heading_frequencies(sets_df)
    return (
        find_overlapping_pairs(groups, min_citations)
        .select(
            col("a").alias("mesh_a"),
            col("b").alias("mesh_b"),
            col("n_shared").alias("n_both"),
        )
        .join(frequencies.toDF("mesh_a", "n_a"), "mesh_a")
        .join(frequencies.toDF("mesh_b", "n_b"), "mesh_b")
        .select("mesh_a", "mesh_b", "n_both", "n_a", "n_b")
    )


def heading_cooccurrence(corpus: Corpus, min_citations: int = 3) -> DataFrame:
    """Return co-occurring heading pairs with their lift, the ratio of observed to expected co-occurrences."""
    sets_df, n_indexed = _materialize_heading_sets(corpus)
    lift = (
        col("n_both").cast("double")
        * n_indexed
        / (col("n_a").cast("double") * col("n_b"))
    )
    return _count_cooccurrences(sets_df, min_citations).withColumn("lift", lift)


def hidden_heading_links(
    corpus: Corpus, per_heading: int = 10, min_citations: int = 3, min_lift: int = 2
) -> DataFrame:
    """For each heading, rank the headings it never co-occurs with by their number of bridge headings.

    A bridge is a third heading associated with both. ``strength`` sums the smaller of each bridge's two co-occurrence
    counts. After pair counting, the cost depends on the number of headings rather than the number of citations.
    """
    sets_df, n_indexed = _materialize_heading_sets(corpus)
    n_both, n_a = (col(name).cast("decimal(19)") for name in ("n_both", "n_a"))
    is_associated = (n_both >= min_citations) & (
        n_both * n_indexed >= min_lift * n_a * col("n_b")
    )
    both_directions = stack(lit(2), "mesh_a", "mesh_b", "mesh_b", "mesh_a").alias(
        "mesh", "other_mesh"
    )
    cooccurrences = materialize(
        _count_cooccurrences(sets_df, 1).select(
            both_directions, "n_both", is_associated.alias("is_associated")
        )
    )
    associated = cooccurrences.filter("is_associated").drop("is_associated")
    first_hop = associated.toDF("mesh", "bridge", "n_first").repartition(
        full_parallelism(sets_df.sparkSession), "mesh"
    )
    rank_window = Window.partitionBy("mesh").orderBy(
        desc("n_bridges"), desc("strength"), "other_mesh"
    )
    return (
        skew_join(
            first_hop,
            materialize(associated.toDF("bridge", "other_mesh", "n_second")),
            "bridge",
        )
        .filter(col("mesh") != col("other_mesh"))
        .groupBy("mesh", "other_mesh")
        .agg(
            count("*").alias("n_bridges"),
            F.sum(least("n_first", "n_second")).alias("strength"),
        )
        .join(cooccurrences, ["mesh", "other_mesh"], "left")
        .filter(col("n_both").isNull())
        .select(
            "mesh",
            row_number().over(rank_window).alias("link_no"),
            "other_mesh",
            "n_bridges",
            "strength",
        )
        .filter(col("link_no") <= per_heading)
    )


def frequent_heading_sets(
    corpus: Corpus, max_size: int = 4, min_citations: int = 5, one_in: int = 1_000
) -> DataFrame:
    """Mine frequent itemsets of two to ``max_size`` headings.

    An itemset is frequent if it occurs in at least ``min_citations`` pmids and has support of at least 1 / ``one_in``.

    Itemsets are extended one heading at a time. Each row holds one of a citation's itemsets plus its remaining
    headings, and infrequent itemsets are pruned at each level, so a long heading list is never expanded into all its
    combinations. Spark ML's FP-growth is unsuitable because it cannot limit itemset size: five copies of one long
    list would make it exponential.
    """
    sets_df, n_indexed = _materialize_heading_sets(corpus)
    min_count = max(min_citations, math.ceil(n_indexed / one_in))
    prefixes = ensure_parallelism(sets_df).select(col("headings").alias("later"))
    item_cols = []
    itemsets = []
    for size in range(1, max_size + 1):
        candidates = prefixes.select(
            "*", posexplode_outer("later").alias("place", f"heading_{size}")
        )
        item_cols = [*item_cols, f"heading_{size}"]
        frequent = materialize(
            candidates.groupBy(item_cols)
            .count()
            .filter(col("count") >= min_count)
            .dropna()
        )
        itemsets.append(
            frequent.select(
                array(*item_cols).alias("heading_set"),
                col("count").alias("n_citations"),
            )
        )
        suffix = F.slice("later", col("place") + 2, F.size("later"))
        prefixes = skew_join(candidates, frequent, item_cols, "left_semi").select(
            *item_cols, suffix.alias("later")
        )
    return union_all(itemsets[1:]).select(
        "heading_set",
        F.size("heading_set").alias("set_size"),
        "n_citations",
        (col("n_citations") / n_indexed).alias("support"),
    )
