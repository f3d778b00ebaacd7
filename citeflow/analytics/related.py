"""Find related citations with a Jaccard similarity self-join on their subject headings.

Candidates come from prefix filtering. With headings sorted by ascending frequency, two sets that overlap in at least
o headings share w among the first size - o + w of each. The w-combinations of this prefix are a set's *signatures*,
and only sets with a common signature are compared (Wang, Li and Feng, "Can We Beat the Prefix Filtering?", 2012).
Related sets always share at least four headings, and four rare headings seldom co-occur by chance. Large sets would
generate too many signatures of that width, so they use narrower ones.
"""

from __future__ import annotations

from fractions import Fraction

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_intersect,
    ceil,
    col,
    collect_list,
    count_if,
    create_map,
    desc,
    explode,
    greatest,
    inline,
    lit,
    monotonically_increasing_id,
    row_number,
    sequence,
    sort_array,
    struct,
    xxhash64,
)

from citeflow.analytics.headings import heading_frequencies
from citeflow.operators.corpus import Corpus
from citeflow.operators.pairs import collect_groups, explode_pairs
from citeflow.operators.skew import skew_join, ensure_parallelism
from citeflow.session import union_all
from citeflow.storage.scratch import materialize, materialize_with_metrics

MIN_HEADINGS = 5
MIN_SIMILARITY = Fraction(3, 5)

# Maps a minimum set size to a signature width. A pair is matched using the width for its smaller set.
_SIGNATURE_WIDTHS = {MIN_HEADINGS: 4, 13: 3, 25: 2, 100: 1}


def _rank_heading_sets(corpus: Corpus) -> DataFrame:
    """Return (pmid, ranks), with headings encoded as frequency ranks sorted from rarest to most common."""
    heading_sets = materialize(
        corpus.heading_sets()
        .filter(F.size("headings") >= MIN_HEADINGS)
        .select("pmid", "headings")
    )
    rarest_first = heading_frequencies(heading_sets).orderBy("n", "mesh")
    ranks = materialize(rarest_first.withColumn("rank", monotonically_increasing_id()))
    ranked_headings = skew_join(
        heading_sets.select("pmid", explode("headings").alias("mesh")), ranks, "mesh"
    )
    return ranked_headings.groupBy("pmid").agg(
        sort_array(collect_list("rank")).alias("ranks")
    )


def _ceil_times(count: Column, ratio: Fraction) -> Column:
    return ceil(count * ratio.numerator / ratio.denominator).cast("int")


def _generate_signatures(heading_sets: DataFrame, width: int) -> DataFrame:
    """Return (group, member) rows pairing each set with a hash of every ``width``-combination of its prefix."""
    size = F.size("ranks")
    min_candidate_size = greatest(_ceil_times(size, MIN_SIMILARITY), lit(MIN_HEADINGS))
    max_unmatched = size - _ceil_times(
        size + min_candidate_size, MIN_SIMILARITY / (1 + MIN_SIMILARITY)
    )
    positions, prev_position = [], lit(-1)
    for i in range(width):
        heading_sets = heading_sets.withColumn(
            f"place_{i}", explode(sequence(prev_position + 1, max_unmatched + i))
        )
        positions.append(prev_position := col(f"place_{i}"))
    signature = xxhash64(*[col("ranks")[position] for position in positions])
    return heading_sets.select(
        signature.alias("group"), struct("pmid", "ranks").alias("member")
    )


def _jaccard_similarity() -> Column:
    overlap = F.size(array_intersect("a.ranks", "b.ranks"))
    return overlap / (F.size("a.ranks") + F.size("b.ranks") - overlap)


def _filter_similar_pairs(pairs: DataFrame) -> DataFrame:
    scored = pairs.select(
        "a.pmid",
        col("b.pmid").alias("related_pmid"),
        _jaccard_similarity().alias("similarity"),
    )
    return scored.filter(
        (col("pmid") != col("related_pmid"))
        & (col("similarity") >= float(MIN_SIMILARITY))
    )


def _top_k_per_citation(related: DataFrame, k: int) -> DataFrame:
    window = Window.partitionBy("pmid").orderBy(desc("similarity"), "related_pmid")
    ranked = related.distinct().withColumn("rank", row_number().over(window))
    return ranked.filter(col("rank") <= k)


def related_citations(corpus: Corpus, k: int = 5, block: int = 32) -> DataFrame:
    """Return ``k`` related citations per citation with their exact similarity, or all of them if there are fewer.

    Skewed signatures, those shared by more than ``block`` sets (as happens with duplicates), are first searched in
    random blocks of that size. This finds ``k`` matches for most citations at linear cost. Only citations that still
    have fewer are then compared with the whole group, in which identical sets are capped at ``k + 1`` representatives.
    """
    heading_sets = ensure_parallelism(materialize(_rank_heading_sets(corpus)))
    size = F.size("ranks")
    size_filters = [
        *(
            size < int(next_min_size / MIN_SIMILARITY)
            for next_min_size in list(_SIGNATURE_WIDTHS)[1:]
        ),
        lit(True),
    ]
    signatures = union_all(
        _generate_signatures(
            heading_sets.filter((size >= min_size) & size_filter), width
        )
        for (min_size, width), size_filter in zip(
            _SIGNATURE_WIDTHS.items(), size_filters, strict=True
        )
    )
    groups = collect_groups(signatures, block).filter(col("size") > 1)
    groups, metrics = materialize_with_metrics(
        groups, crowded=count_if(col("size") > block)
    )

    similar_pairs = _filter_similar_pairs(explode_pairs(groups))
    both_directions = explode(
        create_map("pmid", "related_pmid", "related_pmid", "pmid")
    ).alias("pmid", "related_pmid")
    related = _top_k_per_citation(
        similar_pairs.select(both_directions, "similarity"), k
    )
    if not metrics["crowded"]:
        return related.drop("rank")

    related = materialize(related)
    skewed_members = groups.filter(col("size") > block).select(
        "group", inline("members")
    )
    incomplete = skewed_members.join(
        related.filter(col("rank") == k), "pmid", "left_anti"
    )
    duplicate_rank = row_number().over(
        Window.partitionBy("group", "ranks").orderBy("pmid")
    )
    candidates = skewed_members.withColumn("copy_no", duplicate_rank).filter(
        col("copy_no") <= k + 1
    )
    member = struct("pmid", "ranks")
    join_sides = incomplete.select("group", member.alias("a")), candidates.select(
        "group", member.alias("b")
    )
    return _top_k_per_citation(
        related.drop("rank").union(
            _filter_similar_pairs(skew_join(*join_sides, "group"))
        ),
        k,
    ).drop("rank")
