"""Centrality and shortest-path distances in the co-authorship network.

The network is stored as (paper, author) rows. A paper with k authors implies O(k^2) edges, so no algorithm here
enumerates the edges of a large paper.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bit_xor,
    col,
    collect_list,
    count,
    create_map,
    desc,
    explode,
    lit,
    monotonically_increasing_id,
    row_number,
    sort_array,
    struct,
    xxhash64,
)

from citeflow.operators.corpus import AUTHOR_COLUMNS, Corpus
from citeflow.operators.pairs import SMALL_GROUP, explode_pairs
from citeflow.operators.skew import skew_join, disable_broadcast, with_group_size
from citeflow.session import union_all
from citeflow.storage.scratch import materialize, materialize_with_metrics

# Number of iterations run as a single Spark query before the result is materialized to truncate its lineage.
STEPS_PER_CHECKPOINT = 5


@dataclass(frozen=True)
class Network:
    """The co-authorship network as a bipartite graph of papers and authors.

    ``authors`` is (author, last_name, fore_name, n_papers), where author is a numeric surrogate key for the name.
    ``authorships`` is (paper, author, size), where size is the paper's author count, at most ``largest_paper``.
    """

    authors: DataFrame
    authorships: DataFrame
    largest_paper: int

    @classmethod
    def of(cls, corpus: Corpus) -> Network:
        paper_authors = materialize(
            corpus.authorships().withColumnRenamed("pmid", "paper")
        )
        paper_counts = paper_authors.groupBy(AUTHOR_COLUMNS).agg(
            count("*").alias("n_papers")
        )
        authors = materialize(
            paper_counts.withColumn("author", monotonically_increasing_id())
        )
        with_sizes = with_group_size(
            paper_authors, ["paper"], "size", may_broadcast=False
        )
        with_ids = skew_join(with_sizes, disable_broadcast(authors), AUTHOR_COLUMNS)
        authorships, metrics = materialize_with_metrics(
            with_ids.select("paper", "author", "size"), largest=F.max("size")
        )
        return cls(authors, authorships, metrics["largest"] or 0)


def group_equivalent_authors(authorships: DataFrame) -> DataFrame:
    """Return (author, twin), where twin is the lowest ID among authors with exactly the same set of papers.

    Sets are compared by an order-independent 128-bit hash, which avoids collecting each author's papers.
    """
    hash_cols = [
        bit_xor(xxhash64(lit(half), "paper")).alias(half) for half in ("upper", "lower")
    ]
    signatures = authorships.groupBy("author").agg(*hash_cols)
    representatives = signatures.groupBy("upper", "lower").agg(
        F.min("author").alias("twin")
    )
    return skew_join(
        signatures, disable_broadcast(representatives), ["upper", "lower"]
    ).select("author", "twin")


def _enumerate_links(authorships: DataFrame, max_authors: int) -> DataFrame:
    """Return the distinct co-author pairs (a, b), with a < b, from papers with at most ``max_authors`` authors."""
    papers = authorships.filter(col("size").between(2, max_authors)).groupBy(
        "paper", "size"
    )
    author_lists = papers.agg(sort_array(collect_list("author")).alias("members"))
    return explode_pairs(author_lists).select("a", "b").distinct()


def _to_matrix_entries(
    df: DataFrame, source: Column | str, target: Column | str, weight: int = 1
) -> DataFrame:
    """Convert rows to sparse matrix entries (source, target, weight)."""
    return df.select(source, target, lit(weight)).toDF("source", "target", "weight")


def _symmetrize_links(links: DataFrame) -> DataFrame:
    return _to_matrix_entries(
        links.select(explode(create_map("a", "b", "b", "a"))), "key", "value"
    )


def _typed_node(kind: str, column: str) -> Column:
    """Build the (kind, id) key of an intermediate node: a paper, an equivalence class of authors or an author."""
    return struct(lit(kind).alias("kind"), col(column).alias("id"))


def _factorize_adjacency(network: Network, largest_listed: int) -> list[DataFrame]:
    """Factorize the adjacency matrix into three sparse matrices, for networks with very large papers.

    Authors with the same large papers form an equivalence class. Hop 1 sums values per large paper and per class.
    Hop 2 gives each class the sum of its largest paper plus the sums of the classes adjacent to it only through its
    other papers, so every neighbour is counted once. Hop 3 distributes the total to the class's members, subtracting
    their own value. Edges from smaller papers are propagated directly, unless a large paper already covers them.
    """
    large_authorships = network.authorships.filter(col("size") > largest_listed)
    classes = materialize(group_equivalent_authors(large_authorships))
    rank = row_number().over(Window.partitionBy("twin").orderBy(desc("size"), "paper"))
    class_papers = large_authorships.withColumnRenamed("author", "twin").join(
        classes.select("twin").distinct(), "twin"
    )
    class_papers = materialize(
        class_papers.select("twin", "paper", (rank == 1).alias("is_largest"))
    )
    largest_papers = class_papers.filter("is_largest")
    other_classes = class_papers.select("paper", col("twin").alias("other"))
    class_pairs = (
        skew_join(class_papers.filter(~col("is_largest")), other_classes, "paper")
        .select("twin", "other")
        .distinct()
    )
    uncovered_pairs = skew_join(class_pairs, largest_papers, "twin").join(
        other_classes, ["paper", "other"], "left_anti"
    )

    links = _enumerate_links(network.authorships, largest_listed)
    covered_links = skew_join(
        links, large_authorships.select("paper", col("author").alias("a")), "a"
    )
    covered_links = skew_join(
        covered_links,
        large_authorships.select("paper", col("author").alias("b")),
        ["paper", "b"],
    )
    direct_links = _symmetrize_links(links.join(covered_links, ["a", "b"], "left_anti"))

    paper_node = _typed_node("paper", "paper")
    class_node = _typed_node("class", "twin")
    author_node = _typed_node("author", "author")
    hops = [
        [
            _to_matrix_entries(large_authorships, "author", paper_node),
            _to_matrix_entries(classes, "author", class_node),
            _to_matrix_entries(classes, "author", author_node, weight=-1),
            _to_matrix_entries(direct_links, "source", _typed_node("author", "target")),
        ],
        [
            _to_matrix_entries(largest_papers, paper_node, class_node),
            _to_matrix_entries(
                uncovered_pairs, _typed_node("class", "other"), class_node
            ),
            _to_matrix_entries(network.authors, author_node, author_node),
        ],
        [
            _to_matrix_entries(classes, class_node, "author"),
            _to_matrix_entries(network.authors, author_node, "author"),
        ],
    ]
    return [materialize(union_all(parts)) for parts in hops]


def _sum_neighbour_values(values: DataFrame, hops: list[DataFrame]) -> DataFrame:
    """Sum the values of each author's distinct neighbours, given (author, value) rows."""
    for hop in hops:
        messages = skew_join(
            hop, disable_broadcast(values.toDF("source", "value")), "source"
        )
        values = messages.groupBy("target").agg(F.sum(col("weight") * col("value")))
    return values.toDF("author", "value")


def author_centrality(
    network: Network,
    iterations: int = 20,
    damping: float = 0.85,
    largest_listed: int = 400,
) -> DataFrame:
    """Compute unweighted PageRank for authors with at least one co-author. The scores sum to 1.

    Edges are enumerated for papers with up to ``largest_listed`` authors. Larger papers use a factorized adjacency
    matrix, which gives the same result.
    """
    if network.largest_paper > largest_listed:
        hops = _factorize_adjacency(network, largest_listed)
    else:
        hops = [
            materialize(
                _symmetrize_links(_enumerate_links(network.authorships, largest_listed))
            )
        ]
    degrees = _sum_neighbour_values(
        network.authors.select("author", lit(1)), hops
    ).toDF("author", "n_coauthors")
    degrees, metrics = materialize_with_metrics(degrees, n=count("*"))
    n_authors = max(metrics["n"], 1)
    # Normalize the first hop by source degree up front, so each iteration needs only one join per hop.
    first_hop = skew_join(
        hops[0], disable_broadcast(degrees.toDF("source", "degree")), "source"
    )
    hops[0] = materialize(
        first_hop.select(
            "source", "target", (col("weight") / col("degree")).alias("weight")
        )
    )

    scores = degrees.select("author", lit(1 / n_authors).alias("score"))
    for iteration in range(1, iterations + 1):
        score = (1 - damping) / n_authors + damping * col("value")
        scores = _sum_neighbour_values(scores, hops).select(
            "author", score.alias("score")
        )
        if iteration % STEPS_PER_CHECKPOINT == 0:
            scores = materialize(scores)
    scored_authors = network.authors.join(disable_broadcast(degrees), "author").join(
        disable_broadcast(scores), "author"
    )
    return scored_authors.select(*AUTHOR_COLUMNS, "n_coauthors", "score")


def _build_bfs_hops(network: Network, largest_listed: int) -> list[DataFrame]:
    """Build the weighted edges for one BFS step from authors to co-authors, including zero-weight self-loops.

    If any paper is too large to enumerate its edges, the step takes two hops through paper nodes instead.
    """
    if network.largest_paper <= largest_listed:
        links = _symmetrize_links(_enumerate_links(network.authorships, largest_listed))
        return [
            materialize(
                links.union(
                    _to_matrix_entries(network.authors, "author", "author", weight=0)
                )
            )
        ]
    paper_node = _typed_node("paper", "paper")
    author_node = _typed_node("author", "author")
    return [
        _to_matrix_entries(network.authorships, "author", paper_node).union(
            _to_matrix_entries(network.authors, "author", author_node, weight=0)
        ),
        _to_matrix_entries(network.authorships, paper_node, "author", weight=0).union(
            _to_matrix_entries(network.authors, author_node, "author", weight=0)
        ),
    ]


def collaboration_distance(
    network: Network, largest_listed: int = SMALL_GROUP
) -> DataFrame:
    """Compute each author's shortest-path distance from the most prolific author, or null if unreachable.

    Uses breadth-first search. Only two levels are carried past each checkpoint: the frontier, which is expanded,
    and the previous level, which prevents revisiting nodes.
    """
    hops = _build_bfs_hops(network, largest_listed)
    source = network.authors.orderBy(desc("n_papers"), *AUTHOR_COLUMNS).limit(1)
    visited = materialize(
        source.select(col("author").alias("source"), lit(0).alias("distance"))
    )
    levels = [visited]
    depth = 0
    distance = col("distance")
    weight = col("weight")
    while True:
        visited = visited.filter(distance >= depth - 1)
        for hop in hops * STEPS_PER_CHECKPOINT:
            messages = skew_join(hop, visited, "source").filter(
                (distance >= depth) | (weight == 0)
            )
            visited = (
                messages.groupBy("target")
                .agg(F.min(distance + weight))
                .toDF("source", "distance")
            )
        visited, metrics = materialize_with_metrics(visited, farthest=F.max(distance))
        levels.append(visited.filter(distance > depth))
        depth += STEPS_PER_CHECKPOINT
        if metrics["farthest"] != depth:
            distances = union_all(levels).toDF("author", "distance")
            return network.authors.join(distances, "author", "left").select(
                *AUTHOR_COLUMNS, "distance"
            )
