"""Detect research communities in the co-authorship graph by greedy modularity optimization.

A paper with k authors adds 1 / (k - 1) to the edge between each pair of them, and so exactly 1 to each author's degree.
In each iteration, every community selects the neighbour with the highest normalized modularity gain as its merge
target. Mutual targets merge, along with communities that targeted either of them. Every merge iteration increases
modularity, and the algorithm stops when no pairwise merge would increase it further.

A paper that spans many communities (a wide paper) is stored as (paper, community, count) rows instead of being expanded
into edges. It generates only a subset of its candidate pairs per iteration, and the exact weight of each candidate is
computed from those rows.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_contains,
    ceil,
    col,
    count,
    explode,
    greatest,
    least,
    lit,
    max_by,
    pmod,
    sort_array,
    sqrt,
    stack,
    struct,
    xxhash64,
)

from citeflow.analytics.network import Network, group_equivalent_authors
from citeflow.operators.components import connected_components, relabel
from citeflow.operators.corpus import AUTHOR_COLUMNS
from citeflow.operators.pairs import (
    SMALL_GROUP,
    collect_groups,
    explode_pairs,
    tiled_pairs,
)
from citeflow.operators.skew import skew_join, disable_broadcast, with_group_size
from citeflow.session import run_concurrently, create_local_df, union_all
from citeflow.storage.scratch import (
    materialize,
    materialize_with_metrics,
    scratch_folder,
    scratch_generations,
)


@dataclass(frozen=True)
class _GraphLevel:
    """One level of the coarsened graph: ``nodes`` is (community, degree) and ``links`` is (a, b, weight) with a < b.

    ``shares`` is (paper, size, community, count) for papers not yet expanded into ``links``, or None if there are none.
    ``widest`` is the maximum number of communities on any such paper, and is set when the level is materialized.
    """

    nodes: DataFrame
    links: DataFrame
    shares: DataFrame | None
    widest: int = 0


def _sum_link_weights(links: DataFrame) -> DataFrame:
    endpoints = [least("a", "b").alias("a"), greatest("a", "b").alias("b")]
    return (
        links.filter(col("a") != col("b"))
        .groupBy(*endpoints)
        .agg(F.sum("weight").alias("weight"))
    )


def _pairs_in_blocks(shares: DataFrame, block: int) -> DataFrame:
    """Return (a, b, weight) pairs within random blocks of each paper's communities. Small papers form one block."""
    member = struct("community", "count", "size", "paper").alias("member")
    pairs = explode_pairs(
        collect_groups(
            shares.select(col("paper").alias("group"), member),
            block,
            may_broadcast=False,
        )
    )
    weight = col("a.count") * col("b.count") / (col("a.size") - 1)
    return pairs.select("a.community", "b.community", weight).toDF("a", "b", "weight")


def _generate_candidate_pairs(shares: DataFrame, block: int) -> DataFrame:
    """Generate within-block pairs with zero weight. Block sizes above ``SMALL_GROUP`` use tiled pair generation."""
    if block <= SMALL_GROUP:
        return _pairs_in_blocks(shares, block).withColumn("weight", lit(0.0))
    block_key = struct(
        "paper", pmod(F.hash("community"), ceil(col("width") / block)).alias("block")
    )
    members = (
        with_group_size(shares, ["paper"], "width")
        .select(block_key, "community")
        .toDF("group", "member")
    )
    return tiled_pairs(with_group_size(members, ["group"], "size")).select(
        "a", "b", lit(0.0).alias("weight")
    )


def _materialize_level(level: _GraphLevel, block: int, folder: str) -> _GraphLevel:
    """Aggregate merged communities and materialize the level, expanding papers that fit one small block into links."""
    links = level.links
    shares = level.shares
    block = min(block, SMALL_GROUP)
    max_width = 0
    if shares is not None:
        shares = shares.groupBy("paper", "size", "community").agg(
            F.sum("count").alias("count")
        )
        is_wide = col("width") > block
        with_width = with_group_size(shares, ["paper"], "width", may_broadcast=False)
        with_width, metrics = materialize_with_metrics(
            with_width, f"{folder}/shares", widest=F.max("width")
        )
        links = links.union(_pairs_in_blocks(with_width.filter(~is_wide), block))
        max_width = metrics["widest"] or 0
        shares = with_width.filter(is_wide).drop("width") if max_width > block else None
    tables = {
        "nodes": level.nodes.groupBy("community").agg(F.sum("degree").alias("degree")),
        "links": _sum_link_weights(links),
    }
    stored = run_concurrently(
        links.sparkSession,
        lambda name: materialize(tables[name], f"{folder}/{name}"),
        tables,
    )
    return _GraphLevel(*stored, shares, max_width)


def _build_merge_candidates(level: _GraphLevel, block: int, folder: str) -> DataFrame:
    """Return (a, b, weight) for all links and a subset of each wide paper's pairs, summing weights over all papers."""
    if level.shares is None:
        return level.links
    pairs = materialize(
        _sum_link_weights(
            level.links.union(_generate_candidate_pairs(level.shares, block))
        ),
        f"{folder}/pairs",
    )
    shares = disable_broadcast(
        level.shares.select("paper", "size", "community", "count"), unique=False
    )
    papers_of_a = skew_join(pairs, shares.toDF("paper", "size", "a", "count_a"), "a")
    shared_papers = skew_join(
        papers_of_a, shares.drop("size").toDF("paper", "b", "count_b"), ["paper", "b"]
    )
    return _sum_link_weights(
        pairs.union(
            shared_papers.select(
                "a", "b", col("count_a") * col("count_b") / (col("size") - 1)
            )
        )
    )


def _select_merge_targets(
    nodes: DataFrame, links: DataFrame, total_degree: int
) -> DataFrame:
    """Return the best target as (community, degree, pick, weight) for each community with a positive merge gain."""
    for side in "ab":
        links = skew_join(
            links, disable_broadcast(nodes.toDF(side, f"degree_{side}")), side
        )
    degree_product = col("degree_a").cast("double") * col("degree_b")
    gain = col("weight") - degree_product / total_degree
    # The hash breaks ties consistently for both endpoints and prevents equal-score links from forming a long chain.
    score = struct(gain / sqrt(degree_product), xxhash64("a", "b")).alias("merit")
    both_directions = stack(lit(2), "a", "degree_a", "b", "b", "degree_b", "a").alias(
        "community", "degree", "pick"
    )
    return (
        links.filter(gain > 0)
        .select(both_directions, "weight", score)
        .groupBy("community", "degree")
        .agg(
            max_by("pick", "merit").alias("pick"),
            max_by("weight", "merit").alias("weight"),
        )
    )


def _merges(targets: DataFrame, total_degree: int) -> DataFrame:
    """Return the (community, merged) mapping for mutual targets and the communities that join them.

    A community joins a mutual pair only if its link weight exceeds its share of the modularity penalty, which
    guarantees a positive gain for the combined merge.
    """
    mutual_pairs = targets.groupBy(
        sort_array(array("community", "pick")).alias("couple")
    )
    mutual_pairs = mutual_pairs.agg(
        F.sum("degree").alias("core_degree"), count("*").alias("n")
    ).filter("n = 2")
    cores = mutual_pairs.select(
        explode("couple").alias("pick"), "couple", "core_degree"
    )
    groups = skew_join(targets, disable_broadcast(cores), "pick").withColumn(
        "merged", col("couple")[0]
    )
    group_degrees = groups.groupBy("merged").agg(F.sum("degree").alias("star_degree"))
    penalty = (
        col("degree")
        * (col("core_degree") + col("star_degree") - col("degree")).cast("double")
        / 2
    )
    should_merge = array_contains("couple", col("community")) | (
        col("weight") > penalty / total_degree
    )
    return (
        skew_join(groups, disable_broadcast(group_degrees), "merged")
        .filter(should_merge)
        .select("community", "merged")
    )


def _merged(level: _GraphLevel, targets: DataFrame, merges: DataFrame) -> _GraphLevel:
    """Apply ``merges`` to build the next level. Once all links are explicit, prune communities with no merge target.

    Pruning is safe because the gain with a merged community is the sum of the gains with its parts, so a pruned
    community could never have a positive gain later.
    """
    merges = disable_broadcast(merges)
    if level.shares is not None:
        nodes, shares = (
            relabel(df, merges, "community") for df in (level.nodes, level.shares)
        )
        return _GraphLevel(nodes, relabel(level.links, merges, "a", "b"), shares)
    active_nodes = relabel(
        targets.withColumn("old", col("community")), merges, "community"
    )
    links = level.links
    for side in "ab":
        links = skew_join(
            links,
            disable_broadcast(
                active_nodes.select("old", "community").toDF(side, "new")
            ),
            side,
        )
        links = links.withColumn(side, col("new")).select(level.links.columns)
    return _GraphLevel(active_nodes, links, None)


def research_communities(network: Network, block: int = 32) -> DataFrame:
    """Assign a ``community_id`` and ``community_size`` to every author who has a co-author.

    Communities merge only along links, so each one is connected. ``block`` limits the candidate pairs that a wide paper
    generates per iteration. It grows whenever no candidate has a positive gain, so every pair is eventually evaluated.
    """
    coauthorships = network.authorships.filter(col("size") > 1)
    spark = coauthorships.sparkSession
    total_degree = max(coauthorships.count(), 1)
    # Authors with identical paper sets start in the same community, which collapses most of a very large paper at once.
    members = materialize(
        group_equivalent_authors(coauthorships).toDF("author", "community")
    )
    shares = skew_join(coauthorships, disable_broadcast(members), "author").withColumns(
        {"count": lit(1), "degree": lit(1)}
    )
    level = _GraphLevel(
        shares, create_local_df(spark, [], "a bigint, b bigint, weight double"), shares
    )
    merge_history = [create_local_df(spark, [], "community bigint, merged bigint")]
    with scratch_folder(spark, "merges") as merges_folder, scratch_generations(
        spark, "communities"
    ) as folders:
        for folder in folders:
            level = _materialize_level(level, block, folder)
            targets = _select_merge_targets(
                level.nodes, _build_merge_candidates(level, block, folder), total_degree
            )
            targets, metrics = materialize_with_metrics(
                targets, f"{folder}/picks", n=count("*")
            )
            if metrics["n"]:
                merge_history.append(
                    materialize(
                        _merges(targets, total_degree),
                        f"{merges_folder}/{len(merge_history)}",
                    )
                )
                level = _merged(level, targets, merge_history[-1])
            elif level.widest <= block:
                break
            else:
                block *= 4
        members = relabel(
            members,
            disable_broadcast(connected_components(union_all(merge_history))),
            "community",
        )
        authors = materialize(
            network.authors.join(
                disable_broadcast(members.toDF("author", "community_id")), "author"
            )
        )
    assignments = authors.select(*AUTHOR_COLUMNS, "community_id")
    return with_group_size(
        assignments, ["community_id"], "community_size", may_broadcast=False
    )
