"""Find pairs of members that co-occur in multiple groups, such as co-authors or headings assigned together.

Groups are represented as (group, size, members) rows. A group of up to ``small`` members is a single row with a
sorted array; a larger group may be split across several rows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    ceil,
    col,
    collect_list,
    count_if,
    desc,
    explode,
    greatest,
    least,
    lit,
    pmod,
    posexplode,
    row_number,
    sequence,
    size,
    sort_array,
    struct,
    xxhash64,
)

from citeflow.operators.skew import skew_join, with_group_size
from citeflow.session import full_parallelism, union_all
from citeflow.storage.scratch import materialize, materialize_with_metrics

# Up to this group size, exploding the member array into pairs is cheaper than a join.
SMALL_GROUP = 128


def collect_groups(
    memberships: DataFrame, small: int = SMALL_GROUP, may_broadcast: bool = True
) -> DataFrame:
    """Aggregate distinct (group, member) rows into member arrays, hashed into blocks of up to roughly ``small``."""
    block = pmod(xxhash64("member"), ceil(col("size") / small)).alias("block")
    with_sizes = with_group_size(memberships, ["group"], "size", may_broadcast)
    return with_sizes.groupBy("group", "size", block).agg(
        sort_array(collect_list("member")).alias("members")
    )


def explode_pairs(groups: DataFrame, *extra_columns: str) -> DataFrame:
    """Explode each row's members into (a, b, size) pairs with a < b, passing through ``extra_columns``."""
    remaining_members = F.slice("members", col("place") + 2, size("members"))
    exploded = groups.select(
        "size", *extra_columns, "members", posexplode("members").alias("place", "a")
    )
    return exploded.select(
        "a", explode(remaining_members).alias("b"), "size", *extra_columns
    )


def tiled_pairs(memberships: DataFrame, small: int = SMALL_GROUP) -> DataFrame:
    """Generate (a, b, size) pairs from (group, size, member) rows, distributing block pairs (tiles) across tasks."""
    blocks = collect_groups(
        memberships.select(struct("group", "size").alias("group"), "member"), small
    )
    last_block = ceil(col("size") / small) - 1
    left = blocks.select(
        "group",
        "block",
        explode(sequence("block", last_block)).alias("other"),
        "members",
    )
    right = blocks.select(
        "group",
        explode(sequence(lit(0), "block")).alias("block"),
        col("block").alias("other"),
        "members",
    )
    num_partitions = full_parallelism(memberships.sparkSession)
    tile_keys = ["group", "block", "other"]
    return (
        left.repartition(num_partitions, *tile_keys)
        .join(
            right.withColumnRenamed("members", "others").repartition(
                num_partitions, *tile_keys
            ),
            tile_keys,
        )
        .withColumn("x", explode("members"))
        .withColumn("y", explode("others"))
        .filter((col("block") != col("other")) | (col("x") < col("y")))
        .select(least("x", "y").alias("a"), greatest("x", "y").alias("b"), "group.size")
    )


def _sum_pair_scores(pairs: DataFrame) -> DataFrame:
    return pairs.groupBy("a", "b").agg(
        F.sum("n_shared").alias("n_shared"), F.sum("strength").alias("strength")
    )


def _with_pair_scores(pairs: DataFrame) -> DataFrame:
    return pairs.select(
        "a", "b", lit(1).alias("n_shared"), (1 / (col("size") - 1)).alias("strength")
    )


def find_overlapping_pairs(
    groups: DataFrame, min_shared: int, small: int = SMALL_GROUP
) -> DataFrame:
    """Return the exact set of pairs a < b sharing at least ``min_shared`` groups, as (a, b, n_shared, strength).

    ``strength`` is the sum of 1 / (size - 1) over the shared groups. Prefix filtering, as in set-similarity joins,
    avoids expanding very large groups into all their pairs. Each member's ``min_shared - 1`` largest groups (the
    suffix) are excluded from candidate generation, since a qualifying pair must also share one of the remaining
    groups (the prefix). Suffix groups are then looked up for the candidate pairs only.
    """
    groups, metrics = materialize_with_metrics(
        groups.filter(col("size") > 1), large=count_if(col("size") > small)
    )
    small_group_pairs = _with_pair_scores(
        explode_pairs(groups.filter(col("size") <= small))
    )
    if not metrics["large"]:
        return _sum_pair_scores(small_group_pairs).filter(col("n_shared") >= min_shared)

    large_groups = groups.filter(col("size") > small).select(
        "group", "size", explode("members").alias("member")
    )
    rank = row_number().over(
        Window.partitionBy("member").orderBy(desc("size"), "group")
    )
    suffix_groups = materialize(
        large_groups.withColumn("rank", rank)
        .filter(col("rank") < min_shared)
        .drop("rank")
    )
    prefix_groups = materialize(
        large_groups.join(suffix_groups, ["group", "member"], "left_anti")
    )
    candidates = materialize(
        _sum_pair_scores(
            small_group_pairs.union(
                _with_pair_scores(tiled_pairs(prefix_groups, small))
            )
        )
    )

    def score_suffix(
        member_column: str, partner_column: str, partner_groups: DataFrame
    ) -> DataFrame:
        candidate_groups = skew_join(
            candidates.select("a", "b"),
            suffix_groups.withColumnRenamed("member", member_column),
            member_column,
        )
        partners = partner_groups.select("group", col("member").alias(partner_column))
        return _with_pair_scores(
            skew_join(candidate_groups, partners, ["group", partner_column])
        )

    # A group in both suffixes is counted via a, so the lookup via b checks only a's prefix to avoid double counting.
    all_scores = union_all(
        [
            candidates,
            score_suffix("a", "b", large_groups),
            score_suffix("b", "a", prefix_groups),
        ]
    )
    return _sum_pair_scores(all_scores).filter(col("n_shared") >= min_shared)


def find_weighted_pairs(memberships: DataFrame, small: int = SMALL_GROUP) -> DataFrame:
    """Return the exact set of pairs a < b whose shared group weights reach ``needed``, as (a, b, needed, weights).

    ``memberships`` has distinct (group, member) rows with the group's positive ``weight`` and the threshold ``needed``,
    which is the same for all members of a group. Prefix filtering excludes each member's largest groups from candidate
    generation while their cumulative weight is below the threshold. The smallest group shared by a qualifying pair is
    in both members' prefixes, so no pair is missed. ``weights`` lists all shared groups' weights in descending order.
    """
    size_desc_window = Window.partitionBy("member").orderBy(desc("size"), "group")
    is_in_prefix = F.sum("weight").over(size_desc_window) >= col("needed")
    flagged = materialize(
        with_group_size(memberships, ["group"], "size").withColumn(
            "is_kept", is_in_prefix
        )
    )
    candidates = (
        tiled_pairs(flagged.filter("is_kept"), small).select("a", "b").distinct()
    )
    candidate_groups = skew_join(
        candidates,
        flagged.select(col("member").alias("a"), "group", "weight", "needed"),
        "a",
    )
    shared_groups = skew_join(
        candidate_groups,
        flagged.select(col("member").alias("b"), "group"),
        ["b", "group"],
    )
    totals = shared_groups.groupBy("a", "b", "needed").agg(
        F.sum("weight").alias("total"),
        sort_array(collect_list("weight"), asc=False).alias("weights"),
    )
    return totals.filter(col("total") >= col("needed")).drop("total")
