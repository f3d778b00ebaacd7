"""Connected components for graphs of any size and diameter."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_or,
    coalesce,
    col,
    count_if,
    greatest,
    least,
    when,
)

from citeflow.operators.skew import skew_join, disable_broadcast
from citeflow.storage.scratch import (
    materialize,
    materialize_with_metrics,
    scratch_generations,
)


def link_by_key(df: DataFrame, node_col: str, keys: list[str]) -> DataFrame:
    """Build edges between nodes that share a key. Each links to its group's minimum, so n nodes need n - 1 edges."""
    groups = df.groupBy(keys).agg(
        F.min(node_col).alias("lowest"), F.max(node_col).alias("highest")
    )
    multi_node_groups = groups.filter(col("lowest") != col("highest")).drop("highest")
    return skew_join(df, multi_node_groups, keys).select(node_col, "lowest")


def relabel(df: DataFrame, labels: DataFrame, *columns: str) -> DataFrame:
    """Map the nodes in ``columns`` through a (node, label) lookup table, leaving unmatched nodes unchanged."""
    for column in columns:
        joined = skew_join(df, labels.toDF(column, "new_label"), column, "left")
        df = joined.withColumn(column, coalesce("new_label", column)).select(df.columns)
    return df


def _min_neighbours(edges: DataFrame, key_col: str) -> DataFrame:
    return disable_broadcast(
        edges.groupBy(col("high").alias(key_col)).agg(F.min("low").alias("lowest"))
    )


def _contract_edges(edges: DataFrame) -> DataFrame:
    """Run one large-star and one small-star step over (high, low) edges. ``moved`` flags the edges that changed."""
    low, lowest = col("low"), col("lowest")
    large_star = skew_join(edges, _min_neighbours(edges, "low"), "low", "left").select(
        "high", coalesce(lowest, low).alias("low"), lowest.isNotNull().alias("moved")
    )
    small_star = skew_join(
        large_star, _min_neighbours(large_star, "high"), "high"
    ).select(
        when(low == lowest, col("high")).otherwise(low).alias("high"),
        lowest.alias("low"),
        (col("moved") | (low != lowest)).alias("moved"),
    )
    return small_star.groupBy("high", "low").agg(bool_or("moved").alias("moved"))


def connected_components(edges: DataFrame) -> DataFrame:
    """Return (node, component) for every node with an edge to another node. A component's id is its minimum node.

    ``edges`` has two columns of the same orderable type. This is the alternating star algorithm (Kiveris et al.,
    "Connected Components in MapReduce and Beyond", 2014): the edge count never grows, and even a long chain
    converges in a logarithmic number of iterations.
    """
    oriented_edges = edges.select(
        greatest(*edges.columns).alias("high"), least(*edges.columns).alias("low")
    )
    with scratch_generations(edges.sparkSession, "components") as scratch_dirs:
        stars = materialize(
            oriented_edges.filter(col("high") != col("low")).distinct(),
            f"{next(scratch_dirs)}/edges",
        )
        for scratch_dir in scratch_dirs:
            contracted = _contract_edges(stars.drop("moved"))
            stars, metrics = materialize_with_metrics(
                contracted, f"{scratch_dir}/edges", moved=count_if("moved")
            )
            if not metrics["moved"]:
                break
        labels = stars.select("high", "low").union(
            stars.select("low", "low").distinct()
        )
        return materialize(labels.toDF("node", "component"))
