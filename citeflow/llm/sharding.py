"""Partition a table into equal-sized shards along a Hilbert curve over several metadata dimensions.

Rows that are close in all dimensions are close on the curve, so each shard has a small bounding box and a filter on
any dimension can prune most shards. The implementation uses only DataFrame and SQL expressions.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from functools import reduce
from typing import Any

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    col,
    expr,
    get,
    lit,
    monotonically_increasing_id,
    struct,
    when,
)

from citeflow.llm.frames import (
    Store,
    stored,
    with_isolated_columns,
    with_prefix_sum,
    workspace,
)

# Each bucket's lower bound is embedded in the query plan, so the number of buckets per dimension is capped.
MAX_BITS = 12


def _quantile_bucket(
    df: DataFrame, column_name: str, n_rows: int, bits: int, store: Store
) -> Column:
    """Map a column of any orderable type to quantile buckets by each value's midpoint rank. Nulls go to bucket 0."""
    counts_df = df.groupBy(col(column_name).alias("value")).count()
    bucket = expr(f"(2 * before + count) * {1 << bits} DIV {2 * max(n_rows, 1)}").alias(
        "cell"
    )
    cumulative_df = with_prefix_sum(counts_df, ["value"], col("count"), store).dropna(
        subset="value"
    )
    bucket_mins = sorted(
        cumulative_df.groupBy(bucket).agg(F.min("value")).collect(),
        key=lambda row: row[0],
    )
    if not bucket_mins:
        return lit(0)
    buckets, lower_bounds = (
        lit(list(column)) for column in zip((0, None), *bucket_mins, strict=True)
    )

    def binary_search_step(index: Column, step: Column) -> Column:
        return when(
            get(lower_bounds, index + step) <= col(column_name), index + step
        ).otherwise(index)

    return get(
        buckets,
        aggregate(
            lit([1 << bit for bit in range(bits, -1, -1)]), lit(0), binary_search_step
        ),
    )


def curve_index(axes: Sequence[str], bits: int) -> Column:
    """Compute the Hilbert index of the point whose coordinates are the ``bits``-bit integer columns ``axes``.

    Uses Skilling's transform ("Programming the Hilbert curve", 2004). From the highest bit down, each axis either
    inverts the lower bits of the first axis or swaps them with its own. Interleaving the resulting bits gives the
    Gray code of the index.
    """
    bit_axis_pairs = [
        (bit, axis) for bit in reversed(range(bits)) for axis in range(len(axes))
    ]
    steps = ", ".join(
        f"struct({bit} AS bit, {axis} AS axis, {(1 << bit) - 1} AS low)"
        for bit, axis in bit_axis_pairs
    )
    return expr(f"""aggregate(
            array({steps}),
            cast(array({", ".join(axes)}) AS array<int>),
            (point, step) -> transform(point, (value, axis) -> value ^ CASE
                WHEN axis NOT IN (0, step.axis) THEN 0
                WHEN getbit(point[step.axis], step.bit) = 1 THEN IF(axis = 0, step.low, 0)
                ELSE (point[0] ^ point[step.axis]) & step.low
            END),
            gray -> aggregate(
                array({steps}), 0L, (index, step) -> 2 * index + ((index & 1) ^ getbit(gray[step.axis], step.bit))
            )
        )""")


def assign_shards(
    df: DataFrame,
    dimensions: Sequence[Column | str],
    n_shards: int,
    ties: Sequence[Column | str] = ("doc_id",),
    bits: int = 8,
) -> DataFrame:
    """Add ``curve_index``, ``shard`` and ``slot`` (a gapless index in the shard). Shard sizes differ by at most one row.

    Each dimension is split into 2 ** ``bits`` equi-depth buckets over all rows, with nulls first. Rows with the same
    curve index are ordered by the tie-breakers in ``ties``. A bucket, source or group of duplicate rows that exceeds
    one shard is split across shards. With fewer rows than shards, some shards stay empty. Empty input returns an
    empty result.
    """
    if n_shards < 1 or bits > MAX_BITS or not 0 < bits * len(dimensions) < 64:
        raise ValueError(
            f"there must be a shard, and from 1 to {MAX_BITS} bits in each dimension and 63 in all"
        )
    axes = [f"axis{i}" for i in range(len(dimensions))]
    keys = [*axes, *(f"tie{i}" for i in range(len(ties))), "serial"]

    def add_shard_columns(columns: list[Column]) -> DataFrame:
        keyed_df = df.select(
            *columns, *dimensions, *ties, monotonically_increasing_id()
        )
        with workspace(df.sparkSession, "sharding") as store:
            keyed_df = store(keyed_df.toDF(*keyed_df.columns[: len(columns)], *keys))
            n_rows = keyed_df.count()
            bucketed_df = keyed_df.withColumns(
                {
                    axis: _quantile_bucket(keyed_df, axis, n_rows, bits, store)
                    for axis in axes
                }
            )
            sort_keys = ["curve_index", *keys[len(axes) :]]
            indexed_df = bucketed_df.withColumn(
                "curve_index", curve_index(axes, bits)
            ).drop(*axes)
            ranked_df = with_prefix_sum(indexed_df, sort_keys, lit(1), stored)
        shard = expr(f"int(before * {n_shards} DIV {max(n_rows, 1)})")
        shard_start = expr(
            f"(bigint(shard) * {n_rows} + {n_shards - 1}) DIV {n_shards}"
        )
        return ranked_df.withColumn("shard", shard).withColumn(
            "slot", col("before") - shard_start
        )

    return with_isolated_columns(
        df, ["curve_index", "shard", "slot"], add_shard_columns
    )


def write_shards(sharded_df: DataFrame, dimensions: Sequence[str], path: str) -> None:
    """Write rows to a new directory partitioned by shard, followed by per-shard min/max statistics for each dimension.

    Rows with null dimensions are written like any others, and an empty table is read back as empty.
    """
    sharded_df.sortWithinPartitions("shard", "slot").write.partitionBy("shard").parquet(
        f"{path}/rows"
    )
    min_max_stats = [
        struct(F.min(name).alias("low"), F.max(name).alias("high")).alias(name)
        for name in dimensions
    ]
    sharded_df.limit(0).write.parquet(f"{path}/schema")
    sharded_df.groupBy("shard").agg(*min_max_stats).write.parquet(f"{path}/boxes")


def read_shards(
    spark: SparkSession, path: str, ranges: Mapping[str, tuple[Any, Any]]
) -> DataFrame:
    """Read the rows within the inclusive per-dimension ``ranges``, pruning shards by their min/max statistics.

    Nulls match no range, so a row with a null dimension is returned only if that dimension is not filtered.
    """
    shard_filters = [
        (col(name)["low"] <= high) & (col(name)["high"] >= low)
        for name, (low, high) in ranges.items()
    ]
    matching_shards = (
        reduce(DataFrame.where, shard_filters, spark.read.parquet(f"{path}/boxes"))
        .select("shard")
        .collect()
    )
    df = spark.read.schema(spark.read.parquet(f"{path}/schema").schema).parquet(
        f"{path}/rows"
    )
    row_filters = [col(name).between(low, high) for name, (low, high) in ranges.items()]
    return reduce(
        DataFrame.where,
        row_filters,
        df.filter(col("shard").isin([row.shard for row in matching_shards])),
    )
