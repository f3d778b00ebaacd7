"""Mitigate data skew when a single key or input split holds a large share of the rows."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count

_KEY_HASH_COLUMN = "_key_hash"


def ensure_parallelism(df: DataFrame) -> DataFrame:
    """Repartition a scan across all cores before expensive per-row work, unless it already has enough partitions."""
    num_cores = df.sparkSession.sparkContext.defaultParallelism
    return (
        df.repartition(num_cores) if 2 * df.rdd.getNumPartitions() <= num_cores else df
    )


def skew_join(
    left: DataFrame, right: DataFrame, on: str | list[str], how: str = "inner"
) -> DataFrame:
    """Equi-join two DataFrames so that adaptive query execution (AQE) can always split hot keys across tasks.

    Spark splits a skewed partition only if both sides are read directly from a shuffle and no downstream operator
    relies on the join's partitioning. Joining to an aggregate on the same key, or grouping by that key afterwards,
    silently disables the optimization. Adding a hash of the keys as an extra join key forces dedicated shuffles.
    """
    keys = [on] if isinstance(on, str) else on
    key_hash = F.hash(*[col(key).cast(left.schema[key].dataType) for key in keys])
    joined = left.withColumn(_KEY_HASH_COLUMN, key_hash).join(
        right.withColumn(_KEY_HASH_COLUMN, key_hash), [*keys, _KEY_HASH_COLUMN], how
    )
    return joined.drop(_KEY_HASH_COLUMN)


def disable_broadcast(df: DataFrame, unique: bool = True) -> DataFrame:
    """Hint the right side of a join so that both sides are shuffled and neither is broadcast through the driver.

    Spark estimates a materialized table by its compressed size and collects it again for every query that broadcasts
    it, which is costly in a loop. Use a shuffle hash join if the join keys are ``unique``, else a sort-merge join.
    """
    return df.hint("shuffle_hash" if unique else "merge")


def with_group_size(
    df: DataFrame, keys: list[str], output_column: str, may_broadcast: bool = True
) -> DataFrame:
    """Add the row count of each row's group. Unlike a window function, this does not force a group into one task."""
    sizes = df.groupBy(keys).agg(count("*").alias(output_column))
    return skew_join(
        df, sizes if may_broadcast else disable_broadcast(sizes), keys
    ).select(*df.columns, output_column)
