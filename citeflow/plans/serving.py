"""Serve lookups from a stored snapshot alone, scanning only the partitions that can contain the requested keys."""

from __future__ import annotations

from collections import defaultdict

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    collect_set,
    count,
    isnotnull,
    lit,
    when,
)

from citeflow.functions.identifiers import numeric_id
from citeflow.functions.text import or_empty
from citeflow.operators.lookup import KEY_COLUMNS, lookup, requested_keys
from citeflow.operators.pruning import MAX_IN_LIST_SIZE, range_filter
from citeflow.operators.skew import skew_join
from citeflow.schemas import SNAPSHOT_SCHEMAS
from citeflow.session import run_concurrently, union_all
from citeflow.storage.scratch import materialize
from citeflow.storage.snapshots import ReadableSnapshot, Snapshot

# The tables to search for each key kind. A key kind has the same name as the column it matches.
TABLES_BY_KEY_KIND = {
    "pmid": tuple(SNAPSHOT_SCHEMAS),
    "bank": ("acc",),
    "acc": ("acc",),
    "pmcid": ("mesh",),
    "mesh": ("mesh",),
    "qual": ("mesh",),
    "alt": ("ids",),
}
_NUMERIC_KINDS = ("pmid", "pmcid")


def index_snapshot(snapshot: Snapshot) -> Snapshot:
    """Write any missing secondary indexes for a completed snapshot: one per key kind other than the pmid."""
    indexes = [
        (table, kind)
        for kind, tables in TABLES_BY_KEY_KIND.items()
        if kind != "pmid"
        for table in tables
    ]
    run_concurrently(
        snapshot.spark, lambda index: snapshot.write_index(*index), indexes
    )
    return snapshot


def _typed_key(kind: str) -> Column:
    value = numeric_id("key_value") if kind in _NUMERIC_KINDS else col("key_value")
    return when(col("key_kind") == kind, value)


def _build_scan_filters(keys: DataFrame) -> dict[str, Column]:
    """Build one scan filter per key kind that retains every row matching one of the keys.

    Spark's dynamic partition pruning only applies when the keys can be broadcast. Collecting their partition numbers,
    which are bounded by the snapshot's partition count, allows pruning at any batch size. To skip row groups within
    those partitions, small key sets are also pushed down as IN lists, and large numeric key sets as range filters.
    """
    stats = (
        keys.dropna(subset="part")
        .groupBy("key_kind")
        .agg(collect_set("part"), count("*"))
        .collect()
    )
    in_list_kinds = [kind for kind, _, n_keys in stats if n_keys <= MAX_IN_LIST_SIZE]
    in_lists = (
        keys.filter(col("key_kind").isin(in_list_kinds))
        .agg(*[collect_set(kind) for kind in in_list_kinds])
        .first()
        if in_list_kinds
        else ()
    )
    filters = defaultdict(
        lambda: lit(False),
        {kind: col("part").isin(partitions) for kind, partitions, _ in stats},
    )
    for kind, values in zip(in_list_kinds, in_lists, strict=True):
        filters[kind] &= col(kind).isin(values)
    for kind in set(_NUMERIC_KINDS).intersection(filters).difference(in_list_kinds):
        filters[kind] &= range_filter(keys, kind)
    return filters


def find_rows(
    snapshot: ReadableSnapshot, table: str, column: str, keys: DataFrame
) -> DataFrame:
    """Return the rows of ``table`` whose ``column`` is in the single-column ``keys``, using partition pruning."""
    table_df, partition_expr = snapshot.access_path(table, column)
    typed_df = keys.toDF(column).select(
        col(column).try_cast(table_df.schema[column].dataType).alias(column)
    )
    keys = materialize(
        typed_df.dropna()
        .distinct()
        .withColumns({"key_kind": lit(column), "part": partition_expr})
    )
    return lookup(
        table_df.filter(_build_scan_filters(keys)[column]).drop("part"),
        column,
        keys.select(column),
    )


def serve_lookups(snapshot: ReadableSnapshot, requests: DataFrame) -> DataFrame:
    """Return (key_kind, key_value, table_name, pmid, row_values) for each distinct request and each row it matches.

    ``requests`` has ``key_kind`` and ``key_value`` columns and can be any size. Empty values and kinds not in
    ``TABLES_BY_KEY_KIND`` are ignored. A pmid or pmcid is compared numerically; other keys must match exactly.
    ``row_values`` holds the row's other columns as strings, with '' for null. An unmatched key yields one row with
    nulls. Snapshots are immutable, so results are consistent even during a concurrent publish or merge.
    """
    access_paths = {
        kind: {table: snapshot.access_path(table, kind) for table in tables}
        for kind, tables in TABLES_BY_KEY_KIND.items()
    }
    partition_exprs = [
        when(isnotnull(kind), next(iter(paths.values())).part)
        for kind, paths in access_paths.items()
    ]
    typed_df = requested_keys(requests, *access_paths).withColumns(
        {kind: _typed_key(kind) for kind in access_paths}
    )
    keys = materialize(typed_df.withColumn("part", coalesce(*partition_exprs)))
    filters = _build_scan_filters(keys)

    def find_matches(kind: str, table: str) -> DataFrame:
        pruned_df = access_paths[kind][table].rows.filter(filters[kind]).drop("part")
        values = array(
            *[or_empty(col(name).cast("string")) for name in pruned_df.columns[1:]]
        )
        joined_df = skew_join(pruned_df, keys.select(*KEY_COLUMNS, kind), kind)
        return joined_df.select(
            *KEY_COLUMNS,
            lit(table).alias("table_name"),
            "pmid",
            values.alias("row_values"),
        )

    matched_df = materialize(
        union_all(
            find_matches(kind, table)
            for kind, paths in access_paths.items()
            for table in paths
        )
    )
    return union_all(
        [
            matched_df,
            keys.select(KEY_COLUMNS).join(
                matched_df.select(KEY_COLUMNS).distinct(), KEY_COLUMNS, "left_anti"
            ),
        ]
    )
