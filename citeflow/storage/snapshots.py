"""Snapshot storage: a versions table, the five tables derived from it, and secondary indexes on those tables.

Every table is partitioned by a ``part`` column computed from its key alone. The five tables share the same pmid range
partitioning, while indexes are hash-partitioned copies. Lookups read only the partitions that hold their keys.
"""

from __future__ import annotations

import math
from abc import ABC, abstractmethod
from collections.abc import Iterable
from itertools import accumulate
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    explode,
    expr,
    lit,
    pmod,
    sequence,
    spark_partition_id,
    xxhash64,
)

from citeflow.operators.snapshot import row_bytes
from citeflow.operators.versions import TASK_COLUMN
from citeflow.schemas import SNAPSHOT_SCHEMAS, VERSIONS_SCHEMA
from citeflow.session import full_parallelism
from citeflow.storage.commits import CommitLog
from citeflow.storage.files import generate_unique_name

STORED_SCHEMAS = {"versions": VERSIONS_SCHEMA, **SNAPSHOT_SCHEMAS}

# High-cardinality lookup keys get Bloom filters. Bank, mesh and qual are low-cardinality, so Parquet dictionary
# filtering already skips row groups for them, and sorting does the same for a table's sort column.
BLOOM_FILTER_COLUMNS = ("acc", "alt", "pmcid")

# One pmid range is created per shuffle partition, subject to these limits. A large range spans many files.
MIN_RANGE_PMIDS = 500
MAX_RANGES = 4_096

# Each task sorts its output, so large partitions are split into pieces of about this many pmids (rows, for an index).
PIECE_PMIDS = 50_000
PIECE_ROWS = 400_000

# A piece with more staged rows than this is joined and written by several tasks. Rows with an abstract are much wider.
TASK_ROWS = 200_000
TASK_TEXT_ROWS = 25_000


class IncompleteSnapshotError(RuntimeError):
    """Raised when a snapshot is read before all of its tables are committed."""


class CommittedTable(NamedTuple):
    """Metadata of a committed table: its path, the build run that wrote it, and its data size in bytes, if recorded.

    The versions table also has the range ``bounds``: the lowest pmid of every range except the first. Its
    ``n_pmids`` is 0 if it was not recorded.
    """

    path: str
    run: int
    size: int | None
    bounds: list[int] | None
    n_pmids: int


class AccessPath(NamedTuple):
    """A table's rows with their ``part`` column, and the expression that computes ``part`` from the lookup key."""

    rows: DataFrame
    part: Column


def write_for_lookups(df: DataFrame, path: str, sort_key: str | None = None) -> None:
    """Write a table sorted by ``sort_key`` (default: the first column) and partitioned by ``part``, if present.

    A lookup on any of its keys can then skip row groups that do not contain the key.
    """
    options = {
        f"parquet.bloom.filter.enabled#{name}": "true"
        for name in BLOOM_FILTER_COLUMNS
        if name in df.columns
    }
    options["parquet.bloom.filter.adaptive.enabled"] = "true"
    partition_cols = [name for name in df.columns if name == "part"]
    df.sortWithinPartitions(*partition_cols, sort_key or df.columns[0]).write.options(
        **options
    ).partitionBy(partition_cols).parquet(path)


def _int_array(values: Iterable[int]) -> Column:
    return expr(f"array({', '.join(map(str, values))})")


def _rebalance_by_part(
    df: DataFrame, part_expr: Column, piece_counts: list[int]
) -> DataFrame:
    """Rebalance rows by ``part``, splitting each partition into the number of pieces given in ``piece_counts``.

    Rebalancing needs no sampling and spreads a hot pmid across many tasks. However, it sizes tasks by compressed bytes,
    so without the pieces a single task could receive millions of narrow rows.
    """
    n_pieces = _int_array(piece_counts)[col("part")]
    salted_df = df.withColumn("part", part_expr).withColumn(
        "piece", pmod(xxhash64("pmid", "part"), n_pieces)
    )
    # Use twice as many shuffle partitions as pieces to limit hash collisions. AQE coalesces the small ones.
    return salted_df.hint("rebalance", 2 * sum(piece_counts), "part", "piece").drop(
        "piece"
    )


def _pmid_range_index(bounds: list[int]) -> Column:
    """Return the pmid's range index: the number of ascending ``bounds`` at or below it, found by binary search."""
    bounds_sql = ", ".join(f"{bound}L" for bound in [0, *bounds])
    steps_sql = ", ".join(
        str(1 << bit) for bit in range(len(bounds).bit_length(), -1, -1)
    )
    return expr(
        f"aggregate(array({steps_sql}), 0, (n, step) -> IF(get(array({bounds_sql}), n + step) <= pmid, n + step, n))"
    )


def _hash_partition_id(column: str, n_parts: int) -> Column:
    return pmod(xxhash64(column), lit(n_parts)).cast("int")


def _sum_row_bytes(columns: list[str]) -> Column:
    return coalesce(F.sum(row_bytes(columns)), lit(0)).alias("size")


def _write_with_metrics(df: DataFrame, path: str, *metrics: Column) -> dict:
    observation = Observation()
    write_for_lookups(
        df.observe(observation, _sum_row_bytes(df.drop("part").columns), *metrics), path
    )
    return observation.get


def _write_versions(versions_df: DataFrame, path: str) -> dict:
    """Write the versions table and return its size, row count and the bounds of roughly equal-sized pmid ranges."""
    n_quantiles = min(full_parallelism(versions_df.sparkSession), MAX_RANGES)
    quantiles = expr(
        f"approx_percentile(pmid, array({', '.join(f'{n / n_quantiles}D' for n in range(n_quantiles))}))"
    )
    metrics = _write_with_metrics(
        versions_df, path, count("*").alias("n"), quantiles.alias("lowest")
    )
    step = math.ceil(n_quantiles * MIN_RANGE_PMIDS / max(metrics["n"], 1))
    return {
        "size": metrics["size"],
        "n_pmids": metrics["n"],
        "bounds": sorted(set((metrics["lowest"] or [])[step::step])),
    }


class ReadableSnapshot(ABC):
    """A consistent view of the five snapshot tables, which do not change while being read."""

    @abstractmethod
    def read(self, name: str) -> DataFrame:
        """Read a table by name."""

    def access_path(self, name: str, column: str) -> AccessPath:
        """Return the access path for lookups on ``column``. By default, the table is treated as a single partition."""
        return AccessPath(self.read(name).withColumn("part", lit(0)), lit(0))

    def register_views(self, prefix: str = "") -> None:
        """Register the five tables as Spark SQL temporary views."""
        for name in SNAPSHOT_SCHEMAS:
            self.read(name).createOrReplaceTempView(prefix + name)


class Snapshot(ReadableSnapshot):
    """A snapshot with one folder and commit log per table, so builds are resumable. Readers see all tables or none."""

    def __init__(self, spark: SparkSession, folder: str):
        self.spark = spark
        self.folder = folder
        self._finished: dict[str, CommittedTable] = {}

    def finished(self) -> dict[str, CommittedTable]:
        """Return the committed tables by name. They are immutable, so each is cached once found."""
        for name in STORED_SCHEMAS:
            if name not in self._finished and (entry := self._log(name).latest()):
                path = f"{self.folder}/{name}/{entry['attempt']}"
                stats = entry.get("size"), entry.get("bounds"), entry.get("n_pmids", 0)
                self._finished[name] = CommittedTable(path, entry["run"], *stats)
        return dict(self._finished)

    def write(self, name: str, df: DataFrame, run: int) -> None:
        """Write a table to a new attempt folder and commit it, leaving earlier attempts untouched.

        The versions table must be written first, since that write computes the range bounds shared by all tables.
        A DataFrame that already has a ``part`` column is written without a shuffle.
        """
        attempt = generate_unique_name()
        path = f"{self.folder}/{name}/{attempt}"
        if name == "versions":
            metrics = _write_versions(df, path)
        else:
            part_expr, n_parts, n_pieces = self._ranges()
            partitioned_df = (
                df
                if "part" in df.columns
                else _rebalance_by_part(df, part_expr, [n_pieces] * n_parts)
            )
            metrics = _write_with_metrics(partitioned_df, path)
        self._log(name).append({"attempt": attempt, "run": run, **metrics})

    def deal_with_versions(self, staged_df: DataFrame) -> tuple[DataFrame, DataFrame]:
        """Co-partition a staged table and the versions table by ``TASK_COLUMN``, with one piece of a range per task.

        Their join can then be written without another shuffle. Spark does not split these tasks, so rows are counted
        first: a skewed piece, e.g. one with a hot pmid, is salted across tasks and its versions are replicated to each.
        """
        part_expr, n_parts, n_pieces = self._ranges()
        piece_expr = (
            part_expr * n_pieces + pmod(F.hash(col("pmid").cast("bigint")), n_pieces)
        ).alias("piece")
        keyed_df = staged_df.filter(col("pmid").isNotNull()).select("*", piece_expr)
        row_counts = dict(keyed_df.groupBy("piece").count().collect())
        rows_per_task = TASK_TEXT_ROWS if "abstract" in staged_df.columns else TASK_ROWS
        task_counts = [
            1 + row_counts.get(n, 0) // rows_per_task for n in range(n_parts * n_pieces)
        ]
        first_task, n_tasks = (
            _int_array(values)[col("piece")]
            for values in (accumulate([0, *task_counts]), task_counts)
        )
        # The input partition ID spreads duplicate rows and, unlike a random salt, is stable across task retries.
        salt = pmod(F.hash(spark_partition_id(), *staged_df.columns), n_tasks)
        keyed_df = keyed_df.withColumn(TASK_COLUMN, first_task + salt)
        versions_df = (
            self.versions()
            .select("*", piece_expr)
            .withColumn(
                TASK_COLUMN, explode(sequence(first_task, first_task + n_tasks - 1))
            )
        )
        return tuple(
            df.drop("piece").repartitionById(sum(task_counts), TASK_COLUMN)
            for df in (keyed_df, versions_df)
        )

    def with_part(self, df: DataFrame) -> DataFrame:
        """Add the ``part`` column (the pmid range index) to rows partitioned by ``deal_with_versions``."""
        return df.withColumn("part", self._ranges()[0])

    def write_index(self, name: str, column: str) -> None:
        """Write a copy of a table sorted by ``column``, unless that index exists. Requires a complete snapshot."""
        if not (log := self._log(f"{name}_by_{column}")).latest():
            df = self.read(name)
            attempt = generate_unique_name()
            n_parts = len(self.finished()["versions"].bounds or []) + 1
            path = f"{self.folder}/{name}_by_{column}/{attempt}"
            part_expr = _hash_partition_id(column, n_parts)
            row_counts = dict(df.groupBy(part_expr).count().collect())
            piece_counts = [
                1 + row_counts.get(n, 0) // PIECE_ROWS for n in range(n_parts)
            ]
            write_for_lookups(
                _rebalance_by_part(df, part_expr, piece_counts), path, column
            )
            log.append({"attempt": attempt, "parts": n_parts})

    def size(self, name: str) -> int:
        """Return the data size in bytes of a table in a complete snapshot, scanning it only if no size was recorded."""
        if (recorded_size := self._table(name).size) is not None:
            return recorded_size
        df = self.read(name)
        return df.agg(_sum_row_bytes(df.columns)).first()[0]

    def versions(self) -> DataFrame:
        """Read the versions table, which a build needs before the other tables exist."""
        return self._open(
            "versions", self._table("versions", needs=["versions"]).path
        ).drop("part")

    def read(self, name: str) -> DataFrame:
        """Read a table from a complete snapshot."""
        return self._open(name, self._table(name).path).drop("part")

    def access_path(self, name: str, column: str) -> AccessPath:
        """Return the best access path for ``column``: pmid ranges, a secondary index, or else a single partition."""
        table = self._table(name)
        bounds = self._table("versions").bounds
        if column == "pmid" and bounds is not None:
            return AccessPath(self._open(name, table.path), _pmid_range_index(bounds))
        if index_entry := self._log(f"{name}_by_{column}").latest():
            path = f"{self.folder}/{name}_by_{column}/{index_entry['attempt']}"
            return AccessPath(
                self._open(name, path), _hash_partition_id(column, index_entry["parts"])
            )
        return super().access_path(name, column)

    def _ranges(self) -> tuple[Column, int, int]:
        """Return the pmid range index expression, the number of ranges, and the number of pieces per range."""
        versions_table = self._table("versions", needs=["versions"])
        bounds = versions_table.bounds or []
        n_parts = len(bounds) + 1
        return (
            _pmid_range_index(bounds),
            n_parts,
            1 + versions_table.n_pmids // (n_parts * PIECE_PMIDS),
        )

    def _log(self, name: str) -> CommitLog:
        return CommitLog(self.spark, f"{self.folder}/{name}")

    def _table(
        self, name: str, needs: Iterable[str] = tuple(STORED_SCHEMAS)
    ) -> CommittedTable:
        committed_tables = self.finished()
        if missing := [table for table in needs if table not in committed_tables]:
            raise IncompleteSnapshotError(f"{self.folder} lacks {', '.join(missing)}")
        return committed_tables[name]

    def _open(self, name: str, path: str) -> DataFrame:
        return self.spark.read.schema(f"{STORED_SCHEMAS[name]}, part int").parquet(path)
