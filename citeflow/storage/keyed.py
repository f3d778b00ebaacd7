"""Parquet tables with upserts by pmid, whose cost scales with the size of the change rather than the table."""

from __future__ import annotations

from collections.abc import Callable, Iterable, Mapping

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql.functions import col, count, lit, max_by, struct
from pyspark.sql.types import StructType

from citeflow.session import run_concurrently, create_local_df, union_all
from citeflow.storage.commits import CommitLog, ConcurrentWriteError
from citeflow.storage.files import FileSystem, generate_unique_name
from citeflow.storage.scratch import materialize
from citeflow.storage.snapshots import write_for_lookups

# Derives the rows of the dependent tables from the lead table rows written by an upsert.
DependentTablesFn = Callable[[DataFrame], Mapping[str, DataFrame]]


class KeyedTables:
    """Merge-on-read tables that are committed together. The first, the *lead* table, has one row per pmid.

    Each upsert is written as a new layer, which supersedes older rows in all tables for the pmids in its lead table.
    Once there are more than ``max_layers`` layers, the small ones are compacted into one. A *summary* table is not
    keyed by pmid; each upsert replaces it entirely.
    """

    def __init__(
        self,
        spark: SparkSession,
        folder: str,
        schemas: Mapping[str, str],
        summaries: tuple[str, ...] = (),
        max_layers: int = 8,
    ):
        self.spark = spark
        self.folder = folder
        self._schemas = schemas
        self._lead = next(iter(schemas))
        self._summaries = summaries
        self._max_layers = max_layers
        self._log = CommitLog(spark, folder)

    def layers(self) -> dict[str, int]:
        """Return the committed layers, oldest first, mapped to their pmid counts."""
        return (self._log.latest() or {}).get("layers", {})

    def reader(self, layers: Iterable[str] | None = None) -> Callable[[str], DataFrame]:
        """Return a function that reads tables by name from a fixed snapshot of the given (or current) layers."""
        layers = list(self.layers() if layers is None else layers)
        return lambda table: self._read(table, layers)

    def read(self, table: str) -> DataFrame:
        """Read the current snapshot of a table. It is empty until the first upsert."""
        return self.reader()(table)

    def with_stored(self, changes_df: DataFrame) -> DataFrame:
        """Add a ``stored`` struct column with each pmid's current lead row, or null. Input pmids must be unique.

        The changes are materialized first so that Spark knows their size, and each layer is then filtered to their
        pmids during the scan. No other stored rows are shuffled.
        """
        layer_dfs = [self._open(self._lead, layer) for layer in self.layers()]
        if not layer_dfs:
            return changes_df.withColumn(
                "stored", lit(None).cast(StructType.fromDDL(self._schemas[self._lead]))
            )
        changes_df = materialize(changes_df)
        matched_df = union_all(
            df.join(changes_df, "pmid", "left_semi").select(
                "pmid", struct("*").alias("stored"), lit(i).alias("n")
            )
            for i, df in enumerate(layer_dfs)
        )
        latest_df = (
            matched_df.groupBy("pmid").agg(max_by("stored", "n").alias("stored"))
            if layer_dfs[1:]
            else matched_df.drop("n")
        )
        return changes_df.join(latest_df, "pmid", "left")

    def notes(self) -> list[dict]:
        """Return the notes attached to all commits, oldest first."""
        return [entry["note"] for entry in self._log.entries() if entry.get("note")]

    def upsert(
        self,
        lead_df: DataFrame,
        build_dependents: DependentTablesFn = lambda _lead_df: {},
        note: dict | None = None,
    ) -> DataFrame:
        """Atomically replace the rows of all tables for the pmids in ``lead_df``, and return the stored lead rows.

        A ``note``, such as a job's progress, is saved in the same commit and forces a commit even if there are no rows.
        """
        base_layers = self.layers()
        new_layer = generate_unique_name()
        observation = Observation()
        self._write(
            new_layer,
            {self._lead: lead_df.observe(observation, count("*").alias("pmids"))},
        )
        stored_df = self._open(self._lead, new_layer)
        updated_layers = base_layers
        if pmid_count := observation.get["pmids"]:
            self._write(new_layer, build_dependents(stored_df))
            updated_layers = self._fold({**base_layers, new_layer: pmid_count})
        if pmid_count or note:
            if self.layers() != base_layers:
                raise ConcurrentWriteError(f"{self.folder} has meanwhile been changed")
            self._log.append({"layers": updated_layers, "note": note})
        return stored_df

    def unused_folders(self) -> list[str]:
        """List layer directories that were replaced by compaction or never committed, including in-progress writes."""
        return FileSystem(self.spark).other_folders(self.folder, self.layers())

    def _open(self, table: str, layer: str) -> DataFrame:
        return self.spark.read.schema(self._schemas[table]).parquet(
            f"{self.folder}/{layer}/{table}"
        )

    def _write(self, layer: str, tables: Mapping[str, DataFrame]) -> None:
        run_concurrently(
            self.spark,
            lambda name: write_for_lookups(
                tables[name], f"{self.folder}/{layer}/{name}"
            ),
            tables,
        )

    def _read(self, table: str, layers: list[str]) -> DataFrame:
        if not layers:
            return create_local_df(self.spark, [], self._schemas[table])
        if len(layers) == 1 or table in self._summaries:
            return self._open(table, layers[-1])
        indexed_layers = list(enumerate(layers))
        older_df = union_all(
            self._open(table, layer).withColumn("layer", lit(i))
            for i, layer in indexed_layers[:-1]
        )
        replaced_keys_df = union_all(
            self._open(self._lead, layer).select(
                col("pmid").alias("replaced"), lit(i).alias("replaced_in")
            )
            for i, layer in indexed_layers[1:]
        )
        is_superseded = (col("pmid") == col("replaced")) & (
            col("layer") < col("replaced_in")
        )
        return (
            older_df.join(replaced_keys_df, is_superseded, "left_anti")
            .drop("layer")
            .union(self._open(table, layers[-1]))
        )

    def _fold(self, layers: dict[str, int]) -> dict[str, int]:
        """Compact the newest layers into one, skipping older layers that are larger than all later ones combined."""
        if len(layers) <= self._max_layers:
            return layers
        names, sizes = list(layers), list(layers.values())
        start = next(
            (i for i in range(len(names) - 2) if sizes[i] <= sum(sizes[i + 1 :])),
            len(names) - 2,
        )
        compacted_layer = generate_unique_name()
        self._write(
            compacted_layer,
            {table: self._read(table, names[start:]) for table in self._schemas},
        )
        return {
            **{name: layers[name] for name in names[:start]},
            compacted_layer: self._open(self._lead, compacted_layer).count(),
        }
