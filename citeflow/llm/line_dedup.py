"""Remove lines shared by many documents, in a corpus that supports incremental inserts and deletes.

A table holds the exact number of documents that reference each line, and sharded cuckoo filters (``cuckoo``) hold the
*common* lines. A line is inserted into its filter when its count reaches the threshold, and deleted when the count
drops below it. The filters reject nearly all other lines, and the table eliminates false positives, so results are
exact. Texts are never modified in place, so a line reappears as soon as enough of its documents are deleted.

A line's *key* is the line with ASCII whitespace trimmed and A-Z lowercased. It is represented by the first 128 bits
of its SHA-256 digest: one half selects the shard and the other is the hash for the filter.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable, Sequence
from hashlib import sha256

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_except,
    array_join,
    array_size,
    coalesce,
    col,
    collect_set,
    count_if,
    explode,
    isnull,
    lit,
    pmod,
    posexplode,
    sequence,
    size,
    split,
    struct,
    transform,
    when,
    xxhash64,
)
from pyspark.sql.streaming import DataStreamWriter

from citeflow.llm.arrays import binary_data
from citeflow.llm.cuckoo import CuckooFilter, FilterFullError
from citeflow.llm.frames import (
    Store,
    stored,
    text_key,
    with_isolated_columns,
    with_computed_columns,
    workspace,
)
from citeflow.operators.pruning import pushdown_filter
from citeflow.operators.skew import skew_join
from citeflow.session import full_parallelism, create_local_df, union_all
from citeflow.storage.commits import CommitLog, ConcurrentWriteError
from citeflow.storage.files import generate_unique_name

_KEY_BYTES = 16

# Each change appends signed deltas to ``members`` and ``references``, and writes a full snapshot of ``filters``.
_SCHEMAS = {
    "members": "doc_id bigint, keys array<binary>, copies bigint",
    "references": "key binary, n_docs bigint",
    "filters": "shard int, filter binary",
}


def _hash_lines(
    docs: DataFrame, min_chars: int, collector: Callable[[Iterable], list] = list
) -> DataFrame:
    """Replace ``text`` with its line ``keys``, collected by ``collector``. Keys shorter than ``min_chars`` are null."""

    def hash_line(line: bytes) -> bytes | None:
        key = line.strip().lower()
        is_short = (
            len(key) < 4 * min_chars and len(key.decode(errors="replace")) < min_chars
        )
        return None if is_short else sha256(key).digest()[:_KEY_BYTES]

    def compute_keys(texts: pa.Array) -> Sequence:
        lines_per_doc = (
            (text or b"").split(b"\n")
            for text in texts.cast(pa.large_binary()).to_pylist()
        )
        return [[collector(map(hash_line, lines)) for lines in lines_per_doc]]

    return with_computed_columns(docs, compute_keys, "keys array<binary>").drop("text")


def _distinct_keys(keys: Iterable[bytes | None]) -> list[bytes]:
    return sorted(set(keys) - {None})


def _key_hashes(table: pa.Table) -> np.ndarray:
    return binary_data(table["key"].combine_chunks())[0].view("<u8")[1::2]


def _probe(_shard: tuple, keys: pa.Table, filters: pa.Table) -> pa.Table:
    """Return the keys that may be in the shard's filter, or no keys if the shard has no filter."""
    if not len(keys) or not len(filters):
        return keys.select(["key"])[:0]
    return keys.select(["key"]).filter(
        CuckooFilter(filters["filter"][0].as_py()).contains(_key_hashes(keys))
    )


def _update_filter(shard: tuple, transitions: pa.Table, filters: pa.Table) -> pa.Table:
    """Return the shard's filter after inserting or deleting keys that crossed the threshold, or null on overflow."""
    is_insert = transitions["is_common"].to_numpy()
    hashes = _key_hashes(transitions)
    if not len(filters):
        return pa.table(
            {
                "shard": shard,
                "filter": [CuckooFilter.holding(hashes[is_insert]).to_bytes()],
            }
        )
    cuckoo_filter = CuckooFilter(filters["filter"][0].as_py())
    try:
        cuckoo_filter.delete(hashes[~is_insert])
        cuckoo_filter.insert(hashes[is_insert])
    except FilterFullError:
        return pa.table({"shard": shard, "filter": pa.nulls(1, pa.binary())})
    return pa.table({"shard": shard, "filter": [cuckoo_filter.to_bytes()]})


class LineIndex:
    """An index of a corpus's lines, stored as Parquet tables under a folder and updated by writing deltas.

    Each change is committed atomically by one log entry, so an interrupted write leaves the index unchanged. Only one
    writer at a time is supported. Tables are never removed, so any earlier ``version`` can be compared or restored.
    """

    def __init__(self, spark: SparkSession, folder: str):
        self.spark = spark
        self.folder = folder
        self._log = CommitLog(spark, folder)
        if not (entries := self._log.entries()):
            raise FileNotFoundError(f"no line index at {folder}")
        self.min_docs, self.min_chars, self.n_shards = (
            entries[0][name] for name in ("docs", "chars", "shards")
        )

    @classmethod
    def create(
        cls,
        spark: SparkSession,
        folder: str,
        min_docs: int = 10,
        min_chars: int = 1,
        n_shards: int | None = None,
    ) -> LineIndex:
        """Create an empty index.

        A key is common if it has at least ``min_chars`` code points and occurs in at least ``min_docs`` documents.
        Each task holds one shard's filter and the batch's distinct keys for that shard in memory. ``n_shards``
        defaults to the number of shuffle partitions.
        """
        if min_docs < 1:
            raise ValueError(
                f"a common line must be in at least one document: {min_docs}"
            )
        log = CommitLog(spark, folder)
        if log.latest():
            raise FileExistsError(f"{folder} already holds an index")
        log.append(
            {
                "docs": min_docs,
                "chars": min_chars,
                "shards": n_shards or full_parallelism(spark),
            }
        )
        return cls(spark, folder)

    def insert(self, docs: DataFrame) -> None:
        """Upsert documents by ``doc_id``. Inserting the same batch again is idempotent.

        Within a batch, every row counts as a document, even if its id is duplicated. Null is treated as a regular id.
        """
        texts = docs.select(col("doc_id").cast("bigint"), "text")
        members = _hash_lines(texts, self.min_chars, _distinct_keys)
        self._change(docs, members.withColumn("copies", lit(1).cast("bigint")))

    def delete(self, ids: DataFrame) -> None:
        """Delete documents by ``doc_id``. Their texts are not required, and unknown ids are ignored."""
        self._change(ids, self._read("members", []))

    def update(self, events: DataFrame) -> None:
        """Apply a changelog of (doc_id, text, is_deleted, sequence) in one commit. Replaying it changes no counts.

        For each id, including null, only the event with the highest ``sequence`` applies; a null sequence sorts lowest.
        Ties go to a deletion, then to the text whose keys sort last. A null ``is_deleted`` is false, a null text is
        empty, other columns are ignored, and an empty changelog leaves the counts unchanged. Before the shuffle, texts
        are reduced to their keys and events are pre-aggregated to one per id per task.
        """
        is_deleted = coalesce("is_deleted", lit(False)).alias("is_deleted")
        texts = events.select(
            col("doc_id").cast("bigint"), "sequence", is_deleted, "text"
        )
        events_by_id = _hash_lines(texts, self.min_chars, _distinct_keys).groupBy(
            "doc_id"
        )
        with workspace(self.spark, "line-events") as store:
            latest = store(
                events_by_id.agg(
                    F.max(struct("sequence", "is_deleted", "keys")).alias("event")
                )
            )
            self._change(
                latest,
                latest.filter("NOT event.is_deleted").selectExpr(
                    "doc_id", "event.keys", "1L AS copies"
                ),
            )

    def following(self, events: DataFrame) -> DataStreamWriter:
        """Return an unstarted stream writer that applies each micro-batch of events with ``update``.

        A later batch overrides an earlier one regardless of ``sequence``. The checkpoint is stored in the index
        folder, and a batch replayed after a restart is not counted twice.
        """
        writer = events.writeStream.option(
            "checkpointLocation", f"{self.folder}/_progress"
        )
        return writer.foreachBatch(lambda batch, _batch_id: self.update(batch))

    def version(self) -> int:
        """Return the current version: 0 when new, incremented by each insert, delete, update, restore and compact."""
        return len(self._log.entries()) - 1

    def restore(self, version: int) -> None:
        """Roll back to an earlier version, with no texts or Spark job. This adds a new version, so it can be undone."""
        self._log.append({"changes": self._changes(version)})

    def compact(self) -> None:
        """Merge all changes into one so that later reads skip retracted rows, and resize the filters."""
        changes = self._changes()
        change_id = generate_unique_name()
        members = (
            self._read("members", changes)
            .groupBy("doc_id", "keys")
            .agg(F.sum("copies").alias("copies"))
        )
        stored(
            members.filter("copies > 0").sortWithinPartitions("doc_id"),
            f"{self.folder}/{change_id}/members",
        )
        counts = stored(self._totals(changes), f"{self.folder}/{change_id}/references")
        stored(self._new_filters(counts), f"{self.folder}/{change_id}/filters")
        self._commit(changes, {"changes": [change_id]})

    def reference_counts(self) -> DataFrame:
        """Return (key, n_docs) for every line that occurs in at least one document."""
        return self._totals(self._changes())

    def stale_documents(self, since: int) -> DataFrame:
        """Return (doc_id, n_lost, n_regained) for current documents whose cleaned text differs from version ``since``.

        ``n_lost`` counts a document's distinct keys that have become common, and ``n_regained`` those that no longer
        are. To keep a cleaned copy of the corpus up to date, only these and newly inserted documents need reprocessing.
        Rows sharing an id, including null, count as one document. The result is empty if no line crossed the threshold.
        """
        current = self._changes()
        previous = self._changes(since)
        with workspace(self.spark, "stale-lines") as store:
            changed_keys = store(
                self._read("references", sorted(set(current) ^ set(previous)))
                .select("key")
                .distinct()
            )
            counts = union_all(
                self._counts_of(changed_keys, changes).withColumn("turn", lit(sign))
                for changes, sign in ((current, 1), (previous, -1))
            )
            transitions = (
                counts.filter(col("n_docs") >= self.min_docs)
                .groupBy("key")
                .agg(F.sum("turn").alias("turn"))
            )
            lines = self._read("members", current).select(
                "doc_id", "copies", explode("keys").alias("key")
            )
            affected_lines = skew_join(
                lines, store(transitions.filter("turn != 0")), "key"
            ).groupBy("doc_id", "key", "turn")
            lines_by_doc = (
                affected_lines.agg(F.sum("copies").alias("copies"))
                .filter("copies > 0")
                .groupBy("doc_id")
            )
            is_lost = col("turn") > 0
            return stored(
                lines_by_doc.agg(
                    count_if(is_lost).alias("n_lost"),
                    count_if(~is_lost).alias("n_regained"),
                )
            )

    def remove_common_lines(self, docs: DataFrame) -> DataFrame:
        """Add ``n_lines``, ``n_dropped`` and ``kept_text``, the text with all currently common lines removed.

        The documents need not be in the index. Lines are split on line feeds only, and a null or empty text is one
        empty line. Texts are never truncated, duplicate rows get the same result, and empty input gives empty output.
        """
        changes = self._changes()
        with workspace(self.spark, "lines") as store:
            keys = store(_hash_lines(docs.select(text_key(), "text"), self.min_chars))
            lines = keys.select(
                "text_key", posexplode("keys").alias("place", "key")
            ).dropna()
            filters = self._read("filters", changes[-1:])
            candidates = store(
                self._meet(
                    lines.select("key").distinct(), filters, _probe, "key binary"
                )
            )
            common_keys = store(
                self._counts_of(candidates, changes)
                .filter(col("n_docs") >= self.min_docs)
                .select("key")
            )
            drop_positions = (
                skew_join(lines, common_keys, "key", "left_semi")
                .groupBy("text_key")
                .agg(collect_set("place"))
            )
            drop_positions = stored(drop_positions.toDF("text_key", "dropped"))

        def drop_lines(columns: list[Column]) -> DataFrame:
            texts = docs.select(
                *columns, text_key(), coalesce("text", lit("")).alias("whole")
            )
            keep_positions = array_except(
                sequence(lit(0), size("lines") - 1), "dropped"
            )
            cleaned_text = array_join(
                transform(keep_positions, lambda pos: col("lines")[pos]), "\n"
            )
            output_columns = {
                "n_lines": size("lines").cast("bigint"),
                "n_dropped": coalesce(array_size("dropped"), lit(0)).cast("bigint"),
                "kept_text": when(isnull("dropped"), col("whole")).otherwise(
                    cleaned_text
                ),
            }
            # Wrap the split in a generator so that it is evaluated once per text, not once per selected line.
            split_lines = explode(array(split("whole", "\n")))
            return (
                skew_join(texts, drop_positions, "text_key", "left")
                .withColumn("lines", split_lines)
                .withColumns(output_columns)
            )

        return with_isolated_columns(
            docs, ["n_lines", "n_dropped", "kept_text"], drop_lines
        )

    def _changes(self, version: int | None = None) -> list[str]:
        """List the change folders of a version (default: latest). A log entry appends one or replaces the list."""
        entries, changes = self._log.entries()[1:], []
        if version is not None and not 0 <= version <= len(entries):
            raise ValueError(
                f"{self.folder} has versions 0 to {len(entries)}, not {version}"
            )
        for entry in entries[:version]:
            changes = (
                entry["changes"] if "changes" in entry else [*changes, entry["change"]]
            )
        return changes

    def _commit(self, expected_changes: list[str], entry: dict) -> None:
        if self._changes() != expected_changes:
            raise ConcurrentWriteError(f"{self.folder} has meanwhile been changed")
        self._log.append(entry)

    def _read(self, table: str, changes: list[str]) -> DataFrame:
        if not changes:
            return create_local_df(self.spark, [], _SCHEMAS[table])
        return self.spark.read.schema(_SCHEMAS[table]).parquet(
            *(f"{self.folder}/{change_id}/{table}" for change_id in changes)
        )

    def _shard(self) -> Column:
        return pmod(
            xxhash64(col("key").substr(1, _KEY_BYTES // 2)), lit(self.n_shards)
        ).cast("int")

    def _meet(
        self,
        keys: DataFrame,
        filters: DataFrame,
        func: Callable[..., pa.Table],
        schema: str,
    ) -> DataFrame:
        """Cogroup keys with their shard's filter and apply ``func``. The keys are distinct, so there is no skew."""
        cogrouped = (
            keys.withColumn("shard", self._shard())
            .groupBy("shard")
            .cogroup(filters.groupBy("shard"))
        )
        return cogrouped.applyInArrow(
            lambda shard, left, right: func(shard, left, right), schema
        )

    def _totals(self, changes: list[str]) -> DataFrame:
        return (
            self._read("references", changes)
            .groupBy("key")
            .agg(F.sum("n_docs").alias("n_docs"))
            .filter("n_docs > 0")
        )

    def _new_filters(self, counts: DataFrame) -> DataFrame:
        common_keys = counts.select(
            "key", (col("n_docs") >= self.min_docs).alias("is_common")
        ).filter("is_common")
        return self._meet(
            common_keys, self._read("filters", []), _update_filter, _SCHEMAS["filters"]
        )

    def _counts_of(self, keys: DataFrame, changes: list[str]) -> DataFrame:
        """Return reference counts for the materialized ``keys``. For a small key set, only matches are shuffled."""
        matches = self._read("references", changes).join(keys, "key", "left_semi")
        return matches.groupBy("key").agg(F.sum("n_docs").alias("n_docs"))

    def _members_of(self, ids: DataFrame, changes: list[str]) -> DataFrame:
        """Return member rows for the materialized ``ids``. Predicate pushdown skips row groups with no match."""
        candidates = self._read("members", changes).filter(
            pushdown_filter(ids, "doc_id") | isnull("doc_id")
        )
        return candidates.join(
            ids.toDF("wanted"), col("doc_id").eqNullSafe(col("wanted")), "left_semi"
        )

    def _change(self, ids: DataFrame, new_members: DataFrame) -> None:
        """Retract the members matching ``ids``, add ``new_members``, and update the reference counts and filters."""
        changes = self._changes()
        change_id = generate_unique_name()
        with workspace(self.spark, "line-change") as store:
            members = self._read("members", changes)
            if changes:
                existing = self._members_of(
                    store(ids.select(col("doc_id").cast("bigint")).distinct()), changes
                )
                members = (
                    existing.groupBy("doc_id", "keys")
                    .agg((-F.sum("copies")).alias("copies"))
                    .filter("copies != 0")
                )
            members = stored(
                members.union(new_members), f"{self.folder}/{change_id}/members"
            )
            deltas = (
                members.select(explode("keys").alias("key"), "copies")
                .groupBy("key")
                .agg(F.sum("copies"))
            )
            references = stored(
                deltas.toDF("key", "n_docs").filter("n_docs != 0"),
                f"{self.folder}/{change_id}/references",
            )

            previous_counts = self._counts_of(references, changes).withColumnRenamed(
                "n_docs", "before"
            )
            is_common = col("before") + col("n_docs") >= self.min_docs
            transitions = (
                references.join(previous_counts, "key", "left")
                .fillna({"before": 0})
                .filter(is_common != (col("before") >= self.min_docs))
                .select("key", is_common.alias("is_common"))
            )
            stored(
                self._filters_after(transitions, [*changes, change_id], store),
                f"{self.folder}/{change_id}/filters",
            )
        self._commit(changes, {"change": change_id})

    def _filters_after(
        self, transitions: DataFrame, changes: list[str], store: Store
    ) -> DataFrame:
        """Apply the latest change's threshold crossings to the filters. Rebuild any that overflow from exact counts."""
        previous_filters = self._read("filters", changes[-2:-1])
        schema = _SCHEMAS["filters"]
        filters = store(
            self._meet(transitions, previous_filters, _update_filter, schema)
        )
        if not (
            full_shards := [
                row.shard for row in filters.filter(isnull("filter")).collect()
            ]
        ):
            return filters
        return filters.dropna().union(
            self._new_filters(
                self._totals(changes).filter(self._shard().isin(full_shards))
            )
        )
