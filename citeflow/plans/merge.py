"""Update a snapshot incrementally by merging changes into it instead of rebuilding it."""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import coalesce, col, count, isnull, lit, when

from citeflow.operators.corpus import Corpus
from citeflow.operators.skew import skew_join
from citeflow.operators.snapshot import snapshot_table
from citeflow.operators.versions import (
    get_latest_versions,
    filter_sections,
    get_current_versions,
)
from citeflow.schemas import (
    SNAPSHOT_SCHEMAS,
    VERSIONS_SCHEMA,
    StagedReader,
    staged_schema,
)
from citeflow.session import create_local_df, union_all
from citeflow.sources.deletions import read_deleted_pmids
from citeflow.storage.keyed import KeyedTables
from citeflow.storage.scratch import materialize
from citeflow.storage.snapshots import ReadableSnapshot
from citeflow.storage.staging import get_distinct_sections

# Sentinel section for a pmid with no version, or only rolled-back ones. Unlike a tombstone, any record supersedes it.
_NO_VERSION = -(1 << 31)


def filter_live_versions(versions: DataFrame) -> DataFrame:
    """Filter a merged version list to exclude deleted pmids and those left without a version by a rollback."""
    return versions.filter(col("section_no") != _NO_VERSION)


class MergedSnapshot(KeyedTables):
    """The five snapshot tables and their version list, which keeps a tombstone (null section) for each deleted pmid.

    A higher section supersedes a lower one, and a deletion supersedes both. Merges are therefore idempotent and
    order-independent, and the tables always match a full rebuild. With the size check enabled, readers may still
    need older layers, so use ``MergedDeployment`` to find unused folders.
    """

    def __init__(self, spark: SparkSession, folder: str):
        super().__init__(
            spark, folder, {"versions": VERSIONS_SCHEMA, **SNAPSHOT_SCHEMAS}
        )

    def merge(
        self, staged: StagedReader | None = None, deleted: DataFrame | None = None
    ) -> None:
        """Merge staged sections, deleted pmids or both. The version list is the only stored table that is read."""
        staged = staged or (
            lambda table: create_local_df(self.spark, [], staged_schema(table))
        )
        incoming = get_current_versions(staged("ids"), deleted)
        if deleted is not None:
            incoming = union_all([incoming, deleted.select("pmid").distinct()])
        stored_section = col("stored.section_no")
        supersedes_stored = coalesce(
            col("section_no") > stored_section, stored_section.isNotNull()
        )
        upserts = self.with_stored(incoming).filter(
            col("stored").isNull() | supersedes_stored
        )
        if rolled_back := self.rolled_back():
            rolled_back -= set(
                get_distinct_sections(
                    staged("ids").filter(col("section_no").isin(rolled_back))
                )
            )
        self._switch_to(upserts.select(incoming.columns), staged, rolled_back)

    def roll_back(self, staged: StagedReader, *sections: int) -> DataFrame:
        """Roll back bad sections and return (pmid, action) for the citations that were restored or removed.

        A citation whose current version is in one of them reverts to its previous version in the staged history, or
        is removed if it has none. Other citations are unaffected, and the operation is idempotent. The sections are
        recorded in the same commit, and no citation reverts to one of them until it has been merged again.
        """
        rolled_back = self.rolled_back() | set(sections)
        is_bad = col("section_no").isin(rolled_back)
        affected = materialize(
            self.versions()
            .filter(is_bad)
            .select("pmid", col("section_no").alias("bad"))
        )
        earlier = skew_join(staged("ids").filter(~is_bad), affected, "pmid").filter(
            col("section_no") < col("bad")
        )
        versions = affected.drop("bad").join(
            get_latest_versions(earlier), "pmid", "left"
        )
        written = self._switch_to(
            versions.fillna({"section_no": _NO_VERSION}), staged, rolled_back
        )
        action = when(col("section_no") == _NO_VERSION, "removed").otherwise("restored")
        return written.select("pmid", action.alias("action"))

    def replace_deletions(self, staged: StagedReader, deleted: DataFrame) -> DataFrame:
        """Make ``deleted`` the whole deletion list. Gives (pmid, action) for the pmids that were restored or removed.

        Only the pmids on which the two lists differ are written, so a repeat changes nothing. One that has left the
        list returns in its highest section of the ``staged`` history that is not rolled back; if it has none there,
        it is merely free to come later.
        """
        staged = self.without_rolled_back(staged)
        combined = union_all(
            [self.deleted(), deleted.select("pmid", lit(True).alias("is_new")).dropna()]
        )
        counts = combined.groupBy("pmid").agg(
            count("is_new").alias("n_new"), count("*").alias("n_both")
        )
        changed = materialize(counts.filter(col("n_new").isin(0, col("n_both"))))
        to_delete, to_restore = (
            changed.filter(condition).select("pmid")
            for condition in ("n_new > 0", "n_new = 0")
        )
        restored = to_restore.join(
            get_latest_versions(
                skew_join(staged("ids"), to_restore, "pmid", "left_semi")
            ),
            "pmid",
            "left",
        )
        versions = union_all([restored.fillna({"section_no": _NO_VERSION}), to_delete])
        written = self._switch_to(versions, staged, self.rolled_back())
        return written.select(
            "pmid",
            when(isnull("section_no"), "removed").otherwise("restored").alias("action"),
        )

    def catch_up(self, staged: StagedReader, deleted: DataFrame) -> DataFrame:
        """Follow the whole staged history and the whole deletion list. Gives what ``replace_deletions`` gives.

        Sections that were rolled back stay out. Deletions are committed first, so a stop in between exposes no
        citation that is on the list.
        """
        changes = self.replace_deletions(staged, deleted)
        self.merge(self.without_rolled_back(staged))
        return changes

    def rolled_back(self) -> set[int]:
        """Return the sections that have been rolled back and not merged again since."""
        return next(
            (set(note["rolled_back"]) for note in reversed(self.notes())), set()
        )

    def without_rolled_back(self, staged: StagedReader) -> StagedReader:
        """Filter rolled-back sections out of a staged history."""
        rolled_back = self.rolled_back()
        return (
            filter_sections(staged, ~col("section_no").isin(rolled_back))
            if rolled_back
            else staged
        )

    def deleted(self) -> DataFrame:
        """The stored deletion list."""
        return self.read("versions").filter(isnull("section_no")).select("pmid")

    def versions(self) -> DataFrame:
        """Return the version list of the citations currently in the tables."""
        return filter_live_versions(self.read("versions"))

    def _switch_to(
        self, versions: DataFrame, staged: StagedReader, rolled_back: set[int]
    ) -> DataFrame:
        def build_tables(stored_versions: DataFrame) -> dict[str, DataFrame]:
            return {
                name: snapshot_table(Corpus(staged, stored_versions), name)
                for name in SNAPSHOT_SCHEMAS
            }

        commit_metadata = (
            {"rolled_back": sorted(rolled_back)}
            if rolled_back != self.rolled_back()
            else None
        )
        return self.upsert(versions, build_tables, commit_metadata)


class PinnedSnapshot(ReadableSnapshot):
    """A view of a merged snapshot, pinned to its current or the given ``layers`` and isolated from later merges."""

    def __init__(self, merged: MergedSnapshot, layers: Iterable[str] | None = None):
        self._read = merged.reader(layers)

    def read(self, name: str) -> DataFrame:
        return self._read(name)


def replace_deletion_list(
    snapshot: MergedSnapshot, staged: StagedReader, deletions_path: str
) -> DataFrame:
    """Run ``replace_deletions`` from a file. A missing file is an error, and an empty one restores every citation."""
    return snapshot.replace_deletions(
        staged, read_deleted_pmids(snapshot.spark, deletions_path)
    )
