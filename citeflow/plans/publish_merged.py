"""The size check for merged snapshots: merges always proceed, but readers only see states that pass the check.

Publishing copies no data. Merged layers are immutable, so a log entry only lists the layers that were checked.
The size is computed incrementally, as the deployed size minus the replaced rows plus their replacements. The results
match those of a full rebuild and publish at the same points in time.
"""

from __future__ import annotations

import logging
from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr, isnull, when

from citeflow.operators.pruning import pushdown_filter
from citeflow.operators.skew import skew_join
from citeflow.operators.snapshot import row_bytes
from citeflow.plans.merge import MergedSnapshot, PinnedSnapshot, filter_live_versions
from citeflow.plans.publish import PublishResult, check_size_ratio
from citeflow.schemas import SNAPSHOT_SCHEMAS
from citeflow.session import union_all
from citeflow.storage.commits import CommitLog
from citeflow.storage.files import FileSystem, generate_unique_name

log = logging.getLogger(__name__)


def _row_sizes(read_table: Callable[[str], DataFrame], prefix: str) -> DataFrame:
    """Project each pmid's section and the size in bytes of each of its rows, for one side of a comparison."""
    tables = map(read_table, SNAPSHOT_SCHEMAS)
    sizes = union_all(
        rows.select("pmid", row_bytes(rows.columns).alias(f"{prefix}_bytes"))
        for rows in tables
    )
    sections = filter_live_versions(read_table("versions")).select(
        "pmid", col("section_no").alias(f"{prefix}_section")
    )
    return union_all([sections, sizes])


class MergedDeployment:
    """A log of publish results in a merged snapshot's folder. The first ``accept`` enables the size check.

    Only the merge job should publish, as a folder supports one writer at a time.
    """

    def __init__(self, merged: MergedSnapshot):
        self.merged = merged
        self._log = CommitLog(merged.spark, f"{merged.folder}/_published")

    def verdicts(self) -> list[PublishResult]:
        """Return all publish results, oldest first."""
        return [PublishResult(**entry["verdict"]) for entry in self._log.entries()]

    def deployed(self) -> PinnedSnapshot:
        """Return the last published state, or the latest merged state if the size check is disabled."""
        if published := self._published():
            return PinnedSnapshot(self.merged, published[-1]["layers"])
        if not self.merged.layers():
            raise FileNotFoundError(
                f"nothing has been merged into {self.merged.folder}"
            )
        return PinnedSnapshot(self.merged)

    def publish(self) -> PublishResult | None:
        """Publish the latest state if its size is within 10% of the deployed one. Return None if the check is disabled.

        Each state is measured and logged once, so a repeated call reads no tables and is a no-op. After a rejection,
        the deployed state remains the baseline; later states pass once the cause has been rolled back or reverted.
        """
        return self._judge(override=False) if self._published() else None

    def accept(self) -> PublishResult:
        """Force-publish the latest state regardless of size, for a first deployment or a legitimate large change."""
        return self._judge(override=True)

    def withheld_changes(self) -> DataFrame:
        """Return (pmid, change, old_section, new_section, size_change) for merged but unpublished changes.

        Citations whose section or size differs are labeled ``added``, ``removed`` or ``revised``, and their
        ``size_change`` sums to the delta used by the size check. The result is empty if the check is disabled.
        """
        layers = list(self.merged.layers())
        published = self._published()
        size_change = expr(
            "coalesce(sum(new_bytes), 0) - coalesce(sum(old_bytes), 0) AS size_change"
        )
        change = (
            when(isnull("old_section"), "added")
            .when(isnull("new_section"), "removed")
            .otherwise("revised")
        )
        return (
            self._both_sides(published[-1]["layers"] if published else layers, layers)
            .groupBy("pmid")
            .agg(
                F.max("old_section").alias("old_section"),
                F.max("new_section").alias("new_section"),
                size_change,
            )
            .filter("old_section IS DISTINCT FROM new_section OR size_change != 0")
            .select(
                "pmid",
                change.alias("change"),
                "old_section",
                "new_section",
                "size_change",
            )
        )

    def unused_folders(self, keep: int = 2) -> list[str]:
        """List the layer folders not referenced by the latest state or the last ``keep`` published states."""
        used = set(self.merged.layers()).union(
            *(entry["layers"] for entry in self._published()[-max(keep, 1) :])
        )
        return FileSystem(self.merged.spark).other_folders(self.merged.folder, used)

    def _published(self) -> list[dict]:
        return [entry for entry in self._log.entries() if entry["verdict"]["published"]]

    def _both_sides(
        self, deployed_layers: list[str], candidate_layers: list[str]
    ) -> DataFrame:
        """Return the old and new ``_row_sizes`` of the pmids written since the last deployment.

        The layers added since then contain all new rows. Their pmids are pushed down into the scans of the old layers.
        """
        read_added = self.merged.reader(
            layer for layer in candidate_layers if layer not in deployed_layers
        )
        new_pmids = read_added("versions").select("pmid")
        old_sizes = _row_sizes(self.merged.reader(deployed_layers), "old")
        if deployed_layers:
            old_sizes = skew_join(
                old_sizes.filter(pushdown_filter(new_pmids, "pmid")),
                new_pmids,
                "pmid",
                "left_semi",
            )
        return union_all([old_sizes, _row_sizes(read_added, "new")])

    def _judge(self, override: bool) -> PublishResult:
        layers = list(self.merged.layers())
        last_entry = self._log.latest()
        published = self._published()
        deployed_bytes = published[-1]["verdict"]["size_bytes"] if published else None
        cached = (
            PublishResult(**last_entry["verdict"])
            if last_entry and last_entry["layers"] == layers
            else None
        )
        if cached:
            name, size = cached.snapshot, cached.size_bytes
        else:
            row_sizes = self._both_sides(
                published[-1]["layers"] if published else [], layers
            )
            old_bytes, new_bytes = row_sizes.agg(
                F.sum("old_bytes"), F.sum("new_bytes")
            ).first()
            name = generate_unique_name()
            size = (deployed_bytes or 0) - (old_bytes or 0) + (new_bytes or 0)
        ratio, passed = check_size_ratio(size, deployed_bytes)
        result = PublishResult(name, size, deployed_bytes, ratio, passed or override)
        if not cached or (result.published and not cached.published):
            self._log.append({"verdict": result._asdict(), "layers": layers})
        log.log(
            logging.INFO if result.published else logging.WARNING,
            "%s: %s",
            self.merged.folder,
            result,
        )
        return result
