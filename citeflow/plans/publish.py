"""Write-audit-publish: readers switch to a new snapshot only if it passes the size check."""

from __future__ import annotations

import logging
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, greatest, lag, lit

from citeflow.functions.identifiers import parse_pmcid
from citeflow.operators.corpus import Corpus
from citeflow.operators.snapshot import VERSIONED_ROWS, published_columns, row_bytes
from citeflow.operators.versions import drop_deleted, first_row_per_version
from citeflow.plans.serving import index_snapshot
from citeflow.plans.snapshot import build_snapshot, snapshot_bytes
from citeflow.schemas import VERSION_KEY, StagedReader
from citeflow.session import create_local_df, union_all
from citeflow.storage.commits import CommitLog
from citeflow.storage.files import FileSystem, generate_unique_name
from citeflow.storage.scratch import materialize
from citeflow.storage.snapshots import Snapshot

log = logging.getLogger(__name__)

# A new snapshot is deployed if the ratio of its size to the deployed size is strictly between these bounds.
MIN_SIZE_RATIO = 0.9
MAX_SIZE_RATIO = 1.1


def check_size_ratio(
    size_bytes: int, deployed_bytes: int | None
) -> tuple[float | None, bool]:
    """Return the size ratio (None if the deployed size is missing or zero) and whether it is within bounds."""
    ratio = size_bytes / deployed_bytes if deployed_bytes else None
    return ratio, ratio is not None and MIN_SIZE_RATIO < ratio < MAX_SIZE_RATIO


class PublishResult(NamedTuple):
    """The outcome of an attempt to publish a candidate snapshot."""

    snapshot: str
    size_bytes: int
    deployed_bytes: int | None
    size_ratio: float | None
    published: bool


class Deployment:
    """A publishing location: immutable snapshots and a log of publish results that points to the deployed one."""

    def __init__(self, spark: SparkSession, folder: str):
        self.spark = spark
        self.folder = folder
        self._log = CommitLog(spark, folder)

    def verdicts(self) -> list[PublishResult]:
        """Return all publish results, oldest first."""
        return [PublishResult(**entry) for entry in self._log.entries()]

    def _last_published(self) -> PublishResult | None:
        return next(
            (result for result in reversed(self.verdicts()) if result.published), None
        )

    def _snapshot(self, name: str) -> Snapshot:
        return Snapshot(self.spark, f"{self.folder}/snapshots/{name}")

    def deployed(self) -> Snapshot:
        """Return the currently deployed snapshot. Later publishes do not affect the returned snapshot."""
        result = self._last_published()
        if result is None:
            raise FileNotFoundError(f"nothing has been published at {self.folder}")
        return self._snapshot(result.snapshot)

    def unused_folders(self, keep: int = 2) -> list[str]:
        """List all snapshot folders except the last ``keep`` published. Includes any candidate still being built."""
        published = [result.snapshot for result in self.verdicts() if result.published]
        return FileSystem(self.spark).other_folders(
            f"{self.folder}/snapshots", published[-max(keep, 1) :]
        )

    def publish(
        self,
        corpus: Corpus,
        first_deployment: bool = False,
        build_indexes: bool = False,
    ) -> PublishResult:
        """Build a candidate, check its size and log the result. The log entry switches all five tables atomically.

        With nothing deployed there is no baseline size, so the candidate is rejected unless ``first_deployment``
        is set. The flag has no effect once a snapshot is deployed. With ``build_indexes``, lookup indexes are built
        for a passing candidate before readers switch to it.
        """
        name = generate_unique_name()
        size = snapshot_bytes(build_snapshot(corpus, self._snapshot(name)))
        if deployed := self._last_published():
            result = PublishResult(
                name,
                size,
                deployed.size_bytes,
                *check_size_ratio(size, deployed.size_bytes),
            )
        else:
            result = PublishResult(name, size, None, None, first_deployment)
        if build_indexes and result.published:
            index_snapshot(self._snapshot(name))
        self._log.append(result._asdict())
        log.log(
            logging.INFO if result.published else logging.WARNING,
            "%s: %s",
            self.folder,
            result,
        )
        return result

    def accept(self, build_indexes: bool = False) -> PublishResult:
        """Force-publish the latest candidate after a rejection, once its size change is confirmed to be legitimate.

        The candidate is not rebuilt, and its size becomes the baseline for later checks. If it no longer exists,
        the deployed snapshot is unchanged.
        """
        if not (results := self.verdicts()):
            raise FileNotFoundError(f"no snapshot has been built at {self.folder}")
        candidate = self._snapshot(results[-1].snapshot)
        result = results[-1]._replace(
            size_bytes=snapshot_bytes(candidate), published=True
        )
        if build_indexes:
            index_snapshot(candidate)
        if not results[-1].published:
            self._log.append(result._asdict())
        return result


def size_deltas_by_section(
    staged: StagedReader, deleted: DataFrame | None
) -> DataFrame:
    """Return each section's snapshot size delta in bytes: the size of its versions minus that of those they replace.

    A cumulative sum then gives the snapshot size after every section from a single pass over the history.
    """
    versions = materialize(
        drop_deleted(
            first_row_per_version(staged("ids"), pmcid=parse_pmcid("pmc")), deleted
        )
    )
    sizes = [versions.select(*VERSION_KEY, lit(0).alias("size"))]
    for name, build_rows in VERSIONED_ROWS.items():
        rows = build_rows(Corpus(staged, versions))
        sizes.append(
            rows.select(
                *VERSION_KEY, row_bytes(published_columns(rows, name)).alias("size")
            )
        )
    previous_size = lag("size", default=0).over(
        Window.partitionBy("pmid").orderBy("section_no")
    )
    return (
        union_all(sizes)
        .groupBy(VERSION_KEY)
        .agg(F.sum("size").alias("size"))
        .withColumn("change", col("size") - previous_size)
        .groupBy("section_no")
        .agg(F.sum("change").alias("change"))
    )


def replay_size_gate(
    staged: StagedReader, deleted: DataFrame | None, first_cutoff: int
) -> DataFrame:
    """Simulate the size check as if a snapshot had been published after every section above ``first_cutoff``.

    Each result depends on the previous ones, so they are computed sequentially on the driver from per-section totals.
    """
    sections = staged("ids").select("section_no", lit(0).alias("change"))
    totals = (
        union_all([size_deltas_by_section(staged, deleted), sections])
        .groupBy(greatest("section_no", lit(first_cutoff)))
        .agg(F.sum("change"))
    )
    deltas = dict(totals.collect())
    size = deltas.pop(first_cutoff, 0)
    deployed_section = first_cutoff
    deployed_size = size
    results = [(first_cutoff, size, None, None, True)]
    for section, delta in sorted(deltas.items()):
        size += delta
        ratio, published = check_size_ratio(size, deployed_size)
        results.append((section, size, deployed_section, ratio, published))
        if published:
            deployed_section, deployed_size = section, size
    schema = "section_no int, size_bytes bigint, deployed_section int, size_ratio double, published boolean"
    return create_local_df(totals.sparkSession, results, schema)
