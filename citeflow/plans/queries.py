"""Batch jobs over a directory of Parquet tables. Each takes the session and that directory and returns its output.

If no output directory is given, a job writes to a scratch directory that exists until the application ends.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from citeflow.operators.corpus import Corpus
from citeflow.operators.versions import filter_sections
from citeflow.plans import compact, export, publish, quarantine, serving, snapshot
from citeflow.plans.merge import MergedSnapshot, PinnedSnapshot
from citeflow.plans.publish_merged import MergedDeployment
from citeflow.session import full_parallelism, create_local_df
from citeflow.sources.tables import Tables
from citeflow.storage.scratch import new_scratch_path
from citeflow.storage.snapshots import ReadableSnapshot, Snapshot
from citeflow.storage.staging import ParquetStaging, get_distinct_sections

_PUBLISH_RESULT_SCHEMA = (
    "build_no int, size_bytes bigint, deployed_bytes bigint, size_ratio double, published boolean,"
    " visible_info_rows bigint"
)


def _publish_result_row(
    build_no: int, verdict: publish.PublishResult, deployed: ReadableSnapshot
) -> tuple:
    metrics = (
        verdict.size_bytes,
        verdict.deployed_bytes,
        verdict.size_ratio,
        verdict.published,
    )
    return build_no, *metrics, deployed.read("info").count()


def validate_records(
    spark: SparkSession, data_dir: str, quarantine_dir: str | None = None
) -> DataFrame:
    """Report whether each raw record can be staged and, if not, why. Write rejected records to a quarantine table."""
    raw_df = Tables(spark, data_dir).raw_records()
    return quarantine.validate_records(
        raw_df, quarantine_dir or new_scratch_path(spark, "rejected")
    )


def build_snapshot(
    spark: SparkSession, data_dir: str, snapshot_dir: str | None = None
) -> DataFrame:
    """Write the five tables, register them as views named ``snapshot_<table>`` and return row counts per pmid."""
    target = Snapshot(spark, snapshot_dir or new_scratch_path(spark, "snapshot"))
    snapshot.build_snapshot(Tables(spark, data_dir).corpus(), target).register_views(
        "snapshot_"
    )
    return snapshot.count_rows_per_pmid(target.read)


def rebuild_from_buckets(
    spark: SparkSession,
    data_dir: str,
    staging_dir: str | None = None,
    snapshot_dir: str | None = None,
) -> DataFrame:
    """Bucket the history and build a snapshot from the buckets. Return each pmid's version and row counts."""
    tables = Tables(spark, data_dir)
    staging = ParquetStaging(
        spark,
        staging_dir or new_scratch_path(spark, "staging"),
        buckets=full_parallelism(spark),
    )
    staging.load(
        tables.staged, dict.fromkeys(get_distinct_sections(tables.staged("ids")))
    )
    target = Snapshot(spark, snapshot_dir or new_scratch_path(spark, "snapshot"))
    built_snapshot = snapshot.build_snapshot(
        Corpus.resolve(staging.history(), tables.deleted()), target
    )
    return snapshot.describe_citations(built_snapshot.read)


def serve_snapshot_lookups(
    spark: SparkSession, data_dir: str, snapshot_dir: str | None = None
) -> DataFrame:
    """Build and index a snapshot if needed, then serve all single-key lookup requests from it."""
    tables = Tables(spark, data_dir)
    target = Snapshot(spark, snapshot_dir or new_scratch_path(spark, "snapshot"))
    serving.index_snapshot(snapshot.build_snapshot(tables.corpus(), target))
    return serving.serve_lookups(target, tables.read("lookup_requests"))


def serve_merged_lookups(
    spark: SparkSession, data_dir: str, snapshot_dir: str | None = None
) -> DataFrame:
    """Update a merged snapshot and return the same results as ``serve_snapshot_lookups``, without a rebuild."""
    tables = Tables(spark, data_dir)
    merged = MergedSnapshot(spark, snapshot_dir or new_scratch_path(spark, "merged"))
    merged.catch_up(tables.staged, tables.deleted())
    return serving.serve_lookups(PinnedSnapshot(merged), tables.read("lookup_requests"))


def publish_snapshot(
    spark: SparkSession,
    data_dir: str,
    publish_dir: str | None = None,
    cutoffs: Sequence[int] = (30, 50),
) -> DataFrame:
    """Publish the sections up to each cutoff in turn, then all sections. Return one row per publish attempt."""
    tables = Tables(spark, data_dir)
    deployment = publish.Deployment(
        spark, publish_dir or new_scratch_path(spark, "published")
    )
    steps = [
        *(
            filter_sections(tables.staged, col("section_no") <= cutoff)
            for cutoff in cutoffs
        ),
        tables.staged,
    ]
    rows = []
    for build_no, staged in enumerate(steps, start=1):
        result = deployment.publish(
            Corpus.resolve(staged, tables.deleted()), first_deployment=build_no == 1
        )
        rows.append(_publish_result_row(build_no, result, deployment.deployed()))
    return create_local_df(spark, rows, _PUBLISH_RESULT_SCHEMA)


def publish_merged_snapshot(
    spark: SparkSession,
    data_dir: str,
    snapshot_dir: str | None = None,
    cutoffs: Sequence[int] = (30, 50),
) -> DataFrame:
    """Return the same results as ``publish_snapshot`` incrementally: each step merges and measures only the changes."""
    tables = Tables(spark, data_dir)
    merged = MergedSnapshot(spark, snapshot_dir or new_scratch_path(spark, "merged"))
    steps = [
        *(
            filter_sections(tables.staged, col("section_no") <= cutoff)
            for cutoff in cutoffs
        ),
        tables.staged,
    ]
    deployment, rows = MergedDeployment(merged), []
    for build_no, staged in enumerate(steps, start=1):
        merged.merge(staged, tables.deleted())
        rows.append(
            _publish_result_row(
                build_no,
                deployment.publish() or deployment.accept(),
                deployment.deployed(),
            )
        )
    return create_local_df(spark, rows, _PUBLISH_RESULT_SCHEMA)


def withheld_changes(
    spark: SparkSession, data_dir: str, deployed_section: int = 50
) -> DataFrame:
    """Return each citation's unpublished change and bytes, given a deployment at a section with no deletions."""
    tables = Tables(spark, data_dir)
    merged = MergedSnapshot(spark, new_scratch_path(spark, "merged"))
    deployment = MergedDeployment(merged)
    merged.merge(filter_sections(tables.staged, col("section_no") <= deployed_section))
    deployment.accept()
    merged.merge(
        filter_sections(tables.staged, col("section_no") > deployed_section),
        tables.deleted(),
    )
    return deployment.withheld_changes()


def size_gate_replay(
    spark: SparkSession, data_dir: str, last_baseline_section: int = 30
) -> DataFrame:
    """Report where the size check would have blocked deployment if a snapshot had been built after every update."""
    tables = Tables(spark, data_dir)
    return publish.replay_size_gate(
        tables.staged, tables.deleted(), last_baseline_section
    )


def compact_staging(
    spark: SparkSession, data_dir: str, target_dir: str | None = None
) -> DataFrame:
    """Copy the staged tables without superseded versions, and count the rows before and after."""
    target = ParquetStaging(spark, target_dir or new_scratch_path(spark, "compacted"))
    return compact.compact_staging(Tables(spark, data_dir).staged, target)


def export_trial_abstracts(
    spark: SparkSession, data_dir: str, export_dir: str | None = None
) -> DataFrame:
    """Export the title and the best available abstract of every paper that references a trial."""
    tables = Tables(spark, data_dir)
    output_dir = export_dir or new_scratch_path(spark, "export")
    return export.export_trial_abstracts(
        tables.corpus(), tables.read("abstract_store"), output_dir
    )


def export_citation_documents(
    spark: SparkSession, data_dir: str, export_dir: str | None = None
) -> DataFrame:
    """Export every citation as one nested JSON document, for search engines and document stores."""
    output_dir = export_dir or new_scratch_path(spark, "documents")
    return export.export_citation_documents(
        Tables(spark, data_dir).corpus(), output_dir
    )


def roll_back_section(
    spark: SparkSession,
    data_dir: str,
    snapshot_dir: str | None = None,
    section: int = 86,
) -> DataFrame:
    """Write a snapshot and roll back the same section twice. Return each pmid's action, version and row counts."""
    tables = Tables(spark, data_dir)
    merged = MergedSnapshot(spark, snapshot_dir or new_scratch_path(spark, "merged"))
    merged.merge(tables.staged, tables.deleted())
    actions_df = merged.roll_back(tables.staged, section).union(
        merged.roll_back(tables.staged, section)
    )
    counts_df = snapshot.count_rows_per_pmid(merged.reader())
    report_df = actions_df.join(merged.versions(), "pmid", "full").join(
        counts_df, "pmid", "left"
    )
    return report_df.fillna("kept", "action").fillna(0, counts_df.columns)
