"""Data quality checks on staged tables, deletions and identifiers, for validating a snapshot."""

from __future__ import annotations

import math

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_contains,
    bool_or,
    col,
    collect_list,
    count,
    count_distinct,
    count_if,
    isnull,
    lit,
    lower,
    posexplode,
    sort_array,
    spark_partition_id,
    when,
)

from citeflow.functions.identifiers import archive_digits
from citeflow.functions.text import fingerprint, is_non_empty, or_empty, or_null
from citeflow.operators.components import connected_components, link_by_key
from citeflow.operators.corpus import Corpus
from citeflow.operators.records import extract_deleted_pmids
from citeflow.operators.skew import with_group_size
from citeflow.operators.versions import filter_current_rows
from citeflow.schemas import ID_COLUMNS, STAGED_FIELDS, VERSION_KEY, StagedReader
from citeflow.session import union_all
from citeflow.storage.scratch import materialize, materialize_with_metrics

# Duplicate detection holds nearly all of a task's rows in memory, so size tasks by row count, not compressed bytes.
ROWS_PER_TASK = 400_000


def _count_invalid_rows(
    read_staged: StagedReader, table: str, n_rows: int, max_version_rows: int
) -> DataFrame:
    """Count total, null-pmid, truncated and duplicate rows per section of a staged table."""
    fields = STAGED_FIELDS[table]
    content_cols = [fingerprint(*fields).alias("digest")] if table == "info" else fields
    is_truncated = array_contains(array(*map(isnull, fields)), True)
    rows = read_staged(table).select(
        *VERSION_KEY, is_truncated.alias("is_short"), *content_cols
    )
    n_partitions = max(
        math.ceil(n_rows / ROWS_PER_TASK),
        rows.sparkSession.sparkContext.defaultParallelism,
    )

    def sum_counts(df: DataFrame, *keys: str) -> DataFrame:
        return (
            df.repartition(n_partitions, *keys)
            .groupBy(*keys)
            .agg(F.sum("count").alias("count"))
        )

    row_counts = rows.withColumn("count", lit(1))
    if max_version_rows > ROWS_PER_TASK:
        # Pre-aggregate per input partition so that a heavily duplicated row cannot overload a single task.
        row_counts = sum_counts(
            row_counts.withColumn("split", spark_partition_id()), *rows.columns, "split"
        )
    return (
        sum_counts(row_counts, *rows.columns)
        .groupBy(lit(table).alias("table_name"), "section_no")
        .agg(
            F.sum("count").alias("n_rows"),
            F.sum(when(col("pmid").isNull(), col("count"))).alias("n_no_pmid"),
            F.sum(when(col("is_short"), col("count"))).alias("n_short"),
            F.sum(col("count") - 1).alias("n_repeats"),
        )
    )


def _count_orphans(version_counts: DataFrame) -> DataFrame:
    """Return (table_name, section_no, n_orphans) per table and version that is missing from its reference table."""
    orphan_counts = [
        when(col("info" if name == "ids" else "ids") == 0, col(name)).alias(name)
        for name in STAGED_FIELDS
    ]
    with_pmid = version_counts.filter(col("pmid").isNotNull()).select(
        "section_no", *orphan_counts
    )
    return with_pmid.unpivot(
        "section_no", list(STAGED_FIELDS), "table_name", "n_orphans"
    ).filter("n_orphans > 0")


def staging_integrity(read_staged: StagedReader) -> DataFrame:
    """Count the rows that indicate a failed extraction, per staged table and section.

    The checks cover null pmids, truncated rows, duplicates and orphans. A row is an orphan if its version is missing
    from the ids table or, for the ids table itself, from the info table.
    """
    keys = union_all(
        read_staged(name).select(lit(name).alias("table_name"), *VERSION_KEY)
        for name in STAGED_FIELDS
    )
    counts = [count_if(col("table_name") == name).alias(name) for name in STAGED_FIELDS]
    metric_exprs = {
        f"{agg_fn.__name__}_{name}": agg_fn(name)
        for name in STAGED_FIELDS
        for agg_fn in (F.sum, F.max)
    }
    version_counts, metrics = materialize_with_metrics(
        keys.groupBy(VERSION_KEY).agg(*counts), **metric_exprs
    )
    invalid_counts = [
        _count_invalid_rows(
            read_staged, name, metrics[f"sum_{name}"] or 0, metrics[f"max_{name}"] or 0
        )
        for name in STAGED_FIELDS
    ]
    totals = [
        F.sum(name).alias(name)
        for name in ("n_rows", "n_no_pmid", "n_short", "n_orphans", "n_repeats")
    ]
    return (
        union_all([*invalid_counts, _count_orphans(version_counts)])
        .groupBy("table_name", "section_no")
        .agg(*totals)
        .fillna(0)
    )


def deletion_audit(
    deleted: DataFrame,
    feed_records: DataFrame,
    ids: DataFrame,
    abstract_index: DataFrame,
) -> DataFrame:
    """Report every pmid in the deletion list or a feed deletion notice, and where it is still served.

    Feed notices do not trigger deletes, and the abstract index also ignores the deletion list, so both can leave
    withdrawn citations in place.
    """
    deletions = union_all(
        [
            deleted.withColumn("listed", lit(True)),
            extract_deleted_pmids(feed_records).withColumn("listed", lit(False)),
        ]
    )
    version_counts = ids.groupBy("pmid").agg(
        count_distinct("section_no").alias("n_versions")
    )
    return (
        deletions.groupBy("pmid")
        .agg(
            bool_or("listed").alias("on_list"),
            bool_or(~col("listed")).alias("in_notice"),
        )
        .join(version_counts, "pmid", "left")
        .withColumn("still_current", col("n_versions").isNotNull() & ~col("on_list"))
        .join(
            abstract_index.select("pmid", lit(True).alias("in_abstract_store")),
            "pmid",
            "left",
        )
        .fillna({"n_versions": 0, "in_abstract_store": False})
    )


def repeated_citations(corpus: Corpus) -> DataFrame:
    """Find pmids with multiple current records, and count their distinct content variants and PMC IDs."""
    record_counts = (
        corpus.staged("info").groupBy(VERSION_KEY).agg(count("*").alias("n_copies"))
    )
    duplicates = Corpus(
        corpus.staged,
        materialize(
            filter_current_rows(
                record_counts.filter(col("n_copies") > 1), corpus.versions
            )
        ),
    )
    content_hash = fingerprint(*map(or_empty, STAGED_FIELDS["info"]))
    variant_counts = (
        duplicates.current("info")
        .groupBy("pmid")
        .agg(count_distinct(content_hash).alias("n_variants"))
    )
    pmc_counts = (
        duplicates.current("ids")
        .groupBy("pmid")
        .agg(count_distinct(or_null("pmc")).alias("n_pmc_values"))
    )
    return duplicates.versions.join(variant_counts, "pmid").join(pmc_counts, "pmid")


def shared_identifiers(corpus: Corpus) -> DataFrame:
    """Find identifiers that multiple current citations share in the same ID column, making lookups ambiguous."""
    identifiers = (
        corpus.current("ids")
        .withColumn("doi", lower("doi"))
        .unpivot("pmid", list(ID_COLUMNS), "slot", "id_value")
    )
    with_counts = with_group_size(
        identifiers.filter(is_non_empty("id_value")).distinct(),
        ["slot", "id_value"],
        "n_pmids",
    )
    shared = with_counts.filter(col("n_pmids") > 1).groupBy(
        "slot", "id_value", "n_pmids"
    )
    return shared.agg(sort_array(collect_list("pmid")).alias("pmids"))


def duplicate_citation_clusters(corpus: Corpus) -> DataFrame:
    """Cluster duplicate pmids that are linked, directly or transitively, by a shared DOI or PMC number."""
    identifiers = posexplode(array(lower("doi"), archive_digits("pmc"))).alias(
        "kind", "value"
    )
    match_keys = (
        corpus.current("ids").select("pmid", identifiers).filter(is_non_empty("value"))
    )
    clusters = connected_components(
        link_by_key(match_keys, "pmid", ["kind", "value"])
    ).toDF("pmid", "cluster_id")
    return with_group_size(clusters, ["cluster_id"], "cluster_size")
