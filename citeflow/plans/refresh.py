"""The daily refresh pipeline, from landed XML files to the published snapshot."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, concat_ws, min_by, struct, when

from citeflow.functions.text import or_empty
from citeflow.operators.corpus import Corpus
from citeflow.plans.extract import extract_sections, read_new_sections
from citeflow.plans.publish import Deployment, PublishResult
from citeflow.schemas import STAGED_FIELDS, StagedReader
from citeflow.sources.deletions import read_deleted_pmids
from citeflow.sources.feed import list_feed_files
from citeflow.storage.outputs import replace_table
from citeflow.storage.scratch import materialize
from citeflow.storage.staging import ParquetStaging, Staging, get_distinct_sections


def daily_refresh(
    spark: SparkSession,
    feed_dir: str,
    deletion_list_path: str,
    staging: Staging | str,
    publish_dir: str,
    first_deployment: bool = False,
    indexed: bool = False,
) -> PublishResult:
    """Stage new feed files, rebuild the snapshot without deleted citations, and publish it if the size check passes.

    ``staging`` is a staging area or the path of a Parquet staging area. Staging is idempotent, so it is safe to rerun
    or to restart after an interruption. Set ``first_deployment`` for the initial load of a mirror. Set ``indexed`` to
    also write the secondary indexes for lookups by keys other than the pmid.
    """
    deleted_df = read_deleted_pmids(spark, deletion_list_path)
    if isinstance(staging, str):
        staging = ParquetStaging(spark, staging)
    extract_sections(list_feed_files(spark, feed_dir), staging)
    corpus = Corpus.resolve(staging.history(), deleted_df)
    return Deployment(spark, publish_dir).publish(corpus, first_deployment, indexed)


def diff_citations(before: Corpus, after: Corpus) -> DataFrame:
    """Return the citations that were added, removed, changed or reissued between two states of the corpus.

    Section numbers are compared first, so only the text fields of revised citations are shuffled.
    """
    old_section = col("old_section")
    new_section = col("new_section")
    version_changes_df = materialize(
        before.citations()
        .select("pmid", col("section_no").alias("old_section"))
        .join(
            after.citations().select("pmid", col("section_no").alias("new_section")),
            "pmid",
            "full",
        )
        .filter(~old_section.eqNullSafe(new_section))
    )
    names = STAGED_FIELDS["info"]
    info_struct = struct(*[or_empty(name).alias(name) for name in names])

    def get_revised_info(corpus: Corpus, side: str) -> DataFrame:
        revised_df = version_changes_df.dropna().select(
            "pmid", col(f"{side}_section").alias("section_no")
        )
        info_df = Corpus(corpus.staged, revised_df).current("info")
        return info_df.groupBy("pmid").agg(min_by(info_struct, "line_id").alias(side))

    changed_fields = concat_ws(
        ",", *[when(col(f"old.{name}") != col(f"new.{name}"), name) for name in names]
    )
    change_kind = (
        when(old_section.isNull(), "added")
        .when(new_section.isNull(), "removed")
        .when(changed_fields != "", "changed")
    ).otherwise("reissued")
    return (
        version_changes_df.join(get_revised_info(before, "old"), "pmid", "left")
        .join(get_revised_info(after, "new"), "pmid", "left")
        .select(
            "pmid",
            change_kind.alias("change_kind"),
            old_section,
            new_section,
            changed_fields.alias("changed_fields"),
        )
    )


def write_refresh_changes(
    spark: SparkSession,
    feed_dir: str,
    deleted_df: DataFrame,
    staged: StagedReader,
    output_dir: str,
) -> DataFrame:
    """Write the changes that pending files and deletions will make to the staged citations, for downstream replicas."""
    staged_sections = set(get_distinct_sections(staged("ids")))
    with read_new_sections(
        spark, list_feed_files(spark, feed_dir), staged_sections, ("info", "ids")
    ) as pending:
        after = Corpus.resolve(
            lambda table: staged(table).unionByName(pending.staged(table)), deleted_df
        )
        return replace_table(
            diff_citations(Corpus.resolve(staged, None), after), output_dir
        )
