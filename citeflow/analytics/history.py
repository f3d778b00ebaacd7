"""Version history and change tracking for citations across sections.

Rows are first reduced to one per version, so a pmid's window partition never has more rows than there are sections.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_except,
    arrays_zip,
    bool_or,
    col,
    collect_set,
    count,
    count_if,
    create_map,
    explode,
    inline,
    lag,
    lead,
    lit,
    row_number,
    when,
)

from citeflow.functions.identifiers import parse_year
from citeflow.functions.text import or_empty, or_null
from citeflow.operators.versions import first_row_per_version
from citeflow.schemas import STAGED_FIELDS, VERSION_KEY
from citeflow.session import union_all


def _version_window() -> WindowSpec:
    return Window.partitionBy("pmid").orderBy("section_no")


def all_versions(ids: DataFrame) -> DataFrame:
    """Return every staged (pmid, section_no) with its record count."""
    return (
        ids.dropna(subset="pmid")
        .groupBy(VERSION_KEY)
        .agg(count("*").alias("n_records"))
    )


def _number_versions(ids: DataFrame, deleted: DataFrame) -> DataFrame:
    return (
        all_versions(ids)
        .withColumn("version_no", row_number().over(_version_window()))
        .withColumn("next_section", lead("section_no").over(_version_window()))
        .join(deleted.distinct().withColumn("is_deleted", lit(True)), "pmid", "left")
        .fillna({"is_deleted": False})
        .withColumn("is_current", col("next_section").isNull() & ~col("is_deleted"))
    )


def version_history(ids: DataFrame, deleted: DataFrame) -> DataFrame:
    """Return each version with its number and the section that superseded it. Deleted pmids have no current version."""
    versions = _number_versions(ids, deleted)
    return versions.select(
        *VERSION_KEY, "version_no", "next_section", "n_records", "is_current"
    )


def section_churn(ids: DataFrame, deleted: DataFrame) -> DataFrame:
    """Count each section's new and revised citations, and how many are now deleted, superseded or current."""
    return (
        _number_versions(ids, deleted)
        .groupBy("section_no")
        .agg(
            F.sum("n_records").alias("n_records"),
            count_if(col("version_no") == 1).alias("n_new"),
            count_if(col("version_no") > 1).alias("n_revised"),
            count_if("is_deleted").alias("n_deleted"),
            count_if(~col("is_deleted") & ~col("is_current")).alias("n_superseded"),
            count_if("is_current").alias("n_current"),
        )
    )


def citations_as_of(info: DataFrame, ids: DataFrame, cutoff: int) -> DataFrame:
    """Return a snapshot of the citations as of section ``cutoff``. Deletions are undated, so they are not applied."""
    section = col("section_no")
    as_of_versions = (
        all_versions(ids)
        .groupBy("pmid")
        .agg(
            F.max(when(section <= cutoff, section)).alias("section_no"),
            count_if(section > cutoff).alias("n_later_versions"),
        )
    )
    fields = {
        "pub_year": parse_year("pub_year"),
        "journal": or_null("journal"),
        "title": or_null("title"),
    }
    return first_row_per_version(info.filter(section <= cutoff), **fields).join(
        as_of_versions, VERSION_KEY
    )


def revision_field_changes(info: DataFrame) -> DataFrame:
    """Return one row per revision and field that changed from the previous version, with the old and new values."""
    field_names = STAGED_FIELDS["info"]
    field_values = arrays_zip(
        array(*map(lit, field_names)).alias("field_name"),
        col("old").alias("old_value"),
        col("new").alias("new_value"),
    )
    return (
        first_row_per_version(info, new=array(*map(or_empty, field_names)))
        .withColumn("previous_section", lag("section_no").over(_version_window()))
        .withColumn("old", lag("new").over(_version_window()))
        .filter(col("old") != col("new"))
        .select(*VERSION_KEY, "previous_section", inline(field_values))
        .filter(col("old_value") != col("new_value"))
        .select(
            *VERSION_KEY, "field_name", "previous_section", "old_value", "new_value"
        )
    )


def heading_changes(mesh: DataFrame, ids: DataFrame) -> DataFrame:
    """Return one row per revision and added or removed heading. A revision with no headings removes all of them."""
    combined = union_all(
        [
            ids.select(*VERSION_KEY, lit(True).alias("is_version")),
            mesh.select(*VERSION_KEY, or_null("mesh").alias("mesh")),
        ]
    )
    changes = create_map(
        lit("added"),
        array_except("new", "old"),
        lit("removed"),
        array_except("old", "new"),
    )
    return (
        combined.dropna(subset="pmid")
        .groupBy(VERSION_KEY)
        .agg(
            collect_set("mesh").alias("new"), bool_or("is_version").alias("is_version")
        )
        .filter("is_version")
        .withColumn("previous_section", lag("section_no").over(_version_window()))
        .withColumn("old", lag("new").over(_version_window()))
        .dropna(subset="previous_section")
        .select(
            *VERSION_KEY,
            "previous_section",
            explode(changes).alias("change_kind", "codes"),
        )
        .select(
            *VERSION_KEY,
            explode("codes").alias("mesh"),
            "previous_section",
            "change_kind",
        )
    )
