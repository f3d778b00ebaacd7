"""Feed-level reports on landed files and missing sections."""

from __future__ import annotations

import fnmatch
from bisect import bisect_left
from collections.abc import Collection
from itertools import pairwise

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, desc, lit, row_number, when

from citeflow.functions.identifiers import section_number
from citeflow.session import create_local_df
from citeflow.sources.feed import FEED_FOLDERS, RELEASE_GLOB, list_feed_files
from citeflow.sources.xml_files import scan_files


def build_feed_manifest(
    files_df: DataFrame, elements_df: DataFrame, glob: str = RELEASE_GLOB
) -> DataFrame:
    """Return one row per landed file with its section, file index, element count and late-arrival flag.

    ``files_df`` has file_id, folder, file_name and landed_at. ``elements_df`` has one row per element with its file_id.
    A release is late if one with a higher section number landed in the same folder before it. The window functions
    process only one row per file.
    """
    is_release = col("folder").isin(*FEED_FOLDERS) & col("file_name").rlike(
        rf"\A{fnmatch.translate(glob)}\z"
    )
    feed_order_window = Window.partitionBy("is_release").orderBy("folder", "file_name")
    higher_sections_window = (
        Window.partitionBy("is_release", "folder")
        .orderBy(desc("section_no"))
        .rangeBetween(Window.unboundedPreceding, -1)
    )
    is_out_of_order = F.min("landed_at").over(higher_sections_window) < col("landed_at")
    return (
        files_df.withColumns(
            {"section_no": section_number("file_name"), "is_release": is_release}
        )
        .join(elements_df.groupBy("file_id").count(), "file_id", "left")
        .select(
            "file_id",
            "section_no",
            when(col("is_release"), row_number().over(feed_order_window) - 1).alias(
                "file_index"
            ),
            coalesce("count", lit(0)).alias("n_elements"),
            (
                col("is_release")
                & col("section_no").isNotNull()
                & is_out_of_order.eqNullSafe(True)
            ).alias("is_late"),
        )
    )


def find_missing_sections(
    spark: SparkSession, feed_dir: str, staged_sections: Collection[int]
) -> DataFrame:
    """Find ranges of sections that are neither staged nor pending in a valid file. Each gap leaves stale citations.

    ``n_bad_files`` distinguishes corrupt files from files that never landed. Files for staged sections are not read.
    """
    pending_files = [
        file
        for file in list_feed_files(spark, feed_dir)
        if file.is_section_file and file.section_no not in staged_sections
    ]
    with scan_files(spark, pending_files) as scan:
        available_sections = {
            *staged_sections,
            *(file.section_no for file in scan.sound),
        }
        bad_sections = sorted(file.section_no for file in scan.quarantined)
    gaps = [
        (
            lower + 1,
            upper - 1,
            upper - lower - 1,
            bisect_left(bad_sections, upper) - bisect_left(bad_sections, lower + 1),
        )
        for lower, upper in pairwise(
            [0, *sorted(section for section in available_sections if section > 0)]
        )
        if upper - lower > 1
    ]
    return create_local_df(
        spark,
        gaps,
        "first_section int, last_section int, n_sections int, n_bad_files bigint",
    )
