"""The deletion list: one withdrawn pmid per line, with no date or version."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import count

from citeflow.functions.identifiers import plain_decimal
from citeflow.storage.files import FileSystem, escape_glob


def read_deletion_lines(spark: SparkSession, path: str) -> DataFrame:
    """Read a gzipped or plain-text deletion list into a ``line_text`` column. Lines are split on LF only.

    A missing list raises an error, because continuing without it would restore every deleted citation.
    """
    if not FileSystem(spark).exists(path):
        raise FileNotFoundError(f"the deletion list {path} is missing")
    return spark.read.text(escape_glob(path), lineSep="\n").toDF("line_text")


def deleted_pmids(lines_df: DataFrame) -> DataFrame:
    """Parse deletion lines into pmids, keeping duplicates. Lines with padding or leading zeros are ignored."""
    return lines_df.select(plain_decimal("line_text").alias("pmid")).dropna()


def read_deleted_pmids(spark: SparkSession, path: str) -> DataFrame:
    """Read the pmids from the deletion list at ``path``."""
    return deleted_pmids(read_deletion_lines(spark, path))


def summarize_deletion_lines(lines_df: DataFrame) -> DataFrame:
    """Return each distinct line with its occurrence count and the pmid it deletes, if any."""
    counts_df = lines_df.groupBy("line_text").agg(count("*").alias("n_lines"))
    return counts_df.withColumn("pmid", plain_decimal("line_text"))
