"""Read a corpus stored as a folder of Parquet tables, each at ``<folder>/<name>.parquet``."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

CORPUS_SCHEMAS = {
    "documents": "doc_id bigint, text string, lang string, source string, n_chars bigint",
    "labels": "doc_id bigint, quality int, toxic int",
    "benchmark": "item_id bigint, text string",
}


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Read a table with an explicit schema, so that schema inference does not trigger an eager read."""
    return spark.read.schema(CORPUS_SCHEMAS[name]).parquet(f"{folder}/{name}.parquet")
