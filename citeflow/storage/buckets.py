"""Parquet tables bucketed by pmid, so that Spark can aggregate and join them without a shuffle.

Spark keeps bucketing metadata only in its catalog. Each session therefore registers the files as an external table
on first read; no metastore is needed, and dropping the table does not delete any files.
"""

from __future__ import annotations

import hashlib
import uuid
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from citeflow.schemas import VERSION_KEY
from citeflow.session import create_local_df
from citeflow.storage.files import FileSystem


def write_buckets(df: DataFrame, folder: str, load_id: str, num_buckets: int) -> None:
    """Write one load partition, with one file per bucket. This is the only time its rows are shuffled."""
    spark = df.sparkSession
    table_name = f"citeflow_load_{uuid.uuid4().hex}"
    writer = (
        df.repartition(num_buckets, "pmid")
        .write.bucketBy(num_buckets, "pmid")
        .sortBy(*VERSION_KEY)
    )
    writer.saveAsTable(
        table_name,
        "parquet",
        path=FileSystem(spark).qualify(f"{folder}/load={load_id}"),
    )
    spark.sql(f"DROP TABLE {table_name}")


def read_buckets(
    spark: SparkSession,
    folder: str,
    load_ids: Sequence[str],
    schema: str,
    num_buckets: int,
) -> DataFrame:
    """Read the given load partitions. Other partitions in the catalog, including those added later, are ignored."""
    if not load_ids:
        return create_local_df(spark, [], schema)
    location = (
        FileSystem(spark).qualify(folder).replace("\\", "\\\\").replace("'", "\\'")
    )
    table_ddl = (
        f"({schema}, load string) USING parquet PARTITIONED BY (load)"
        f" CLUSTERED BY (pmid) INTO {num_buckets} BUCKETS LOCATION '{location}'"
    )
    table_name = (
        f"citeflow_staged_{hashlib.sha256(table_ddl.encode()).hexdigest()[:24]}"
    )
    spark.sql(f"CREATE TABLE IF NOT EXISTS {table_name} {table_ddl}")
    spark.sql(
        f"ALTER TABLE {table_name} ADD IF NOT EXISTS "
        + " ".join(f"PARTITION (load = '{load_id}')" for load_id in load_ids)
    )
    return spark.table(table_name).filter(col("load").isin(*load_ids)).drop("load")
