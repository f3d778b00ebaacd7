"""Simple outputs: tables and lists that each run fully replaces, and append-only tables for streaming queries."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, concat_ws, get, split
from pyspark.sql.types import StructType

from citeflow.functions.text import or_empty, or_null, strip
from citeflow.session import create_local_df
from citeflow.storage.commits import CommitLog, ConcurrentWriteError
from citeflow.storage.files import FileSystem, generate_unique_name


def get_current_path(spark: SparkSession, folder: str) -> str:
    """Return the data path of the latest committed run, for tools that read the files without this library."""
    return f"{folder}/{_get_current_commit(spark, folder)['run']}"


def _get_current_commit(spark: SparkSession, folder: str) -> dict:
    commit = CommitLog(spark, folder).latest()
    if commit is None:
        raise FileNotFoundError(f"nothing has been written to {folder}")
    return commit


def replace_table(
    df: DataFrame, folder: str, file_format: str = "parquet"
) -> DataFrame:
    """Replace the table at ``folder`` with ``df`` and read it back. Readers see the old version until the commit."""
    run_id = generate_unique_name()
    df.write.save(f"{folder}/{run_id}", file_format)
    CommitLog(df.sparkSession, folder).append(
        {"run": run_id, "format": file_format, "schema": df.schema.jsonValue()}
    )
    return read_table(df.sparkSession, folder)


def read_table(spark: SparkSession, folder: str) -> DataFrame:
    """Read the table that ``replace_table`` last wrote to ``folder``."""
    commit = _get_current_commit(spark, folder)
    reader = spark.read.schema(StructType.fromJson(commit["schema"]))
    return reader.load(f"{folder}/{commit['run']}", commit.get("format", "parquet"))


def _get_committed_batches(
    spark: SparkSession, folder: str
) -> tuple[list[str], int | None]:
    """Return the committed directory names of an append-only table and its last batch ID."""
    commit = CommitLog(spark, folder).latest() or {}
    return list(commit.get("runs", [])), commit.get("batch_id")


def append_batch(df: DataFrame, folder: str, batch_id: int) -> None:
    """Idempotently write a micro-batch to its own directory. A replay of the last committed batch is skipped."""
    run_ids, last_batch_id = _get_committed_batches(df.sparkSession, folder)
    if last_batch_id != batch_id:
        run_id = f"batch-{batch_id}-{generate_unique_name()}"
        df.write.parquet(f"{folder}/{run_id}")
        CommitLog(df.sparkSession, folder).append(
            {"runs": [*run_ids, run_id], "batch_id": batch_id}
        )


def read_batches(spark: SparkSession, folder: str, schema: str) -> DataFrame:
    """Read all rows that ``append_batch`` has committed to ``folder``."""
    paths = [
        f"{folder}/{run_id}" for run_id in _get_committed_batches(spark, folder)[0]
    ]
    return (
        spark.read.schema(schema).parquet(*paths)
        if paths
        else create_local_df(spark, [], schema)
    )


def compact_batches(spark: SparkSession, folder: str) -> None:
    """Compact an append-only table into one directory, sorted by its first column. Stop its streaming query first."""
    run_ids, last_batch_id = _get_committed_batches(spark, folder)
    if len(run_ids) > 1:
        df = spark.read.parquet(*(f"{folder}/{run_id}" for run_id in run_ids))
        compacted_run_id = f"until-{last_batch_id}-{generate_unique_name()}"
        df.orderBy(df.columns[0]).write.parquet(f"{folder}/{compacted_run_id}")
        if _get_committed_batches(spark, folder)[0] != run_ids:
            raise ConcurrentWriteError(f"{folder} has meanwhile been changed")
        CommitLog(spark, folder).append(
            {"runs": [compacted_run_id], "batch_id": last_batch_id}
        )


def list_unused_batches(spark: SparkSession, folder: str) -> list[str]:
    """List batch directories that were replaced by compaction or never committed, including in-progress writes."""
    return FileSystem(spark).other_folders(
        folder, _get_committed_batches(spark, folder)[0]
    )


def replace_version_list(versions_df: DataFrame, folder: str) -> DataFrame:
    """Write a version list as headerless gzipped TSV (pmid, section_no, pmcid) and read it back."""
    spark = versions_df.sparkSession
    run_id = generate_unique_name()
    fields = [
        or_empty(col(name).cast("string")) for name in ("pmid", "section_no", "pmcid")
    ]
    versions_df.select(concat_ws("\t", *fields)).write.text(
        f"{folder}/{run_id}", compression="gzip"
    )
    CommitLog(spark, folder).append({"run": run_id})
    return read_version_list(spark, get_current_path(spark, folder))


def read_version_list(spark: SparkSession, path: str) -> DataFrame:
    """Read a version list from a file or a directory of part files. The pmcid field may be empty or missing."""
    fields = split(strip("value"), "\t")
    column_types = {"pmid": "bigint", "section_no": "int", "pmcid": "bigint"}
    typed_columns = [
        or_null(get(fields, i)).try_cast(data_type).alias(name)
        for i, (name, data_type) in enumerate(column_types.items())
    ]
    return (
        spark.read.text(path, lineSep="\n")
        .select(typed_columns)
        .dropna(subset=["pmid", "section_no"])
    )
