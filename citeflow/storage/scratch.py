"""Intermediate tables in the shared checkpoint directory. They truncate lineage and survive executor loss."""

from __future__ import annotations

import re
import tempfile
import threading
from collections.abc import Iterator
from contextlib import AbstractContextManager, ExitStack, contextmanager
from itertools import cycle
from typing import Any

from pyspark.sql import Column, DataFrame, Observation, SparkSession

from citeflow.storage.files import FileSystem, generate_unique_name

# Scans split files only at row group boundaries. Small row groups keep reads parallel even if few tasks wrote the data.
ROW_GROUP_BYTES = 4 << 20

_application_folders: dict[tuple[str, str | None], str] = {}
_lock = threading.Lock()


def _get_default_root(spark: SparkSession) -> str:
    """Return the system temp directory in local mode. Any other master requires a shared checkpoint directory."""
    if not re.fullmatch(r"local(\[.*\])?", spark.sparkContext.master):
        raise RuntimeError(
            "set spark.checkpoint.dir to a folder that all executors share"
        )
    return f"file://{tempfile.gettempdir()}"


def _get_application_folder(spark: SparkSession) -> str:
    """The folder under ``spark.checkpoint.dir`` that this application makes, and removes when it ends."""
    context = spark.sparkContext
    root = spark.conf.get("spark.checkpoint.dir", None) or context.getCheckpointDir()
    key = (context.applicationId, root)
    with _lock:
        if key not in _application_folders:
            _application_folders[key] = FileSystem(spark).temporary_folder(
                root or _get_default_root(spark), "citeflow-"
            )
    return _application_folders[key]


def new_scratch_path(spark: SparkSession, prefix: str) -> str:
    """Return a unique path in scratch space."""
    return f"{_get_application_folder(spark)}/{prefix}-{generate_unique_name()}"


def scratch_folder(spark: SparkSession, prefix: str) -> AbstractContextManager[str]:
    """Return a context manager for a temporary scratch folder that is deleted on exit."""
    return FileSystem(spark).work_folder(_get_application_folder(spark), f"{prefix}-")


@contextmanager
def scratch_generations(spark: SparkSession, prefix: str) -> Iterator[Iterator[str]]:
    """Provide a scratch folder per loop iteration. Only the latest two are retained, and both are deleted on exit."""
    with ExitStack() as even_stack, ExitStack() as odd_stack:

        def rotate_folder(stack: ExitStack) -> str:
            stack.close()
            return stack.enter_context(scratch_folder(spark, prefix))

        yield map(rotate_folder, cycle([even_stack, odd_stack]))


def materialize(rows: DataFrame, path: str | None = None) -> DataFrame:
    """Write a DataFrame to Parquet and read it back, so that it is computed only once.

    Spark then has accurate size statistics and broadcasts the result only if it is small.
    """
    path = path or new_scratch_path(rows.sparkSession, "table")
    rows.write.option("parquet.block.size", ROW_GROUP_BYTES).parquet(path)
    return rows.sparkSession.read.schema(rows.schema).parquet(path)


def materialize_with_metrics(
    rows: DataFrame, path: str | None = None, /, **metrics: Column
) -> tuple[DataFrame, dict[str, Any]]:
    """Materialize a DataFrame and collect aggregate metrics during the write, e.g. for a convergence check."""
    observation = Observation()
    materialized_df = materialize(
        rows.observe(
            observation, *[expr.alias(name) for name, expr in metrics.items()]
        ),
        path,
    )
    return materialized_df, observation.get
