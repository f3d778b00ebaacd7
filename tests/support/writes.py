"""Inspect a job's intermediate DataFrames at write time, while their inputs still exist."""

from __future__ import annotations

from collections.abc import Callable, Iterator
from contextlib import contextmanager
from unittest import mock

from pyspark.sql import DataFrame, DataFrameWriter


@contextmanager
def watching_writes(
    probe: Callable[[DataFrame], object], *columns: str
) -> Iterator[list]:
    """Intercept Parquet writes and collect the result of ``probe`` for each DataFrame that has all ``columns``."""
    results = []
    original_parquet = DataFrameWriter.parquet

    def patched_parquet(writer, *args, **kwargs):
        if set(columns) <= set(writer._df.columns):
            results.append(probe(writer._df))
        return original_parquet(writer, *args, **kwargs)

    with mock.patch.object(DataFrameWriter, "parquet", patched_parquet):
        yield results


def get_final_plan(rows: DataFrame) -> str:
    """Execute the DataFrame and return its final physical plan after adaptive query execution (AQE)."""
    rows.collect()
    return (
        rows._jdf.queryExecution()
        .executedPlan()
        .toString()
        .split("== Initial Plan ==")[0]
    )


def n_broadcasts(rows: DataFrame) -> int:
    return get_final_plan(rows).count("BroadcastExchange")
