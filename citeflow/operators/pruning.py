"""Build compact pushdown filters from key batches of any size, so Parquet scans can skip row groups and pages.

A filter matches every key in the batch but may admit false positives, so it must be followed by an exact join.
"""

from __future__ import annotations

import heapq
from itertools import pairwise

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr, floor, lit, log2, signum
from pyspark.sql.types import IntegralType

# Small key sets are pushed down as an IN list. Larger sets of integer keys are pushed down as a few ranges.
MAX_IN_LIST_SIZE = 200
MAX_PUSHDOWN_RANGES = 64

_CELLS_PER_DOUBLING = 256


def covering_ranges(
    batch: DataFrame, column: str, max_ranges: int = MAX_PUSHDOWN_RANGES
) -> list[tuple[int, int]]:
    """Return at most ``max_ranges`` ascending (min, max) ranges covering all non-null values of an integer column.

    Keys are binned on a logarithmic scale, so a large outlier does not reduce precision for the other keys. The full
    64-bit range spans fewer than 33,000 bins, so they can be collected to the driver and split at the widest gaps.
    """
    key = col(column).cast("double")
    bin_id = floor(signum(key) * log2(F.abs(key) + 1) * _CELLS_PER_DOUBLING)
    bin_bounds = (
        batch.select(column).dropna().groupBy(bin_id).agg(F.min(column), F.max(column))
    )
    bins = sorted((low, high) for _, low, high in bin_bounds.collect())
    gaps = {
        i: gap for i in range(1, len(bins)) if (gap := bins[i][0] - bins[i - 1][1] - 1)
    }
    split_points = sorted(
        {0, *heapq.nlargest(max_ranges - 1, gaps, key=gaps.get), len(bins)}
    )
    return [(bins[start][0], bins[end - 1][1]) for start, end in pairwise(split_points)]


def range_filter(batch: DataFrame, column: str) -> Column:
    """Build a predicate that checks whether ``column`` falls within any of the batch's ``covering_ranges``."""
    predicates = [
        f"`{column}` >= {low}L AND `{column}` <= {high}L"
        for low, high in covering_ranges(batch, column)
    ]
    return expr(" OR ".join(predicates) or "false")


def pushdown_filter(batch: DataFrame, column: str) -> Column:
    """Build the most selective filter for a materialized batch's keys. Large non-integer batches match all rows."""
    keys = [
        row[0]
        for row in batch.select(column).dropna().distinct().take(MAX_IN_LIST_SIZE + 1)
    ]
    if len(keys) <= MAX_IN_LIST_SIZE:
        return col(column).isin(keys)
    return (
        range_filter(batch, column)
        if isinstance(batch.schema[column].dataType, IntegralType)
        else lit(True)
    )
