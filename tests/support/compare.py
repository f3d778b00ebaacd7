"""Helpers for comparing results as multisets of rows."""

from __future__ import annotations

from collections.abc import Callable, Iterable

import pytest
from pyspark.sql import DataFrame

from citeflow.sql import get_equivalent_sql, prepend_citation_ctes

_SPARK_TYPES = {"INTEGER": "int", "VARCHAR": "string"}


def _to_spark_type(kind) -> str:
    if kind.id == "list":
        return f"array<{_to_spark_type(kind.child)}>"
    if kind.id == "struct":
        return (
            "struct<"
            + ",".join(
                f"{name}:{_to_spark_type(child)}" for name, child in kind.children
            )
            + ">"
        )
    return _SPARK_TYPES.get(str(kind), str(kind).lower())


def _structs_to_tuples(value):
    """Recursively convert the structs in a value to tuples."""
    if isinstance(value, dict | tuple):
        return tuple(
            map(
                _structs_to_tuples, value.values() if isinstance(value, dict) else value
            )
        )
    return list(map(_structs_to_tuples, value)) if isinstance(value, list) else value


def _row_sort_key(row: tuple) -> tuple:
    return repr([value for value in row if not isinstance(value, float)]), repr(row)


def collect_sorted_rows(result: DataFrame | Iterable) -> list[tuple]:
    """Collect the rows as tuples, sorted deterministically by value."""
    return sorted(
        map(tuple, result.collect() if isinstance(result, DataFrame) else result),
        key=_row_sort_key,
    )


def assert_rows_equal(
    actual: DataFrame | Iterable, expected: DataFrame | Iterable
) -> None:
    """Assert that the rows match in any order. The float tolerance only allows for differences in summation order."""
    actual = collect_sorted_rows(actual)
    expected = collect_sorted_rows(expected)
    for actual_row, expected_row in zip(actual, expected, strict=False):
        approx_row = tuple(
            pytest.approx(value, rel=1e-9) if isinstance(value, float) else value
            for value in expected_row
        )
        assert (
            actual_row == approx_row
        ), f"got {actual_row}, expected {expected_row} ({len(actual)} and {len(expected)} rows)"
    assert len(actual) == len(
        expected
    ), f"got {len(actual)} rows, expected {len(expected)}"


def assert_matches_sql(query: Callable, spark, data_dir: str, duck) -> None:
    """Assert that a query returns the same schema and rows as its equivalent SQL in DuckDB."""
    actual_df = query(spark, data_dir)
    expected = duck.sql(get_equivalent_sql(query))
    types = map(_to_spark_type, expected.types)
    assert actual_df.dtypes == list(
        zip(expected.columns, types, strict=True)
    ), f"{actual_df.dtypes} against {expected.types}"
    assert_rows_equal(
        _structs_to_tuples(actual_df.collect()), _structs_to_tuples(expected.fetchall())
    )


def run_reference_sql(duck, statement: str) -> list[tuple]:
    """Run a SQL statement in DuckDB with the shared CTEs for current rows and citations available."""
    return duck.sql(prepend_citation_ctes(statement)).fetchall()
