"""Reference implementations of the queries in plain DuckDB SQL.

They favor clarity over scalability, and the tests check the Spark implementations against them. Each statement lives
in the ``sql`` directory next to its query and expects the tables to be registered as views with the same names.
"""

from __future__ import annotations

from collections.abc import Callable
from importlib.resources import files


def _read(package: str, name: str) -> str:
    return (files(package) / "sql" / f"{name}.sql").read_text(encoding="utf-8")


def prepend_citation_ctes(statement: str) -> str:
    """Prepend the shared CTEs for versions, current rows and citations to a statement."""
    return f"{_read('citeflow.operators', 'current_citations')}SELECT * FROM (\n{statement}\n)"


def get_equivalent_sql(query: Callable) -> str:
    """Return the SQL statement that produces the same rows as a query function."""
    return prepend_citation_ctes(
        _read(query.__module__.rpartition(".")[0], query.__name__)
    )
