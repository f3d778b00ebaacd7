"""Check that every query with a SQL equivalent returns the same rows as its reference SQL."""

from pathlib import Path

import pytest

from citeflow.analytics import queries as analytics
from citeflow.operators import queries as operators
from citeflow.plans import queries as plans
from citeflow.sources import queries as sources
from tests.support.compare import assert_matches_sql

QUERIES_WITH_SQL = [
    getattr(module, path.stem)
    for module in (sources, operators, plans, analytics)
    for path in sorted(Path(module.__file__).parent.glob("sql/*.sql"))
    if path.stem != "current_citations"
]


@pytest.mark.parametrize("query", QUERIES_WITH_SQL, ids=lambda query: query.__name__)
def test_query_matches_reference_sql(query, spark, data_dir, duck):
    assert_matches_sql(query, spark, data_dir, duck)
