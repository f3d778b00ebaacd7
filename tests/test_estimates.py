"""Test that approximate aggregations stay within their error bounds of the exact values."""

from citeflow.analytics import queries
from tests.support.compare import run_reference_sql


def is_close(estimate: int, exact: int) -> bool:
    return abs(estimate - exact) <= max(2, 0.05 * exact)


def test_approx_authors_per_journal(spark, data_dir, duck):
    exact = run_reference_sql(
        duck,
        """SELECT journal, count(DISTINCT pmid), count(DISTINCT author)
        FROM citations JOIN authorships USING (pmid) WHERE journal <> '' GROUP BY journal""",
    )
    estimated = queries.approx_authors_per_journal(spark, data_dir).collect()
    for row, (journal, n_citations, n_authors) in zip(
        sorted(estimated), sorted(exact), strict=True
    ):
        assert (row.journal, row.n_citations) == (journal, n_citations)
        assert is_close(row.approx_authors, n_authors)


def test_approx_citation_growth(spark, data_dir, duck):
    sections = run_reference_sql(
        duck,
        "SELECT section_no, list(pmid) FROM staged_ids WHERE pmid IS NOT NULL GROUP BY section_no",
    )
    estimated = queries.approx_citation_growth(spark, data_dir).collect()
    seen_pmids = set()
    for row, (section, pmids) in zip(sorted(estimated), sorted(sections), strict=True):
        seen_pmids.update(pmids)
        assert (row.section_no, row.n_records) == (section, len(pmids))
        assert is_close(row.approx_in_section, len(set(pmids)))
        assert is_close(row.approx_so_far, len(seen_pmids))


def test_approx_abstract_lengths(spark, data_dir, duck):
    lengths_by_year = dict(
        run_reference_sql(
            duck,
            "SELECT pub_year, list(length(abstract)) FROM citations WHERE abstract <> '' GROUP BY 1",
        )
    )
    estimated = queries.approx_abstract_lengths(spark, data_dir).collect()
    assert len(estimated) == len(lengths_by_year)
    for row in estimated:
        lengths = lengths_by_year[row.pub_year]
        assert (row.n_abstracts, row.max_length) == (len(lengths), max(lengths))
        for quantile, value in ((0.5, row.p50), (0.9, row.p90), (0.99, row.p99)):
            assert value in lengths
            assert (
                sum(length <= value for length in lengths)
                >= (quantile - 0.01) * len(lengths) - 1
            )
            assert (
                sum(length < value for length in lengths)
                <= (quantile + 0.01) * len(lengths) + 1
            )
