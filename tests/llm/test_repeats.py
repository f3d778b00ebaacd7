"""Test suffix sorting against Python's sort, and substring deduplication against brute-force window counts."""

import random

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from citeflow.llm import repeats, suffix_array
from citeflow.llm.repeats import remove_repeats
from citeflow.llm.suffix_array import COVER, PERIOD, SuffixSorter
from tests.llm.brute_force import find_repeated_spans
from tests.llm.corpora import (
    documents,
    make_edge_case_documents,
    preserves_input_columns,
    generate_text,
)
from tests.support.compare import assert_rows_equal


def test_difference_cover_is_complete():
    assert {(a - b) % PERIOD for a in COVER for b in COVER} == set(range(PERIOD))


@settings(deadline=None, max_examples=60)
@given(
    st.lists(
        st.tuples(
            st.sampled_from([b"a", b"ab", b"\0", b"\xff\0", b"abcde"]),
            st.integers(1, 150),
        ),
        min_size=1,
    )
)
def test_sorts_suffixes_with_long_common_prefixes(runs):
    text = b"".join(pattern * count for pattern, count in runs)
    with pytest.MonkeyPatch.context() as patch:
        patch.setattr(suffix_array, "BUCKET_SUFFIXES", 100)
        buckets = list(
            SuffixSorter(np.frombuffer(text, np.uint8)).buckets(np.arange(len(text)))
        )
    assert np.concatenate(buckets).tolist() == sorted(
        range(len(text)), key=lambda start: text[start:]
    )


def make_shared_passage_documents(min_length: int) -> list[tuple]:
    """Build documents with repeats near the length threshold, a frequent passage, overlaps and a cross-boundary match."""
    letters = "".join(random.Random(min_length).choices("abcdefghij", k=4 * min_length))
    texts = [f"{n}{letters[: min_length - 1]}{n}" for n in range(2)]
    texts += [f"{n}{letters[min_length : 2 * min_length]}{n}" for n in range(2)]
    texts += [
        f"{generate_text(n, 40)}{'éè'[n % 2]}{generate_text(99, 70)}{'éè'[n % 2]}{generate_text(-n - 500, 40)}"
        for n in range(10, 50)
    ]
    passage = letters[2 * min_length : 3 * min_length]
    texts += [
        passage,
        passage[: min_length // 2],
        passage[min_length // 2 :],
        "z" * min_length,
        "y" * (min_length + 1),
        generate_text(7, 90) * 2,
    ]
    return list(enumerate(texts, start=100))


@pytest.mark.parametrize("length", [200, 13])
def test_removes_exactly_the_repeated_bytes(spark, monkeypatch, length):
    monkeypatch.setattr(repeats, "ROUTE_PIECES", 6)
    rows = make_shared_passage_documents(length) + make_edge_case_documents()
    result_df = remove_repeats(documents(spark, rows), length)
    actual = result_df.select(
        "doc_id", "text", "spans", "n_removed", "kept_bytes", "kept_text"
    ).collect()
    expected = zip(
        rows, find_repeated_spans([text for _, text in rows], length), strict=True
    )
    assert_rows_equal(
        [(row.doc_id, list(map(tuple, row.spans)), row.kept_bytes) for row in actual],
        [(doc_id, spans, kept_bytes) for (doc_id, _), (spans, kept_bytes) in expected],
    )
    for row in actual:
        assert row.n_removed == len((row.text or "").encode()) - len(row.kept_bytes)
        assert (
            row.kept_text == row.text
            if not row.spans
            else len(row.kept_text.encode()) <= len(row.kept_bytes)
        )
    assert preserves_input_columns(result_df, ("spans",))
