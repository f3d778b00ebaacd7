"""Test quotient filters against plain counters, and collocation mining against a brute-force reference."""

from collections import Counter

import numpy as np
import pytest

from citeflow.llm import collocations
from citeflow.llm.collocations import mine_collocations, rank_collocations
from citeflow.llm.quotient_filter import (
    KeyShape,
    QuotientFilter,
    sum_counts_by_key,
    merge_filter_entries,
    build_filters_by_prefix,
)
from citeflow.session import create_local_df
from tests.llm.brute_force import compute_collocation_rows
from tests.llm.corpora import (
    documents,
    make_edge_case_documents,
    generate_text,
    with_clashing_columns,
)
from tests.support.compare import assert_rows_equal
from tests.support.faults import losing_shuffles


@pytest.mark.parametrize(
    "n_words, n_ids",
    [(2, 3), (2, 2**32), (3, 70_000), (4, 2**16), (5, 2**21), (5, 2**40)],
)
@pytest.mark.parametrize("prefix_bits", [0, 5])
def test_filters_preserve_counts_when_partitioned_serialized_and_merged(
    n_words, n_ids, prefix_bits
):
    rng, shape, expected, filters = (
        np.random.default_rng(0),
        KeyShape(n_words, n_ids),
        Counter(),
        [],
    )
    ngrams = np.hstack(
        [rng.integers(n_ids, size=(n_words, 3_000)), [[0, n_ids - 1]] * n_words]
    )
    for size in (0, 1, 2_000, 9_000):
        ids, counts = rng.choice(ngrams, size, axis=1), rng.choice(
            [1, 1, 2, 257, 1 << 45], size
        )
        for ngram, count in zip(ids.T.tolist(), counts.tolist(), strict=True):
            expected[tuple(ngram)] += count
        filters += build_filters_by_prefix(
            shape, *sum_counts_by_key(shape.permute(ids), counts), prefix_bits
        )

    keys, counts = merge_filter_entries(
        QuotientFilter.from_bytes(shape, qf.to_bytes()) for qf in filters
    )
    assert_rows_equal(
        zip(map(tuple, shape.restore(keys).T.tolist()), counts.tolist(), strict=True),
        expected.items(),
    )
    lookup_counts = sum(
        qf.counts_of(shape.permute(ngrams))
        for qf in build_filters_by_prefix(shape, keys, counts, prefix_bits)
    )
    assert lookup_counts.tolist() == [
        expected[tuple(ngram)] for ngram in ngrams.T.tolist()
    ]


def test_keys_with_same_first_limb_are_counted_separately():
    keys, counts = sum_counts_by_key(
        np.array([[7, 7, 3, 7, 7], [2, 1, 9, 2, 1]], np.uint64),
        np.array([1, 2, 4, 8, 16]),
    )
    assert (keys.tolist(), counts.tolist()) == ([[3, 7, 7], [9, 1, 2]], [4, 18, 9])


def test_filter_uses_fewer_bits_per_entry_than_raw_key():
    shape = KeyShape(2, 1 << 18)
    ids = np.random.default_rng(0).integers(1 << 18, size=(2, 100_000))
    qf = QuotientFilter.build(
        shape, *sum_counts_by_key(shape.permute(ids), np.ones(100_000, np.int64))
    )
    assert 8 * len(qf.to_bytes()) < 100_000 * (36 - 13)


@pytest.mark.parametrize("top, percent", [(2_000, 100), (7, 60)])
def test_multi_chunk_collocations_match_brute_force_under_shuffle_loss(
    spark, monkeypatch, top, percent
):
    common_phrases = [
        "New York City",
        "in new york",
        "À la\tCARTE du jour même",
        "ha ha ha ha ha ha ha",
        "a b c\x0bd e!f g",
    ]
    rows = [
        (
            [None, "und", "fr", ""][n % 4],
            f"{generate_text(n, 40, 30)} {common_phrases[n % 5]}; {generate_text(-n, 9)}",
        )
        for n in range(300)
    ]
    rows += [("odd", text) for _, text in make_edge_case_documents()] + [
        ("none", None),
        ("none", "..."),
    ]
    monkeypatch.setattr(collocations, "CHUNK_BYTES", 4_000)
    monkeypatch.setattr(collocations, "MERGE_BITS", 2)
    monkeypatch.setattr(collocations, "_RANKED_LISTS", 3)
    docs = with_clashing_columns(
        create_local_df(spark, rows, "lang string, text string")
    )
    with losing_shuffles(spark, every_seconds=1, times=5):
        actual = mine_collocations(
            docs, min_count=12, top=top, covered_percent=percent
        ).collect()
    assert_rows_equal(actual, compute_collocation_rows(rows, 5, 12, top, percent))


def test_scores_are_exact_beyond_64_bits_and_ties_use_first_split(spark):
    n, a = 10**17 + 3, 10**15 + 1
    counts = {
        "a": 3 * a + 1,
        "b": 7 * a,
        "c": 3 * a,
        "a b": 2 * a + 1,
        "b c": 2 * a,
        "a b c": a,
    }
    rows = [("en", phrase.split(), count, n) for phrase, count in counts.items()]
    ranked_df = rank_collocations(
        create_local_df(
            spark, rows, "lang string, words array<string>, f bigint, n bigint"
        )
    )
    expected = (
        "en",
        1,
        "a b c",
        a,
        3 * a + 1,
        2 * a,
        n,
        1000 * a * n // ((3 * a + 1) * 2 * a),
    )
    assert ranked_df.orderBy("rank").first() == expected


@pytest.mark.parametrize("rows", [[], [(1, None), (2, "too rare")]])
def test_returns_no_rows_without_frequent_phrases(spark, rows):
    assert mine_collocations(documents(spark, rows)).collect() == []
