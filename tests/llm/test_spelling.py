"""Test spelling groups against an all-pairs comparison. The words are synthetic and intentionally misspelled."""

import random

import pytest

from citeflow.llm import spelling
from citeflow.llm.spelling import group_spellings, extract_words, find_single_edit_pairs
from citeflow.session import create_local_df
from tests.llm.brute_force import compute_spelling_rows
from tests.llm.corpora import documents, with_clashing_columns
from tests.support.compare import assert_rows_equal
from tests.support.faults import losing_shuffles


def occurrences(spark, words: list):
    df = create_local_df(
        spark,
        [(word, "other", "other") for word in words],
        "word string, n string, form string",
    )
    return with_clashing_columns(df)


def test_dense_vocabulary_matches_brute_force_under_executor_loss(spark):
    rng = random.Random(0)
    vocabulary = [
        "".join(rng.choices("abé:🙂", [5, 5, 2, 1, 1], k=rng.randrange(1, 10)))
        for _ in range(900)
    ]
    words = [
        word for word in vocabulary for _ in range(rng.choice([1, 2, 2, 5, 11]))
    ] + [None, ""] * 3
    with losing_shuffles(spark, every_seconds=1, times=5):
        grouped_df = group_spellings(
            occurrences(spark, words), min_length=1, min_count=2, min_ratio=2
        )
    assert_rows_equal(grouped_df, compute_spelling_rows(words, 1, 2, 2))


def test_grouping_handles_ties_thresholds_and_chains(spark):
    counts = {
        "colour": 625,
        "colours": 125,
        "colourss": 25,
        "cholourss": 5,
        "colou": 9_000,
        "colouxr": 4,
    }
    counts |= {
        "market": 5,
        "marker": 25,
        "markér": 25,
        "garden": 5,
        "warden": 24,
        "gadren": 5,
    }
    grouped_df = group_spellings(
        occurrences(spark, [word for word, n in counts.items() for _ in range(n)])
    )
    expected = [
        ("colour", None, "colour", 625, 1, None),
        ("colours", "colour", "colour", 125, 2, 625),
        ("colourss", "colours", "colour", 25, 2, 125),
        ("cholourss", "colourss", "colour", 5, 1, 25),
        ("market", "marker", "marker", 5, 1, 25),
        ("marker", None, "marker", 25, 2, None),
        ("markér", None, "markér", 25, 1, None),
        ("garden", None, "garden", 5, 1, None),
        ("warden", None, "warden", 24, 1, None),
        ("gadren", None, "gadren", 5, 0, None),
    ]
    assert_rows_equal(grouped_df, expected)


def test_very_long_words_need_few_iterations(spark, monkeypatch):
    word = "aé" * 100_000
    advance_calls = []
    original_advance = spelling._advance
    variants = [
        word[:-1],
        word[1:],
        word + "x",
        word[:150_001] + "x" + word[150_002:],
        "x" + word[1:],
        word + "yz",
    ]
    monkeypatch.setattr(
        spelling,
        "_advance",
        lambda *args: advance_calls.append(1) or original_advance(*args),
    )
    pairs_df = find_single_edit_pairs(
        create_local_df(spark, enumerate([word, *variants]), "n int, word string")
    )
    assert_rows_equal(
        pairs_df.filter("n < near_n").select("n", "near_n"),
        [(0, 1), (0, 2), (0, 3), (0, 4), (0, 5), (2, 5)],
    )
    assert len(advance_calls) <= 3


def test_extract_words_splits_on_non_letters(spark):
    docs_df = documents(
        spark, [(1, None), (2, ""), (None, "It's"), *[(3, "ÉCOLE×2 ΟΔΟΣ Straße")] * 2]
    )
    assert_rows_equal(
        extract_words(docs_df),
        [(None, "it"), (None, "s"), *[(3, "École×"), (3, "straße")] * 2],
    )
    assert_rows_equal(
        extract_words(docs_df, r"\p{L}", min_length=4),
        [(3, "École"), (3, "ΟΔΟΣ"), (3, "straße")] * 2,
    )


def test_empty_input_returns_no_groups(spark):
    assert group_spellings(extract_words(documents(spark, []))).collect() == []


def test_rejects_min_ratio_that_allows_cycles(spark):
    with pytest.raises(ValueError, match="circles"):
        group_spellings(occurrences(spark, []), min_ratio=1)
