"""Test quality metrics against a pure Python reference, and the label model on votes with known accuracies."""

import math
import random

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from citeflow.llm import quality
from citeflow.llm.quality import (
    METRIC_COLUMNS,
    RULES,
    LabelingRule,
    estimate_accuracies,
    fit_label_model,
    classify_quality,
)
from citeflow.session import create_local_df
from tests.llm.brute_force import text_measures
from tests.llm.corpora import (
    documents,
    make_edge_case_documents,
    preserves_input_columns,
    generate_text,
)
from tests.support.compare import assert_rows_equal

FRAGMENTS = ["a ", "b ", "a\n", "\n", " ", "\r", "é#", "🙂", "x" * 40]


@settings(deadline=None)
@given(st.lists(st.lists(st.sampled_from(FRAGMENTS)).map("".join), min_size=1))
def test_metrics_match_brute_force(texts):
    assert list(
        zip(*quality._compute_metrics(pa.array(texts))[:5], strict=True)
    ) == list(map(text_measures, texts))


def test_recovers_accuracies_without_labels():
    rng = np.random.default_rng(0)
    accuracies = np.array([0.95, 0.9, 0.8, 0.7, 0.55])
    true_labels = np.where(rng.random((50_000, 1)) < 0.75, 1, -1)
    votes = np.where(
        rng.random((50_000, 5)) < accuracies, true_labels, -true_labels
    ) * (rng.random((50_000, 5)) < 0.7)
    model = estimate_accuracies(
        RULES[:5], *np.unique(votes, axis=0, return_counts=True)
    )
    assert model.good_share == pytest.approx(0.75, abs=0.02)
    assert model.right_on_good == pytest.approx(accuracies, abs=0.02)
    assert model.right_on_bad == pytest.approx(accuracies, abs=0.03)


def test_rejects_low_quality_documents_despite_noisy_rule(spark):
    clean_texts = {
        100 + seed: generate_text(seed, 80 + seed, 50_000) for seed in range(90)
    }
    low_quality_texts = {
        300 + seed: generate_text(seed, 90, 50_000).replace(" ", "### ")
        for seed in range(20)
    }
    rows = [
        *clean_texts.items(),
        *low_quality_texts.items(),
        *make_edge_case_documents(),
    ]
    metrics_df = quality.add_quality_metrics(documents(spark, rows))
    result = classify_quality(
        metrics_df,
        fit_label_model(
            metrics_df, [*RULES, LabelingRule("coin", "n_words % 2", 0, 1)]
        ),
    )
    result_rows = result.drop("text").collect()

    expected = [(doc_id, *text_measures(text)) for doc_id, text in rows]
    assert_rows_equal(
        [
            [row[name] for name in ("doc_id", *METRIC_COLUMNS[:5])]
            for row in result_rows
        ],
        expected,
    )
    assert {
        tuple(row.objections) for row in result_rows if row.doc_id in clean_texts
    } == {(), ("coin",)}
    assert all(row.kept for row in result_rows if row.doc_id in clean_texts)
    assert not any(
        row.kept or row.base_failed
        for row in result_rows
        if row.doc_id in low_quality_texts
    )
    assert all(
        row.base_failed and not row.kept
        for row in result_rows
        if row.doc_id in (1, 2, 3, 6, 9)
    )
    assert preserves_input_columns(result, ("n_words", "kept"))


def test_posteriors_and_predictions_match_brute_force(spark):
    rng = random.Random(0)
    votes = [
        rng.choices([1, 0, -1], [2, 1, 6] if n % 4 == 0 else [7, 1, 1], k=4)
        for n in range(300)
    ]
    posteriors = [float(-1 not in row) for row in votes]
    for _ in range(300):
        likelihoods = []
        for label, weights in ((1, posteriors), (-1, [1 - p for p in posteriors])):
            votes_by_rule = [
                [(row[n], w) for row, w in zip(votes, weights, strict=True) if row[n]]
                for n in range(4)
            ]
            accuracies = [
                (sum(w for vote, w in rule_votes if vote == label) + 4)
                / (sum(w for _, w in rule_votes) + 5)
                for rule_votes in votes_by_rule
            ]
            vote_probs = [
                {label: accuracy, 0: 1, -label: 1 - accuracy} for accuracy in accuracies
            ]
            class_weight = sum(weights) + (4 if label == 1 else 1)
            likelihoods.append(
                [
                    class_weight * math.prod(map(dict.get, vote_probs, row))
                    for row in votes
                ]
            )
        posteriors = [
            good_likelihood / (good_likelihood + bad_likelihood)
            for good_likelihood, bad_likelihood in zip(*likelihoods, strict=True)
        ]

    rows = [(n, row, 45 + n % 20, n % 33) for n, row in enumerate(votes)]
    metrics_df = create_local_df(
        spark, rows, "doc_id int, votes array<int>, n_words int, n_repeat_words int"
    )
    rules = [LabelingRule(f"rule{n}", f"-votes[{n}]", -1, 1) for n in range(4)]
    for row in classify_quality(
        metrics_df, fit_label_model(metrics_df, rules)
    ).collect():
        assert row.p_good == pytest.approx(posteriors[row.doc_id], abs=1e-4)
        assert row.kept == (
            row.n_words >= 50
            and 2 * row.n_repeat_words <= row.n_words
            and posteriors[row.doc_id] >= 0.5
        )


def test_raises_on_non_convergence(monkeypatch):
    monkeypatch.setattr(quality, "MAX_ITERATIONS", 1)
    with pytest.raises(ArithmeticError):
        estimate_accuracies(RULES[:2], np.array([[1, -1], [1, 1]]), np.array([5, 9]))
