"""Test the block-max index against brute-force dot products, and toxicity scoring on texts with synthetic insults."""

import math
from collections import Counter

import numpy as np
import pytest

from citeflow.llm.block_max import BLOCK_EXAMPLES, BlockMaxIndex
from citeflow.llm.toxicity import fit_toxicity_model, score_toxicity
from citeflow.session import create_local_df
from tests.llm.corpora import (
    documents,
    make_edge_case_documents,
    preserves_input_columns,
    generate_text,
)


@pytest.mark.parametrize("k", [10, 7_000])
def test_neighbours_are_exact_and_most_blocks_are_skipped(k):
    rng = np.random.default_rng(0)
    # Six clusters of vectors, each with ten frequent terms. Integer weights make sums exact and ties common.
    term_probs = np.where(
        np.arange(6_000)[:, None] % 6 == np.arange(100) // 10,
        0.7,
        (np.arange(100) >= 60) * 0.03,
    )
    vectors = (
        rng.integers(1, 9, (6_000, 100)) * (rng.random((6_000, 100)) < term_probs) * 1.0
    )
    rows, terms = np.nonzero(vectors)
    offsets = np.searchsorted(rows, np.arange(6_001))
    index = BlockMaxIndex(offsets, terms, vectors[rows, terms], 101)
    neighbours, scores, n_blocks = index.nearest(
        offsets[:501], terms, vectors[rows, terms], k
    )
    for dot_products, query_neighbours, query_scores in zip(
        vectors[:500] @ vectors.T, neighbours, scores, strict=True
    ):
        expected = np.argsort(-dot_products, kind="stable")[
            : min(k, np.count_nonzero(dot_products))
        ]
        assert query_neighbours[query_scores > 0].tolist() == expected.tolist()
        assert (
            query_scores[query_scores > 0].tolist() == dot_products[expected].tolist()
        )
    assert 0 < n_blocks.mean() < 0.3 * 6_000 / BLOCK_EXAMPLES


def make_toxic_text(seed: int, n_words: int = 100) -> str:
    return f"{generate_text(seed, n_words)} {['“Grobble”!', f'blugz{generate_text(seed, 1)}'][seed % 2]} {generate_text(-seed, n_words)}"


@pytest.fixture(scope="module")
def labelled(spark):
    texts = {
        doc_id: (
            make_toxic_text(doc_id) if doc_id % 5 == 0 else generate_text(doc_id, 200)
        )
        for doc_id in range(100, 400)
    }
    labels = [(doc_id, int(doc_id % 5 == 0)) for doc_id in texts]
    labels += [
        (None, 1),
        (101, None),
        (100, 0),
        (100, 1),
        (1, 0),
        (2, 0),
        (4, 0),
        (999, 1),
    ]
    return documents(
        spark, [*texts.items(), *make_edge_case_documents()]
    ), create_local_df(spark, labels, "doc_id bigint, toxic int")


def test_scores_unseen_texts_with_evidence(spark, labelled):
    toxic_texts = {1000: make_toxic_text(1000), 1002: "you GROBBLE fellow"}
    rows = [
        *toxic_texts.items(),
        (1004, generate_text(1004, 200)),
        (1006, make_toxic_text(1006, 40_000)),
        *make_edge_case_documents(),
    ]
    result_df = score_toxicity(
        documents(spark, rows), fit_toxicity_model(*labelled), n_evidence=7
    )
    actual = result_df.collect()
    known_words = set(generate_text(101, 200).split())
    assert len(actual) == len(rows)
    for row in actual:
        assert 0 < row.score < 1 and row.predicted == (row.score >= 0.7)
        if row.doc_id in toxic_texts:
            assert row.predicted == 1 and all(
                0 < neighbour.cosine < 1.001 for neighbour in row.evidence
            )
        elif row.doc_id != 1006:
            assert row.predicted == 0
        if known_words & set((row.text or "").lower().split()):
            assert len(row.evidence) == 7
        assert row.text or not row.evidence
    assert preserves_input_columns(result_df, ("score", "evidence"))


def test_neighbours_votes_and_scores_match_brute_force(spark):
    texts = [
        generate_text(n, 30 + n % 7, 50_000) + " grobble" * (n % 4 == 0)
        for n in range(420)
    ]
    labels = [n % 4 == 0 and n % 24 > 0 or n % 50 == 1 for n in range(400)]
    vocabulary = {word for text in texts[:400] for word in text.split()}
    non_toxic_doc_freq = Counter(
        word
        for text, is_toxic in zip(texts, labels, strict=False)
        if not is_toxic
        for word in set(text.split())
    )

    def compute_tfidf(text: str) -> dict[str, float]:
        idf = {
            word: math.log((labels.count(False) + 1) / (non_toxic_doc_freq[word] + 0.5))
            for word in vocabulary & set(text.split())
        }
        weights = {
            word: (1 + math.log(text.split().count(word))) * idf[word] for word in idf
        }
        return {
            word: weight / math.hypot(*weights.values())
            for word, weight in weights.items()
        }

    vectors = list(map(compute_tfidf, texts))
    prior = (sum(labels) + 0.5) / 401
    neighbours = []
    features = []
    for query_id, query in enumerate(vectors):
        cosines = {
            n: sum(query[word] * vectors[n].get(word, 0) for word in query)
            for n in range(400)
            if n != query_id
        }
        neighbours.append(sorted(cosines.items(), key=lambda pair: -pair[1]))
        votes = [
            [
                sum(c for n, c in neighbours[-1][:k] if labels[n] == label)
                for label in (1, 0)
            ]
            for k in (256, 64, 16, 4)
        ]
        log_odds = [
            math.log((positive + 0.1 * prior) / (negative + 0.1 * (1 - prior)))
            for positive, negative in votes
        ]
        log_odds_ratios = np.subtract(log_odds, math.log(prior / (1 - prior)))
        features.append(
            np.array([1, *log_odds_ratios])
            * math.sqrt(sum(c > 0 for _, c in neighbours[-1][:256]) / 256)
        )

    docs_df = documents(spark, list(enumerate(texts)))
    model = fit_toxicity_model(
        docs_df,
        create_local_df(spark, enumerate(map(int, labels)), "doc_id bigint, toxic int"),
    )
    scores = 1 / (
        1 + (1 - prior) / prior * np.exp(-np.dot(features, model.calibration))
    )
    mean_squares = np.square([*features[:400], [1] * 5]).mean(axis=0)
    gradient = (
        np.dot(labels - scores[:400], features[:400])
        - 0.1 * mean_squares * model.calibration
    )
    assert (
        np.abs(gradient).max() < 1e-3
    ), "no other calibration makes the labels likelier"
    for row in score_toxicity(docs_df.filter("doc_id >= 400"), model).collect():
        assert row.score == pytest.approx(scores[row.doc_id], rel=1e-4)
        assert row.evidence == [
            (n, pytest.approx(c, abs=1e-6), labels[n])
            for n, c in neighbours[row.doc_id][:15]
        ]


def test_detects_single_insult_in_long_text_from_few_examples(spark):
    rows = [
        (n, generate_text(5_000 + n, 150, 50_000) + " grobble" * (n % 8 == 0))
        for n in range(896)
    ]
    labels_df = create_local_df(
        spark, [(n, int(n % 8 == 0)) for n in range(96)], "doc_id bigint, toxic int"
    )
    scored_df = score_toxicity(
        documents(spark, rows[96:]),
        fit_toxicity_model(documents(spark, rows), labels_df),
    )
    confusion = Counter(
        (doc_id % 8 == 0, predicted)
        for doc_id, predicted in scored_df.select("doc_id", "predicted").collect()
    )
    assert confusion[True, 1] >= 95 and confusion[False, 1] <= 7


def test_training_sample_respects_example_and_byte_limits(labelled):
    assert len(fit_toxicity_model(*labelled, max_examples=20).toxic) == 20
    assert 0 < len(fit_toxicity_model(*labelled, max_bytes=10_000).toxic) < 15


def test_predicts_non_toxic_without_labels(spark, labelled):
    model = fit_toxicity_model(labelled[0], labelled[1].limit(0))
    assert score_toxicity(documents(spark, [(1, "text")]), model).select(
        "score", "predicted"
    ).first() == (0.5, 0)
