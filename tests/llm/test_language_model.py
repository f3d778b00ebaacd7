"""Test the sharded n-gram model against an in-memory reference implementation."""

import math
import tracemalloc
from collections import Counter

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark import TaskContext
from pyspark.sql.functions import col, lit

from citeflow.llm import language_model, parcels
from citeflow.llm.array_files import map_arrays, write_arrays
from citeflow.llm.frames import stored
from citeflow.llm.language_model import load_model, score_documents, train_and_score
from citeflow.llm.trie import (
    CODE_TO_PROBABILITY,
    EliasFanoSequence,
    Trie,
    build_trie,
    encode_elias_fano,
    quantise,
)
from tests.llm.brute_force import lowercase_words, compute_unigram_scores
from tests.llm.corpora import documents, make_edge_case_documents, generate_text
from tests.support.compare import assert_rows_equal, collect_sorted_rows
from tests.support.faults import losing_shuffles


@settings(deadline=None)
@given(
    st.lists(st.one_of(st.integers(0, 20), st.integers(0, 2**50)), min_size=1).map(
        sorted
    )
)
def test_elias_fano_access_and_successor(values):
    values = np.array(values)
    sequence = EliasFanoSequence(encode_elias_fano(values))
    queries = np.concatenate([values, values + 1, values // 2, [2**55]])
    assert sequence.get(np.arange(len(values))).tolist() == values.tolist()
    assert (
        sequence.successor(queries).tolist()
        == np.searchsorted(values, queries).tolist()
    )


def test_elias_fano_overhead_is_about_two_bits_per_value():
    assert 8 * len(encode_elias_fano(np.arange(100_000) * 256)) < 100_000 * (8 + 2.1)


def test_elias_fano_sparse_and_dense_access_on_long_sequence():
    rng = np.random.default_rng(0)
    values = np.cumsum(
        rng.choice([0, 1, 9, 70_000], 20_480, p=[0.3, 0.4, 0.299, 0.001])
    )
    sequence = EliasFanoSequence(encode_elias_fano(values))
    for indices in (
        np.arange(0),
        np.array([20_479, 1_024, 5_000, 1_023]),
        rng.permutation(20_480),
    ):
        assert sequence.get(indices).tolist() == values[indices].tolist()
        assert (
            sequence.successor(values[indices] + 1).tolist()
            == np.searchsorted(values, values[indices] + 1).tolist()
        )


def test_memory_mapped_trie_is_searched_without_copying(tmp_path):
    ngrams = np.unique(np.random.default_rng(0).integers(1, 900, (3, 300_000)), axis=1)
    path = tmp_path / "trie"
    write_arrays(
        path.as_uri(),
        build_trie(
            list(ngrams), np.full(ngrams.shape[1], 1e3), np.full(ngrams.shape[1], 2)
        ),
    )
    tracemalloc.start()
    codes = Trie(map_arrays(path.as_uri()), 3).look_up(list(ngrams[:, 150_000:150_001]))
    peak_bytes = tracemalloc.get_traced_memory()[1]
    tracemalloc.stop()
    assert CODE_TO_PROBABILITY[codes].all() and peak_bytes < path.stat().st_size / 10


class ReferenceModel:
    """Direct implementation of the documented smoothing formulas, with optional quantisation of stored values."""

    def __init__(self, texts: list[str | None], order: int, rounded: bool):
        self.order = order
        self.counts = Counter()
        self.followers = Counter()
        self.store = (
            (
                lambda value: (
                    CODE_TO_PROBABILITY[quantise(np.float64(value))] if value else 0
                )
            )
            if rounded
            else float
        )
        for text in texts:
            tokens = [None, *lowercase_words(text), None]
            for end in range(2, len(tokens) + 1):
                self.counts.update(
                    tuple(tokens[end - size : end])
                    for size in range(1, min(order, end) + 1)
                )
        self.followers.update(ngram[:-1] for ngram in self.counts)
        self.total = sum(
            count for ngram, count in self.counts.items() if len(ngram) == 1
        )

    def probability(self, ngram: tuple) -> float:
        probability = (self.counts[ngram[-1:]] + 1) / (
            self.total + self.followers[()] + 1
        )
        context_count = self.counts[ngram[-2:-1]]
        prior = 10 * max(context_count, 1) ** 0.75
        probability = (
            self.store(self.counts[ngram[-2:]] / (context_count + prior))
            + prior / (context_count + prior) * probability
        )
        for size in range(3, len(ngram) + 1):
            if context_count := self.counts[ngram[-size:-1]]:
                discounted_prob = max(self.counts[ngram[-size:]] - 1, 0) / context_count
                backoff = self.followers[ngram[-size:-1]] / context_count
                probability = (
                    self.store(discounted_prob) + self.store(backoff) * probability
                )
        return probability

    def score(self, text: str | None) -> float:
        tokens = [None, *lowercase_words(text), None]
        ngrams = (
            tuple(tokens[max(end - self.order, 0) : end])
            for end in range(2, len(tokens) + 1)
        )
        return sum(math.log10(min(self.probability(ngram), 1)) for ngram in ngrams)


def test_smoothed_probabilities_sum_to_one():
    model = ReferenceModel(
        [generate_text(seed, 200, vocabulary=12) for seed in range(5)], 3, rounded=False
    )
    vocabulary = [ngram[0] for ngram in model.counts if len(ngram) == 1] + ["unknown"]
    for context in [
        (None,),
        tuple(vocabulary[:2]),
        ("unknown", vocabulary[0]),
        (vocabulary[0], "unknown"),
    ]:
        assert sum(
            model.probability((*context, word)) for word in vocabulary
        ) == pytest.approx(1)


@pytest.mark.parametrize("order", [2, 3, 4])
def test_scores_match_reference_model(spark, tmp_path, monkeypatch, order):
    monkeypatch.setattr(language_model, "CHUNK_BYTES", 5_000)
    monkeypatch.setattr(parcels, "_TALLIED_AT_ONCE", 100)
    rows = make_edge_case_documents() + [
        (100 + seed, generate_text(seed % 40, 120, vocabulary=60)) for seed in range(60)
    ]
    docs = documents(spark, rows)
    texts = [text for _, text in rows]
    training_texts = [
        text for doc_id, text in rows if doc_id is not None and doc_id % 3
    ]
    with losing_shuffles(spark, every_seconds=1, times=5 * (order == 3)):
        model, scores = train_and_score(
            docs, col("doc_id") % 3 != 0, f"{tmp_path}/model", order
        )

    unigram_df = scores.select(
        "doc_id", "n_tokens", "n_known", lit(model.n_tokens), "base_score"
    )
    assert_rows_equal(
        unigram_df,
        [
            (row[0], *metrics)
            for row, metrics in zip(
                rows, compute_unigram_scores(training_texts, texts), strict=True
            )
        ],
    )
    reference_model = ReferenceModel(training_texts, order, rounded=True)
    expected = collect_sorted_rows(
        (doc_id, len(lowercase_words(text)) + 1, reference_model.score(text))
        for doc_id, text in rows
    )
    actual = collect_sorted_rows(scores.select("doc_id", "n_tokens", "score"))
    # Intermediate rounding of a denominator occasionally shifts a value to the adjacent quantisation code.
    assert [row[-1] for row in actual] == pytest.approx(
        [row[-1] for row in expected], rel=2e-3, abs=0.06
    )
    if order == 2:
        assert_rows_equal(
            score_documents(docs, load_model(spark, f"{tmp_path}/model")),
            scores.drop("training"),
        )


def test_joins_each_chunk_to_lookup_results_in_separate_task(spark):
    skewed_df = spark.range(40, numPartitions=4).filter("id < 7 OR id >= 37")
    chunks = language_model._store_with_chunk_ids(skewed_df, stored)
    lookup_results_df = chunks.selectExpr(
        "chunk", "explode(array(1, 0)) AS shard"
    ).withColumn("records", lit(b"x"))

    def record_task_id(chunk, lookup_results):
        task_context = TaskContext.get()
        return (
            chunk["chunk"],
            [len(lookup_results)],
            [f"{task_context.stageId()}.{task_context.partitionId()}"],
        )

    joined_df = language_model._join_lookup_results(
        chunks,
        lookup_results_df,
        record_task_id,
        "chunk int, n int, task string",
        stored,
    )
    assert_rows_equal(joined_df.drop("task"), [(chunk_id, 2) for chunk_id in range(10)])
    assert joined_df.select("task").distinct().count() == 10
