"""Tests for the ML models: output shape on any dataset, and held-out accuracy given enough training data."""

from collections import Counter, defaultdict
from math import comb

import numpy as np
import pytest

from citeflow.learning import queries
from citeflow.learning.classifier import TRIAL_REPORT, classify_trial_reports
from citeflow.learning.examples import PRIOR_WORD, read_metrics, tokenize_texts
from citeflow.learning.suggester import suggest_journals, train_suggester
from citeflow.learning.topics import (
    assign_topics,
    cluster_abstract_topics,
    read_topic_words,
)
from citeflow.session import create_local_df
from tests.support.builders import build_corpus
from tests.support.compare import run_reference_sql, assert_rows_equal

LABEL_QUERIES = {
    "suggest_headings": "SELECT pmid, list(mesh) FROM headings GROUP BY pmid",
    "suggest_journals": "SELECT pmid, [journal] FROM citations WHERE journal <> ''",
}
MIN_GAIN = {"suggest_headings": 1.4, "suggest_journals": 2}


@pytest.fixture(scope="session")
def texts(duck) -> dict[int, tuple]:
    return {
        pmid: tuple(text)
        for pmid, *text in run_reference_sql(
            duck, "SELECT pmid, title, abstract FROM citations"
        )
    }


def split(texts: dict, labels: dict) -> tuple[set, set]:
    train_pmids = {pmid for pmid in texts if pmid in labels and pmid % 5}
    return train_pmids, set(texts) - train_pmids


def assert_same_text_same_prediction(texts: dict, predictions: dict) -> None:
    assert len(
        {(texts[pmid], prediction) for pmid, prediction in predictions.items()}
    ) == len({texts[pmid] for pmid in predictions})


def test_classifier_identifies_trial_reports(spark, data_dir, duck, texts, tmp_path):
    pub_types = dict(
        run_reference_sql(
            duck,
            "SELECT pmid, list(pub_type) FROM current_type WHERE pub_type <> '' GROUP BY pmid",
        )
    )
    train_pmids, target_pmids = split(texts, pub_types)
    rows = queries.classify_trial_reports(spark, data_dir, str(tmp_path)).collect()
    assert_rows_equal(
        [row[:2] for row in rows],
        [
            (p, TRIAL_REPORT in pub_types[p] if p in pub_types else None)
            for p in target_pmids
        ],
    )
    assert all(0 <= row.score <= 1 for row in rows)
    assert_same_text_same_prediction(texts, {row.pmid: row.score for row in rows})
    if len(train_pmids) >= 1_000:
        positive_scores, negative_scores = (
            [row.score for row in rows if row.is_trial is label]
            for label in (True, False)
        )
        auc = (
            1 + np.sign(np.subtract.outer(positive_scores, negative_scores)).mean()
        ) / 2
        assert auc > 0.85
        assert read_metrics(spark, str(tmp_path))["auc"] == pytest.approx(auc, abs=0.01)


def test_single_class_training_data_gives_constant_scores(spark, tmp_path):
    rows = [
        {"pmid": pmid, "title": f"word{pmid % 3}", "pub_type": TRIAL_REPORT}
        for pmid in range(20)
    ]
    scored_df = classify_trial_reports(
        build_corpus(spark, info=rows, types=rows), str(tmp_path)
    )
    assert [row.score for row in scored_df.collect()] == [0.5] * 4


@pytest.mark.parametrize("name", LABEL_QUERIES)
def test_suggestions_outperform_most_frequent_label_baseline(
    name, spark, data_dir, duck, texts, tmp_path
):
    labels = dict(run_reference_sql(duck, LABEL_QUERIES[name]))
    train_pmids, target_pmids = split(texts, labels)
    label_counts = Counter(label for pmid in train_pmids for label in labels[pmid])
    suggestions = defaultdict(tuple)
    for pmid, rank, label in sorted(
        getattr(queries, name)(spark, data_dir, str(tmp_path)).collect()
    ):
        assert (
            rank == len(suggestions[pmid]) + 1
            and label in label_counts
            and label not in suggestions[pmid]
        )
        suggestions[pmid] += (label,)
    assert {
        pmid: len(predicted) for pmid, predicted in suggestions.items()
    } == dict.fromkeys(target_pmids, min(5, len(label_counts)))
    assert_same_text_same_prediction(texts, suggestions)

    top_labels = sorted(label_counts, key=lambda label: (-label_counts[label], label))[
        :5
    ]
    hits = sum(
        label in suggestions[pmid]
        for pmid in target_pmids
        for label in labels.get(pmid, ())
    )
    baseline_hits = sum(
        label in top_labels for pmid in target_pmids for label in labels.get(pmid, ())
    )
    metrics = read_metrics(spark, str(tmp_path))
    assert (metrics["hits"], metrics["baseline_hits"]) == (hits, baseline_hits)
    assert len(train_pmids) < 1_000 or hits >= MIN_GAIN[name] * baseline_hits


def test_held_out_labels_do_not_leak_into_training(spark, tmp_path):
    rows = [
        {
            "pmid": pmid,
            "title": "same words",
            "journal": "Known" if pmid % 5 else "Held out",
        }
        for pmid in range(10)
    ]
    assert_rows_equal(
        suggest_journals(build_corpus(spark, info=rows), str(tmp_path)),
        [(0, 1, "Known"), (5, 1, "Known")],
    )


def test_topic_clusters_correlate_with_journals(spark, data_dir, duck, texts, tmp_path):
    journals = dict(
        run_reference_sql(
            duck, "SELECT pmid, journal FROM citations WHERE abstract <> ''"
        )
    )
    rows = queries.cluster_abstract_topics(spark, data_dir, str(tmp_path)).collect()
    topics = dict(rows)
    assert len(rows) == len(journals) and topics.keys() == journals.keys()
    assert set(topics.values()) <= set(range(20))
    assert_same_text_same_prediction(texts, topics)
    if len(rows) < 1_000:
        return

    def count_pairs(key_fn) -> int:
        return sum(
            comb(n, 2)
            for n in Counter(
                key_fn(pmid) for pmid in journals if journals[pmid]
            ).values()
        )

    cluster_sizes = Counter(topics.values())
    assert len(cluster_sizes) >= 15 and max(cluster_sizes.values()) <= 0.3 * len(rows)
    pairwise_precision = count_pairs(
        lambda pmid: (topics[pmid], journals[pmid])
    ) / count_pairs(topics.get)
    assert pairwise_precision >= 2.5 * count_pairs(journals.get) / count_pairs(
        lambda _: None
    )
    assert read_topic_words(spark, str(tmp_path)).count() == 200

    known_pmid = min(topics)
    new_text_df = create_local_df(
        spark,
        [(0, " ".join(filter(None, texts[known_pmid])))],
        "pmid bigint, text string",
    )
    assert_rows_equal(
        assign_topics(tokenize_texts(new_text_df), str(tmp_path)),
        [(0, topics[known_pmid])],
    )


def test_single_abstract_without_tokens_is_assigned_a_topic(spark, tmp_path):
    assert_rows_equal(
        cluster_abstract_topics(
            build_corpus(spark, info=[{"pmid": 1, "abstract": "?"}]), str(tmp_path)
        ),
        [(1, 0)],
    )


def test_topic_vocabulary_includes_rare_words(spark, tmp_path):
    common_text = " ".join(f"common{n}" for n in range(31_000))
    rare_texts = [
        " ".join(f"rare{group}x{n}" for n in range(100)) for group in range(2)
    ]
    rows = [
        {"pmid": pmid, "abstract": f"{common_text} {rare_texts[pmid % 2]} own{pmid}"}
        for pmid in range(6)
    ]
    topics = dict(
        cluster_abstract_topics(
            build_corpus(spark, info=rows), str(tmp_path), n_topics=4
        ).collect()
    )
    assert not {topics[pmid] for pmid in (0, 2, 4)} & {
        topics[pmid] for pmid in (1, 3, 5)
    }
    assert {"rare0", "rare1"} <= {
        row.word[:5] for row in read_topic_words(spark, str(tmp_path)).collect()
    }


def test_suggester_keeps_every_label_associated_with_a_word(spark):
    rows = [([PRIOR_WORD, "moss"], [f"L{n % 15}"]) for n in range(150)] + [
        ([PRIOR_WORD], ["other"])
    ] * 2_000
    model = train_suggester(
        create_local_df(spark, rows, "words array<string>, labels array<string>")
    )
    assert model.filter("word = 'moss'").count() == 15
