"""Test Viterbi decoding against a reference implementation, and span detection on synthetic languages."""

import math
import tracemalloc
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest

from citeflow.llm import language_id
from citeflow.llm.language_id import (
    decode_language_spans,
    identify_languages,
    train_language_profiles,
)
from citeflow.session import create_local_df
from tests.llm.brute_force import best_path_score, path_score
from tests.llm.corpora import (
    documents,
    make_edge_case_documents,
    preserves_input_columns,
    generate_text,
)

ALPHABETS = {"aa": "aeinorst", "bb": "uklmüaei", "cc": "абвгдеио"}


@pytest.mark.parametrize(
    "n_languages, spread, penalty", [(1, 9, 5), (3, 9, 0), (4, 9, 25), (2, 2, 500)]
)
@pytest.mark.parametrize("block_cells", [3, 400, language_id.BLOCK_CELLS])
def test_viterbi_path_is_optimal(
    n_languages, spread, penalty, block_cells, monkeypatch
):
    monkeypatch.setattr(language_id, "BLOCK_CELLS", block_cells)
    lengths = [1, 700, 2, 63, 64, 65, 300]
    scores = np.random.default_rng(penalty).integers(
        spread, size=(sum(lengths), n_languages)
    )
    doc_starts = np.cumsum([0, *lengths[:-1]])
    span_starts, labels = decode_language_spans(
        scores, np.isin(np.arange(len(scores)), doc_starts), penalty
    )
    labels = np.repeat(labels, np.diff(span_starts, append=len(scores)))
    for doc_scores, doc_labels in zip(
        np.split(scores, doc_starts[1:]), np.split(labels, doc_starts[1:]), strict=True
    ):
        doc_scores = doc_scores.tolist()
        assert path_score(doc_scores, doc_labels.tolist(), penalty) == best_path_score(
            doc_scores, penalty
        )


@pytest.fixture(scope="module")
def model(spark):
    rows = [
        (lang, generate_text(seed, 300, letters=letters))
        for lang, letters in ALPHABETS.items()
        for seed in range(5)
    ]
    rows += [(None, generate_text(0, 50, letters="xyzw")), ("aa", None), ("dd", "123")]
    return train_language_profiles(
        create_local_df(spark, rows, "lang string, text string")
    )


def test_splits_spans_on_language_and_script_changes(spark, model):
    word_counts = {"aa": 60, "bb": 25, "cc": 1}
    first, second, third = (
        generate_text(9, size, letters=ALPHABETS[lang])
        for lang, size in word_counts.items()
    )
    rows = [
        (1, f"🙂 {first}. {second} {third}!"),
        (2, f"{first} ku {first}"),
        (3, "ЖЖЖ ЩЩЩ"),
    ]
    mixed_row, loanword_row, unseen_letters_row = (
        identify_languages(documents(spark, rows), model).orderBy("doc_id").collect()
    )
    segments = [
        (mixed_row.text[start:end], lang) for start, end, lang in mixed_row.spans
    ]
    assert segments == [(first, "aa"), (second, "bb"), (third, "cc")]
    assert mixed_row.lang_pred == "aa" and 0.6 < mixed_row.score < 0.8
    assert [span.lang for span in loanword_row.spans] == ["aa"]
    assert (unseen_letters_row.lang_pred, unseen_letters_row.score) == ("cc", 1)


def test_word_scores_script_filter_and_confidence_match_brute_force(spark, model):
    def score_word(word: str) -> list[int]:
        code_points, scores = [0, *map(ord, word), 0], [0, 0, 0]
        for i in range(1, len(word) + 1):
            hash_state = 0
            for code_point in (code_points[i], code_points[i - 1], code_points[i + 1]):
                hash_state = (
                    (hash_state ^ hash_state >> 15 ^ code_point) * 0x9E3779B1 % 2**32
                )
                scores = [
                    score + int(row[hash_state >> 16])
                    for score, row in zip(scores, model.weights, strict=True)
                ]
        script_mask = [
            (word[0] in ALPHABETS["cc"]) == (lang == "cc") for lang in ALPHABETS
        ]
        return [
            score if matches_script else min(scores) - 100_000
            for score, matches_script in zip(scores, script_mask, strict=True)
        ]

    alphabets = ["aei", *ALPHABETS.values(), "eia"]
    texts = [
        " ".join(
            generate_text(n + k, 1 + n % 5, 9, alphabets[(n + k) % 5])
            for k in range(1 + n % 3)
        )
        for n in range(40)
    ]
    for row in identify_languages(
        documents(spark, list(enumerate(texts))), model
    ).collect():
        labels, weighted_letter_counts = [], Counter()
        for start, end, lang in row.spans:
            words, label = row.text[start:end].split(), list(ALPHABETS).index(lang)
            totals = np.sum(list(map(score_word, words)), axis=0)
            weighted_letter_counts[lang] += len("".join(words)) / sum(
                math.exp((total - totals[label]) / 100) for total in totals
            )
            labels += [label] * len(words)
        scores = list(map(score_word, row.text.split()))
        assert path_score(scores, labels, 1_200) == best_path_score(scores, 1_200)
        assert row.score == pytest.approx(
            max(weighted_letter_counts.values()) / len(row.text.replace(" ", ""))
        )
        assert weighted_letter_counts[row.lang_pred] == pytest.approx(
            max(weighted_letter_counts.values())
        )


def test_memory_is_bounded_for_long_text_and_many_languages(model):
    segments = [
        generate_text(n, 1_000, letters=letters)
        for n, letters in enumerate(ALPHABETS.values())
    ]
    texts = pa.array([" ".join(segments * 350)])
    tables = language_id._build_character_tables()
    profile_indices = np.arange(100) % 3
    large_model = type(model)(
        [f"{n:02}" for n in range(100)],
        model.weights[profile_indices],
        model.candidates[:, profile_indices],
    )
    tracemalloc.start()
    spans = language_id._identify_batch(
        language_id._LetterFeatures(texts, tables), large_model, 1_200
    )[2]
    peak_bytes = tracemalloc.get_traced_memory()[1]
    tracemalloc.stop()
    text = texts[0].as_py()
    assert len(text) > 4_000_000 and peak_bytes < 300e6
    assert [
        text[span["start"] : span["end"]] for span in spans[0].as_py()
    ] == segments * 350


def test_handles_edge_case_documents(spark, model):
    rows = [
        *make_edge_case_documents(),
        (20, "123 !? ²"),
        (21, "\u0301\u0301"),
        (22, "ไทย"),
    ]
    result = identify_languages(documents(spark, rows), model)
    result_rows = result.collect()
    assert model.languages == list(ALPHABETS) and len(result_rows) == len(rows)
    for row in result_rows:
        if any(map(str.isalpha, row.text or "")):
            assert row.lang_pred in ALPHABETS and 0 < row.score <= 1
        else:
            assert (row.lang_pred, row.score, row.spans) == ("und", 0, [])
    assert [row.lang_pred for row in result_rows if row.doc_id in (-5, 4, 10)] == [
        "aa"
    ] * 5
    assert preserves_input_columns(result, ("score", "spans"))


def test_empty_model_predicts_undetermined(spark):
    docs = documents(spark, [(1, "some words")])
    assert (
        identify_languages(docs, train_language_profiles(docs)).first().lang_pred
        == "und"
    )
