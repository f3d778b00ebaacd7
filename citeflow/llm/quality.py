"""Classify text quality with weak supervision.

Each labeling rule votes good, votes bad or abstains. Expectation-maximisation (Dawid and Skene, 1979) estimates each
rule's accuracy on good and bad texts from the votes alone. A text is kept if it is more likely good than bad, so a
single unreliable rule cannot reject it, as it would if all rules had to pass.
"""

from __future__ import annotations

from collections.abc import Sequence
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import array, array_compact, col, exp, expr, get, lit, when

from citeflow.llm.arrays import segment_ids, run_starts
from citeflow.llm.frames import with_computed_columns
from citeflow.llm.texts import (
    between,
    hash_spans,
    to_text_buffer,
    split_on_whitespace,
    hash_windows,
    count_remaining_words,
)

METRIC_COLUMNS = (
    "n_words",
    "word_chars",
    "n_symbols",
    "n_dup_lines",
    "n_repeat_words",
    "n_lines",
    "n_capitals",
    "n_non_letters",
    "n_exclamations",
    "n_odd_starts",
    "n_odd_ends",
)
SYMBOLS = b"#*$%&|<>"
_OPENING_PUNCTUATION = b"\"'(["
_CLOSING_PUNCTUATION = b"\"')],.:;?"

# Every rule abstains below this word count, because the ratios are too noisy.
MIN_VOTING_WORDS = 10

# The model is fitted to counts per vote pattern, and there are at most 3 ** MAX_RULES patterns.
MAX_RULES = 12
MAX_ITERATIONS = 1_000_000

# Pseudo-counts of correct and incorrect votes, which keep the accuracy of a rule that rarely votes above chance.
_PRIOR_RIGHT, _PRIOR_WRONG = 4, 1


class LabelingRule(NamedTuple):
    """Vote good if a SQL expression is at most ``good_to``, bad if it is at least ``bad_from``, else abstain."""

    name: str
    expression: str
    good_to: float
    bad_from: float

    def vote(self) -> Column:
        value = when(col("n_words") >= MIN_VOTING_WORDS, expr(self.expression))
        return (
            when(value <= self.good_to, 1).when(value >= self.bad_from, -1).otherwise(0)
        )


RULES = (
    LabelingRule("symbols", "n_symbols / n_words", 0.02, 0.1),
    LabelingRule("non_letters", "n_non_letters / word_chars", 0.08, 0.15),
    LabelingRule("word_length", "abs(word_chars / n_words - 6)", 2, 4),
    LabelingRule("capitals", "n_capitals / word_chars", 0.1, 0.3),
    LabelingRule("exclamations", "n_exclamations / n_words", 0.02, 0.15),
    LabelingRule("odd_starts", "n_odd_starts / n_words", 0.05, 0.2),
    LabelingRule("odd_ends", "n_odd_ends / n_words", 0.05, 0.2),
    LabelingRule("repeated_lines", "n_dup_lines / n_lines", 0.1, 0.3),
    LabelingRule("repeated_phrases", "n_repeat_words / n_words", 0.15, 0.35),
)


def _byte_mask(data: np.ndarray, characters: bytes) -> np.ndarray:
    return np.isin(np.arange(256), list(characters)).take(data)


def _is_letter(data: np.ndarray) -> np.ndarray:
    return between(data | 0x20, "a", "z") | (data >= 0x80)


def _factorize_per_text(hashes: np.ndarray, text: np.ndarray) -> np.ndarray:
    """Assign an integer code to each distinct hash of each text, in order of first occurrence."""
    return (
        pa.array(hashes + text.view(np.uint64)).dictionary_encode().indices.to_numpy()
    )


def _compute_metrics(column: pa.Array) -> Sequence[np.ndarray]:
    data, offsets = buffer = to_text_buffer(column)
    starts, ends, word_bounds = split_on_whitespace(buffer)
    text_ids = segment_ids(word_bounds)

    def count_per_text(mask: np.ndarray, bounds: np.ndarray) -> np.ndarray:
        return np.diff(np.searchsorted(np.flatnonzero(mask), bounds))

    line_ends = np.flatnonzero(data == ord("\n"))
    line_of_word = np.searchsorted(line_ends, starts)
    first_words = run_starts(line_of_word)
    lines = line_of_word[first_words]
    line_bounds = np.searchsorted(first_words, word_bounds)
    line_ids = _factorize_per_text(
        hash_spans(data, np.append(0, line_ends + 1)[lines], line_ends[lines]),
        text_ids[first_words],
    )
    is_dup_line = np.diff(np.maximum.accumulate(line_ids), prepend=-1) == 0

    # A window truncated by the end of its text has a hash that is unique within that text.
    window_ids = _factorize_per_text(
        hash_windows(
            hash_spans(data, starts, ends), count_remaining_words(word_bounds), 3
        ),
        text_ids,
    )
    is_repeated = np.pad(np.bincount(window_ids)[window_ids] > 1, (2, 0))

    word_bytes = np.bincount(text_ids, ends - starts, len(column)).astype(np.int64)
    return (
        np.diff(word_bounds),
        word_bytes - count_per_text(data >> 6 == 2, offsets),
        count_per_text(_byte_mask(data, SYMBOLS), offsets),
        count_per_text(is_dup_line, line_bounds),
        count_per_text(
            is_repeated[2:] | is_repeated[1:-1] | is_repeated[:-2], word_bounds
        ),
        np.diff(line_bounds),
        count_per_text(between(data, "A", "Z"), offsets),
        count_per_text(~_is_letter(data), offsets) - (np.diff(offsets) - word_bytes),
        count_per_text(data == ord("!"), offsets),
        count_per_text(
            ~_is_letter(data[starts]) & ~_byte_mask(data[starts], _OPENING_PUNCTUATION),
            word_bounds,
        ),
        count_per_text(
            ~_is_letter(data[ends - 1])
            & ~_byte_mask(data[ends - 1], _CLOSING_PUNCTUATION),
            word_bounds,
        ),
    )


def add_quality_metrics(docs: DataFrame) -> DataFrame:
    """Add ``METRIC_COLUMNS``, computed over each full text in one narrow pass. All are 0 for null or empty text.

    Words are split on ASCII whitespace, and ``word_chars`` counts their code points. ``n_dup_lines`` counts non-blank
    lines that duplicate an earlier line, and ``n_repeat_words`` counts words in any trigram repeated within the text.
    ``n_odd_starts`` and ``n_odd_ends`` count words that start or end with neither a letter nor common punctuation.
    """
    return with_computed_columns(
        docs, _compute_metrics, ", ".join(f"{name} bigint" for name in METRIC_COLUMNS)
    )


class LabelModel(NamedTuple):
    """The prior probability that a text is good, and each rule's accuracy on good and on bad texts."""

    rules: Sequence[LabelingRule]
    good_share: float
    right_on_good: np.ndarray
    right_on_bad: np.ndarray

    def evidence(self) -> tuple[float, np.ndarray, np.ndarray]:
        """Return the prior log odds of a good text, and the log-likelihood ratios of each rule's good and bad votes."""
        return (
            np.log(self.good_share / (1 - self.good_share)),
            np.log(self.right_on_good / (1 - self.right_on_bad)),
            np.log((1 - self.right_on_good) / self.right_on_bad),
        )


def estimate_accuracies(
    rules: Sequence[LabelingRule], votes: np.ndarray, counts: np.ndarray
) -> LabelModel:
    """Run expectation-maximisation to convergence, given vote patterns and the number of texts with each."""
    good_votes, bad_votes = votes > 0, votes < 0

    def accuracy(weights: np.ndarray, is_correct: np.ndarray) -> np.ndarray:
        return (weights @ is_correct + _PRIOR_RIGHT) / (
            weights @ (votes != 0) + _PRIOR_RIGHT + _PRIOR_WRONG
        )

    # Initialise by labelling a text good only if no rule votes bad.
    p_good = 1.0 - bad_votes.any(axis=1)
    for _ in range(MAX_ITERATIONS):
        good_share = (counts @ p_good + _PRIOR_RIGHT) / (
            counts.sum() + _PRIOR_RIGHT + _PRIOR_WRONG
        )
        model = LabelModel(
            rules,
            good_share,
            accuracy(counts * p_good, good_votes),
            accuracy(counts * (1 - p_good), bad_votes),
        )
        prior, good_weights, bad_weights = model.evidence()
        prev_p_good = p_good
        p_good = 1 / (
            1 + np.exp(-(prior + good_votes @ good_weights + bad_votes @ bad_weights))
        )
        if np.allclose(prev_p_good, p_good, rtol=0, atol=1e-7):
            return model
    raise ArithmeticError(
        f"the rules' accuracies did not settle in {MAX_ITERATIONS} iterations"
    )


def fit_label_model(
    metrics_df: DataFrame, rules: Sequence[LabelingRule] = RULES
) -> LabelModel:
    """Estimate the rules' accuracies from their votes on all rows. Empty input returns the priors."""
    if len(rules) > MAX_RULES:
        raise ValueError(f"at most {MAX_RULES} rules")
    patterns = sorted(
        metrics_df.groupBy(*[rule.vote().alias(rule.name) for rule in rules])
        .count()
        .collect()
    )
    pattern_counts = np.array(patterns, np.int64).reshape(-1, len(rules) + 1)
    return estimate_accuracies(rules, pattern_counts[:, :-1], pattern_counts[:, -1])


def classify_quality(
    metrics_df: DataFrame,
    model: LabelModel,
    min_words: int = 50,
    repeat_percent: int = 50,
) -> DataFrame:
    """Add ``p_good``, ``objections`` (the rules that vote bad), ``base_failed`` and ``kept`` to rows with metrics.

    A text is always rejected if it has fewer than ``min_words`` words, as null and empty ones do, or if over
    ``repeat_percent`` percent of its words are repeats. Any other text is kept if ``p_good`` is at least 0.5.
    Duplicate rows all count towards the model and get the same result.
    """
    log_odds, *weights = model.evidence()
    log_odds = lit(float(log_odds))
    for rule, good_weight, bad_weight in zip(model.rules, *weights, strict=True):
        log_odds += get(
            lit([float(bad_weight), 0.0, float(good_weight)]), rule.vote() + 1
        )
    is_repetitive = 100 * col("n_repeat_words") > repeat_percent * col("n_words")
    quality_columns = {
        "p_good": 1 / (1 + exp(-log_odds)),
        "objections": array_compact(
            array(*[when(rule.vote() < 0, rule.name) for rule in model.rules])
        ),
        "base_failed": (col("n_words") < min_words) | is_repetitive,
    }
    return metrics_df.withColumns(quality_columns).withColumn(
        "kept", ~col("base_failed") & (col("p_good") >= 0.5)
    )
