"""Identify the language of a text, and of each span in a mixed-language text.

A word's script restricts the candidates to the languages written in that script. Each candidate scores the word with
naive Bayes over character n-grams of length 1 to 3, and Viterbi decoding finds the highest-scoring label sequence,
with a penalty for each language switch. Training is a single aggregation, and the model has a fixed size.
"""

from __future__ import annotations

import unicodedata
from collections.abc import Iterator, Sequence
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import make_valid_utf8

from citeflow.llm.arrays import (
    list_array,
    lengths_to_offsets,
    segment_ids,
    run_starts,
    slice_by_bytes,
    struct_array,
)
from citeflow.llm.frames import (
    SLICE_BYTES,
    map_batches,
    broadcast_per_worker,
    with_computed_columns,
)
from citeflow.llm.texts import to_text_buffer

UNDETERMINED = "und"

# Main Unicode blocks of each script, as inclusive code point ranges. All other letters share one fallback script.
SCRIPT_RANGES = {
    "Latin": ((0x41, 0x2FF), (0x1E00, 0x1EFF), (0xFB00, 0xFB06), (0xFF21, 0xFF5A)),
    "Greek": ((0x370, 0x3FF), (0x1F00, 0x1FFF)),
    "Cyrillic": ((0x400, 0x52F),),
    "Armenian": ((0x530, 0x58F),),
    "Hebrew": ((0x590, 0x5FF),),
    "Arabic": ((0x600, 0x6FF), (0x750, 0x77F), (0xFB50, 0xFDFF), (0xFE70, 0xFEFF)),
    "Devanagari": ((0x900, 0x97F),),
    "Bengali": ((0x980, 0x9FF),),
    "Tamil": ((0xB80, 0xBFF),),
    "Thai": ((0xE00, 0xE7F),),
    "Georgian": ((0x10A0, 0x10FF),),
    "Hangul": ((0x1100, 0x11FF), (0xAC00, 0xD7AF)),
    "Ethiopic": ((0x1200, 0x139F),),
    "Kana": ((0x3040, 0x30FF),),
    "Han": ((0x3400, 0x9FFF), (0xF900, 0xFAFF), (0x20000, 0x323AF)),
}
_N_SCRIPTS = len(SCRIPT_RANGES) + 2
_N_CODE_POINTS = 0x40000

# A language is a candidate for a script if at least this fraction of its letters are in that script.
SCRIPT_SHARE = 0.01

# The model is a single weight matrix indexed by language and hashed character n-gram.
_FEATURE_BITS = 16
_N_FEATURES = 1 << _FEATURE_BITS
MAX_LANGUAGES = 256

# Scores are integers in units of 0.01 nat. The three n-grams at each letter overlap, so they count as one observation.
_SCALE = 100
_NON_CANDIDATE_SCORE = -1000 * _SCALE
_BACKGROUND_SHARE = 0.01
_LANE_WORDS = 64

# Words are scored in blocks of this many (word, language) cells. Only one bit per cell is kept after each block.
BLOCK_CELLS = 1 << 19


class LanguageProfiles(NamedTuple):
    """Trained model: the sorted languages, their feature weights, and a mask of candidate languages per script."""

    languages: list[str]
    weights: np.ndarray
    candidates: np.ndarray


def _build_character_tables() -> tuple[np.ndarray, np.ndarray]:
    """Build code point lookup tables for lowercase form (letters and marks) and script id (letters); 0 otherwise."""
    categories = np.array(
        [
            unicodedata.category(chr(code_point))[0]
            for code_point in range(_N_CODE_POINTS)
        ]
    )
    lowercase = np.array(
        [ord(chr(code_point).lower()[0]) for code_point in range(_N_CODE_POINTS)],
        np.uint32,
    )
    scripts = np.full(_N_CODE_POINTS, _N_SCRIPTS - 1, np.uint8)
    for script, blocks in enumerate(SCRIPT_RANGES.values(), start=1):
        for first, last in blocks:
            scripts[first : last + 1] = script
    return lowercase * np.isin(categories, ["L", "M"]), scripts * (categories == "L")


class _LetterFeatures:
    """Position (``places``), script and three hashed n-gram features for each letter and mark in a batch of texts."""

    def __init__(self, texts: pa.Array, tables: tuple[np.ndarray, np.ndarray]):
        texts = texts.fill_null("")
        code_points = np.frombuffer(
            to_text_buffer(texts).data.tobytes().decode().encode("utf-32-le"), "<u4"
        )
        lowercase = tables[0].take(code_points, mode="clip")
        self.offsets = lengths_to_offsets(pc.utf8_length(texts).to_numpy() + 1)
        self.places = np.flatnonzero(lowercase != 0)
        self.scripts = tables[1].take(code_points[self.places], mode="clip")
        self.features, hashes = [], np.uint32(0)
        for shift in (0, -1, 1):
            hashes = (
                hashes ^ hashes >> 15 ^ lowercase[self.places + shift]
            ) * np.uint32(0x9E3779B1)
            self.features.append((hashes >> (32 - _FEATURE_BITS)).astype(np.intp))


def train_language_profiles(docs: DataFrame) -> LanguageProfiles:
    """Train on the n-gram and script counts of rows with a non-null ``lang``. Languages with no letters are skipped."""
    tables = broadcast_per_worker(docs.sparkSession, _build_character_tables)
    n_cells = _N_FEATURES + _N_SCRIPTS

    def count_features(batches: Iterator[pa.RecordBatch]) -> Iterator[Sequence]:
        for batch in batches:
            for language in batch["lang"].unique():
                texts = batch["text"].filter(pc.equal(batch["lang"], language))
                counts = np.zeros(n_cells, np.int64)
                for chunk in slice_by_bytes(texts, SLICE_BYTES // 4):
                    letters = _LetterFeatures(texts[chunk], tables())
                    counts[:_N_FEATURES] += np.bincount(
                        np.concatenate(letters.features), minlength=_N_FEATURES
                    )
                    counts[_N_FEATURES:] += np.bincount(
                        letters.scripts, minlength=_N_SCRIPTS
                    )
                cells = np.flatnonzero(counts)
                yield pa.repeat(language, len(cells)), cells, counts[cells]

    labelled = docs.select("lang", make_valid_utf8("text").alias("text")).dropna(
        subset="lang"
    )
    if labelled.select("lang").distinct().count() > MAX_LANGUAGES:
        raise ValueError(f"more than {MAX_LANGUAGES} languages")
    partial_counts = map_batches(
        labelled, count_features, "lang string, cell int, n bigint"
    )
    table = partial_counts.groupBy("lang", "cell").agg(F.sum("n").alias("n")).toArrow()
    languages = table["lang"].unique().sort()
    counts = np.zeros((n_cells, len(languages)))
    counts[
        table["cell"].to_numpy(), pc.index_in(table["lang"], languages).to_numpy()
    ] = table["n"].to_numpy()

    ngram_probs, script_probs = (
        part / np.maximum(part.sum(axis=0), 1)
        for part in np.split(counts, [_N_FEATURES])
    )
    # Smoothing with an all-language background keeps unseen n-grams neutral, even if the training data is imbalanced.
    background = (ngram_probs.sum(axis=1, keepdims=True) + 1 / _N_FEATURES) / (
        len(languages) + 1
    )
    weights = (
        np.log((1 - _BACKGROUND_SHARE) * ngram_probs / background + _BACKGROUND_SHARE)
        * _SCALE
        / 3
    )
    candidates = script_probs >= SCRIPT_SHARE
    candidates[0] = candidates[~candidates.any(axis=1)] = True
    return LanguageProfiles(
        languages.to_pylist(),
        np.rint(weights.T).astype(np.int16, order="C"),
        candidates,
    )


def _viterbi_forward(
    scores: np.ndarray, switch_scores: np.ndarray, start: np.ndarray
) -> np.ndarray:
    """Compute the Viterbi table, normalized so that each word's best score is 0.

    A path continues from its previous score or from the word's switch score, whichever is higher. Words are split
    into lanes that are vectorized together. Each lane starts from a guessed state and is recomputed until that state
    matches the previous lane's final state. Clamping to the switch score quickly removes the effect of a wrong guess,
    so this usually converges in two passes.
    """
    padding = -len(scores) % _LANE_WORDS
    lanes = (
        np.pad(scores, ((0, padding), (0, 0)))
        .reshape(-1, _LANE_WORDS, scores.shape[1])
        .transpose(1, 2, 0)
    )
    switch_scores = np.pad(switch_scores, (0, padding)).reshape(-1, _LANE_WORDS).T
    table = np.empty(lanes.shape, np.int64)
    initial_states = np.zeros(lanes.shape[1:], np.int64)
    pending_lanes, initial_states[:, 0] = np.arange(lanes.shape[2]), start
    while len(pending_lanes):
        state = initial_states[:, pending_lanes]
        steps = np.ascontiguousarray(lanes[:, :, pending_lanes])
        for step, switch_score in zip(
            steps, switch_scores[:, pending_lanes], strict=True
        ):
            step += np.maximum(state, switch_score)
            step -= step.max(axis=0)
            state = step
        table[:, :, pending_lanes] = steps
        previous_states = initial_states
        initial_states = np.column_stack([start, table[-1, :, :-1]])
        pending_lanes = np.flatnonzero((previous_states != initial_states).any(axis=0))
    return table.transpose(2, 0, 1).reshape(-1, scores.shape[1])[: len(scores)]


class _WordScores:
    """Lazily computed word-by-language score matrix that caches only the most recently requested rows.

    Languages that are not candidates for a word's script score far below all candidates.
    """

    def __init__(
        self, letters: _LetterFeatures, words: np.ndarray, model: LanguageProfiles
    ):
        self.shape = len(words), len(model.languages)
        self._letters = letters
        self._model = model
        self._starts = np.append(words, len(letters.places))
        self._rows = self._scores = None

    def __getitem__(self, rows: slice) -> np.ndarray:
        if rows != self._rows:
            self._rows, self._scores = rows, self._compute(
                self._starts[rows.start : rows.stop + 1]
            )
        return self._scores

    def _compute(self, starts: np.ndarray) -> np.ndarray:
        scores = np.empty((len(starts) - 1, self.shape[1]), np.int64)
        candidates = self._model.candidates
        for language, weights in enumerate(self._model.weights):
            letter_scores = sum(
                weights.take(features[starts[0] : starts[-1]])
                for features in self._letters.features
            )
            scores[:, language] = np.add.reduceat(
                letter_scores.astype(np.int64), starts[:-1] - starts[0]
            )
        scripts = self._letters.scripts[starts[:-1]]
        restricted = np.flatnonzero(~candidates.all(axis=1)[scripts])
        non_candidate_scores = (
            scores[restricted].min(axis=1, keepdims=True) + _NON_CANDIDATE_SCORE
        )
        scores[restricted] = np.where(
            candidates[scripts[restricted]], scores[restricted], non_candidate_scores
        )
        return scores


def _blocks(n_words: int, n_languages: int) -> list[slice]:
    size = max(BLOCK_CELLS // n_languages, 1)
    return [
        slice(start, min(start + size, n_words)) for start in range(0, n_words, size)
    ]


def decode_language_spans(
    scores: np.ndarray | _WordScores, is_text_start: np.ndarray, penalty: int
) -> tuple[np.ndarray, np.ndarray]:
    """Viterbi-decode the word scores of a batch of texts, and return each span's first word index and language."""
    n_words, n_languages = scores.shape
    state = np.zeros(n_languages, np.int64)
    best_labels = np.zeros(n_words, np.int16)
    backpointers = []
    for block in _blocks(*scores.shape):
        table = _viterbi_forward(
            scores[block], np.where(is_text_start[block], 0, -penalty), state
        )
        switches = is_text_start[block, None] | (
            np.vstack([state, table[:-1]]) < -penalty
        )
        backpointers.append((block, np.packbits(switches, axis=1)))
        state, best_labels[block] = table[-1], table.argmax(axis=1)

    labels = np.full(n_words, -1, np.int16)
    for block, packed in reversed(backpointers):
        switches = np.unpackbits(packed, axis=1, count=n_languages)
        positions = np.arange(block.start, block.stop)
        span_starts = np.maximum.accumulate(
            np.where(switches, positions[:, None], -1), axis=0
        )
        last_words = positions[np.append(is_text_start[block][1:], True)]
        while len(last_words):
            first_words = span_starts[last_words - block.start, best_labels[last_words]]
            span_labels = best_labels[last_words]
            if first_words[0] < 0:
                # This span started in an earlier block, so propagate its label to the previous block's last word.
                best_labels[block.start - 1], first_words, span_labels = (
                    span_labels[0],
                    first_words[1:],
                    span_labels[1:],
                )
            labels[first_words] = span_labels
            last_words = (
                first_words[~is_text_start[first_words] & (first_words > block.start)]
                - 1
            )
    return np.flatnonzero(labels >= 0), labels[labels >= 0]


def _span_confidences(
    scores: _WordScores, span_starts: np.ndarray, labels: np.ndarray
) -> np.ndarray:
    """Return the posterior probability of each span's label, assuming the span is in a single language."""
    confidences, carry = np.empty(len(span_starts)), 0
    for block in _blocks(*scores.shape):
        spans = np.arange(
            np.searchsorted(span_starts, block.start, "right") - 1,
            np.searchsorted(span_starts, block.stop),
        )
        totals = np.add.reduceat(
            scores[block], np.maximum(span_starts[spans] - block.start, 0), axis=0
        )
        totals[0] += carry * (span_starts[spans[0]] < block.start)
        carry = totals[-1]
        odds = np.exp((totals - totals.max(axis=1, keepdims=True)) / _SCALE)
        confidences[spans] = odds[spans - spans[0], labels[spans]] / odds.sum(axis=1)
    return confidences


def _identify_batch(
    letters: _LetterFeatures, model: LanguageProfiles, penalty: int
) -> Sequence:
    positions = letters.places
    scripts = letters.scripts
    offsets = letters.offsets
    n_texts = len(offsets) - 1
    label_names = pa.array([*model.languages, UNDETERMINED])
    if not len(positions) or not model.languages:
        return [UNDETERMINED] * n_texts, np.zeros(n_texts), [[]] * n_texts

    is_word_start = np.diff(positions, prepend=-2) > 1
    is_word_start[1:] |= (
        (scripts[1:] != scripts[:-1]) & (scripts[1:] > 0) & (scripts[:-1] > 0)
    )
    word_starts = np.flatnonzero(is_word_start)
    scores = _WordScores(letters, word_starts, model)

    word_text_ids = segment_ids(np.searchsorted(positions[word_starts], offsets))
    is_text_start = np.zeros(len(word_starts), bool)
    is_text_start[run_starts(word_text_ids)] = True
    span_starts, labels = decode_language_spans(scores, is_text_start, penalty)

    text_ids = word_text_ids[span_starts]
    starts = word_starts[span_starts]
    ends = np.append(word_starts[span_starts[1:]], len(positions))
    n_letters = np.diff(
        lengths_to_offsets(scripts > 0)[np.append(starts, len(positions))]
    )
    support = np.zeros((n_texts, len(model.languages)))
    np.add.at(
        support,
        (text_ids, labels),
        n_letters * _span_confidences(scores, span_starts, labels),
    )
    total_letters = np.bincount(text_ids, n_letters, n_texts)

    spans = struct_array(
        start=positions[starts] - offsets[text_ids],
        end=positions[ends - 1] + 1 - offsets[text_ids],
        lang=label_names.take(labels),
    )
    return (
        label_names.take(
            np.where(total_letters > 0, support.argmax(axis=1), len(model.languages))
        ),
        np.minimum(support.max(axis=1) / np.maximum(total_letters, 1), 1),
        list_array(
            spans.filter(n_letters > 0),
            np.searchsorted(text_ids[n_letters > 0], np.arange(n_texts + 1)),
        ),
    )


def identify_languages(
    docs: DataFrame, model: LanguageProfiles, switch_penalty: float = 12.0
) -> DataFrame:
    """Add ``lang_pred``, ``score`` and ``spans`` (start and end code point offsets, and language), using only the text.

    ``score`` is the fraction of letters in spans labelled ``lang_pred``, with each span weighted by its confidence.
    ``lang_pred`` is the highest-scoring language, with ties broken by name. Each language switch costs
    ``switch_penalty`` nats. Null texts and texts without letters get 'und', a score of 0 and no spans, as does every
    text if the model is empty. Rows are processed independently and never truncated; empty input produces empty
    output. A very long text needs about 50 bytes of memory per character, plus one bit per (word, language) pair.
    """
    get_worker_state = broadcast_per_worker(
        docs.sparkSession, lambda: (_build_character_tables(), model)
    )

    def identify(texts: pa.Array) -> Sequence:
        tables, profiles = get_worker_state()
        return _identify_batch(
            _LetterFeatures(texts, tables), profiles, round(switch_penalty * _SCALE)
        )

    schema = "lang_pred string, score double, spans array<struct<start: bigint, end: bigint, lang: string>>"
    slice_bytes = 2 * SLICE_BYTES // max(len(model.languages), 4)
    return with_computed_columns(
        docs, identify, schema, [make_valid_utf8("text")], slice_bytes
    )
