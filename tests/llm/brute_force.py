"""Brute-force reference implementations that compute the operators' expected results."""

from __future__ import annotations

import math
import re
import string
import struct
import zlib
from collections import Counter
from itertools import combinations, groupby

_LOWER = str.maketrans(string.ascii_uppercase, string.ascii_lowercase)


def words(text: str | None) -> list[str]:
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def lowercase_words(text: str | None) -> list[str]:
    return words((text or "").translate(_LOWER))


def packed(ids: list[int]) -> bytes:
    return struct.pack(f"<{len(ids)}I", *ids)


def is_in_fold(doc_id: int | None, n_folds: int, fold: int) -> bool:
    return doc_id is not None and zlib.crc32(str(doc_id).encode()) % n_folds == fold


def compute_jaccard_rows(docs: list[tuple], width: int, percent: int) -> list[tuple]:
    """Compute (doc_id, n_shingles, component_id, n_links) rows by comparing all document pairs."""
    shingles = []
    for _, text in docs:
        tokens = lowercase_words(text)
        shingles.append(
            {
                tuple(tokens[i : i + width])
                for i in range(max(len(tokens) - width + 1, 1))
            }
            - {()}
        )
    components = [{row} for row in range(len(docs))]
    n_links = Counter()
    for a, b in combinations(range(len(docs)), 2):
        overlap = (
            len(shingles[a] & shingles[b])
            if 2 * min(len(shingles[a]), len(shingles[b]))
            > max(len(shingles[a]), len(shingles[b]))
            else 0
        )
        if overlap and 100 * overlap >= percent * (
            len(shingles[a]) + len(shingles[b]) - overlap
        ):
            n_links.update((a, b))
            for row in (
                (merged := components[a] | components[b])
                if components[a] is not components[b]
                else ()
            ):
                components[row] = merged
    component_ids = [
        min({docs[row][0] for row in component} - {None}, default=None)
        for component in components
    ]
    return [
        (doc_id, len(shingles[row]), component_ids[row], n_links[row])
        for row, (doc_id, _) in enumerate(docs)
    ]


def find_repeated_spans(
    texts: list[str | None], length: int
) -> list[tuple[list[tuple[int, int]], bytes]]:
    """Return the removed spans and remaining bytes of each text by counting every sliding window."""
    encoded = [(text or "").encode() for text in texts]
    counts = Counter(
        data[i : i + length] for data in encoded for i in range(len(data) - length + 1)
    )
    results = []
    for data in encoded:
        removal_mask = bytearray(len(data))
        for i in range(len(data) - length + 1):
            if counts[data[i : i + length]] > 1:
                removal_mask[i : i + length] = b"\1" * length
        spans = [match.span() for match in re.finditer(b"\1+", removal_mask)]
        results.append(
            (
                spans,
                bytes(
                    byte
                    for byte, is_removed in zip(data, removal_mask, strict=True)
                    if not is_removed
                ),
            )
        )
    return results


def compute_unigram_scores(
    train_texts: list[str | None], texts: list[str | None]
) -> list[tuple]:
    """Compute (n_tokens, n_known, train_tokens, base_score) for each text, using None as the end token."""
    counts = Counter(
        token for text in train_texts for token in [*lowercase_words(text), None]
    )
    total, rows = counts.total(), []
    for text in texts:
        token_counts = [counts[token] for token in [*lowercase_words(text), None]]
        score = sum(
            math.log10((count + 1) / (total + len(counts) + 1))
            for count in token_counts
        )
        rows.append((len(token_counts), sum(map(bool, token_counts)), total, score))
    return rows


def text_measures(text: str | None) -> tuple[int, ...]:
    """Compute (n_words, word_chars, n_symbols, n_dup_lines, n_repeat_words) for a text."""
    tokens = words(text)
    lines = [line for line in (text or "").split("\n") if words(line)]
    trigrams = list(zip(tokens, tokens[1:], tokens[2:], strict=False))
    counts = Counter(trigrams)
    repeated_positions = {
        i + offset
        for i, trigram in enumerate(trigrams)
        if counts[trigram] > 1
        for offset in range(3)
    }
    n_symbols = len(re.findall(r"[#*$%&|<>]", text or ""))
    return (
        len(tokens),
        sum(map(len, tokens)),
        n_symbols,
        len(lines) - len(set(lines)),
        len(repeated_positions),
    )


def path_score(scores: list[list[int]], labels: list[int], penalty: int) -> int:
    n_switches = len(list(groupby(labels))) - 1
    return (
        sum(row[label] for row, label in zip(scores, labels, strict=True))
        - penalty * n_switches
    )


def best_path_score(scores: list[list[int]], penalty: int) -> int:
    best_scores = scores[0]
    for row in scores[1:]:
        best_scores = [
            score + max(prev_score, max(best_scores) - penalty)
            for score, prev_score in zip(row, best_scores, strict=True)
        ]
    return max(best_scores)


def compute_item_coverage(
    item: list[str], text: list[str], use_placeholders: bool
) -> tuple[int, bool]:
    """Return the number of item words covered by 8-grams at consistent alignments, and whether a covered value differs."""

    def mask_word(prev_word: str, word: str) -> str:
        is_unit = prev_word.isdigit() and word not in ("of", "in")
        return (
            "#"
            if word.isdigit()
            else "@" if word.istitle() else "%" if is_unit else word
        )

    item_pattern, text_pattern = (
        list(map(mask_word, ["", *tokens], tokens)) if use_placeholders else tokens
        for tokens in (item, text)
    )
    width, covered, has_substitution = min(len(item), 8), set(), False
    windows = {
        start: item_pattern[start : start + width]
        for start in range(len(item) - width + 1)
    }
    for shift in range(-len(item), len(text)):
        match_starts = [
            i
            for i, window in windows.items()
            if i + shift >= 0 and text_pattern[i + shift :][:width] == window
        ]
        bindings = {
            i: {
                (item[j], text[j + shift])
                for j in range(i, i + width)
                if item_pattern[j] in "#@%"
            }
            for i in match_starts
        }
        pairs = set().union(*bindings.values())
        conflicts = {
            value
            for value, count in Counter(value for value, _ in pairs).items()
            if count > 1
        }
        names = [replacement for value, replacement in pairs if value.istitle()]
        if len(set(names)) == len(names) and not any(map(str.istitle, conflicts)):
            for i in (
                i for i in match_starts if not conflicts & dict(bindings[i]).keys()
            ):
                covered |= set(range(i, i + width))
                has_substitution |= any(
                    value != replacement for value, replacement in bindings[i]
                )
    has_enough_evidence = (
        len(covered) == len(item)
        or sum(item_pattern[i] not in "#@%" for i in covered) >= 4
    )
    return (len(covered), has_substitution) if has_enough_evidence else (0, False)


def is_one_edit_apart(a: str, b: str) -> bool:
    """Return whether two words differ by exactly one insertion, deletion or substitution."""
    shorter, longer = sorted([a, b], key=len)
    if len(shorter) == len(longer):
        return sum(x != y for x, y in zip(a, b, strict=True)) == 1
    return len(longer) == len(shorter) + 1 and any(
        longer[:i] + longer[i + 1 :] == shorter for i in range(len(longer))
    )


def compute_spelling_rows(
    occurrences: list[str | None], min_length: int, min_count: int, min_ratio: int
) -> list[tuple]:
    """Compute (word, form, root, n, n_near, form_n) rows by comparing all word pairs."""
    counts = {
        word: n
        for word, n in Counter(occurrences).items()
        if word and len(word) >= min_length and n >= min_count
    }
    neighbours = {
        word: [other for other in counts if is_one_edit_apart(word, other)]
        for word in counts
    }
    top_neighbours = {
        word: min(others, key=lambda other: (-counts[other], other))
        for word, others in neighbours.items()
        if others
    }
    corrections = {
        word: form
        for word, form in top_neighbours.items()
        if counts[form] >= min_ratio * counts[word]
    }

    def find_root(word: str) -> str:
        return find_root(corrections[word]) if word in corrections else word

    return [
        (
            word,
            corrections.get(word),
            find_root(word),
            counts[word],
            len(neighbours[word]),
            counts.get(corrections.get(word)),
        )
        for word in counts
    ]


def compute_collocation_rows(
    docs: list[tuple], max_words: int, min_count: int, top_k: int, percent: int = 100
) -> list[tuple]:
    """Compute (lang, rank, phrase, a, l, r, n, score) rows from (lang, text) pairs by counting every n-gram."""
    rows = []
    for lang in {"und" if lang is None else lang for lang, _ in docs}:
        texts = [
            (text or "").translate(_LOWER)
            for doc_lang, text in docs
            if ("und" if doc_lang is None else doc_lang) == lang
        ]
        segments = [
            re.findall(r"[^ \t]+", segment)
            for text in texts
            for segment in re.split(r"[.,;:!?\n-\r]", text)
        ]
        ngram_sizes, n_tokens = range(1, max_words + 1), sum(map(len, segments))
        counts = Counter(
            tuple(tokens[i : i + k])
            for tokens in segments
            for k in ngram_sizes
            for i in range(len(tokens) - k + 1)
        )
        candidates = {
            " ".join(phrase): phrase
            for phrase in counts
            if len(phrase) > 1 and counts[phrase] >= min_count
        }
        scored_rows = []
        for text, phrase in candidates.items():
            count, split_counts = counts[phrase], [
                (counts[phrase[:k]], counts[phrase[k:]]) for k in range(1, len(phrase))
            ]
            scores = [
                1000 * count * n_tokens // (left * right)
                for left, right in split_counts
            ]
            containing_counts = [
                counts[candidates[other]]
                for other in candidates
                if other != text and f" {text} " in f" {other} "
            ]
            if 100 * max(containing_counts, default=0) < percent * count:
                scored_rows.append(
                    (
                        text,
                        count,
                        *split_counts[scores.index(min(scores))],
                        n_tokens,
                        min(scores),
                    )
                )
        scored_rows.sort(key=lambda row: (-row[-1], -row[1], row[0].encode()))
        rows += [
            (lang, rank, *row) for rank, row in enumerate(scored_rows[:top_k], start=1)
        ]
    return rows


def normalize_lines(text: str | None) -> list[str]:
    return [
        line.strip(" \t\n\x0b\x0c\r").translate(_LOWER)
        for line in (text or "").split("\n")
    ]


def compute_line_dedup_rows(
    indexed_docs: list[tuple], docs: list[tuple], min_docs: int, min_chars: int = 1
) -> list[tuple]:
    """Compute (doc_id, n_lines, n_dropped, kept_text) rows using each line's document frequency in ``indexed_docs``."""
    doc_frequencies = Counter(
        key for _, text in indexed_docs for key in set(normalize_lines(text))
    )
    rows = []
    for doc_id, text in docs:
        lines = list(zip((text or "").split("\n"), normalize_lines(text), strict=True))
        retained_lines = [
            line
            for line, key in lines
            if len(key) < min_chars or doc_frequencies[key] < min_docs
        ]
        rows.append(
            (
                doc_id,
                len(lines),
                len(lines) - len(retained_lines),
                "\n".join(retained_lines),
            )
        )
    return rows
