"""Normalize texts to templates: lowercase words, with numbers, units and names replaced by typed placeholders."""

from __future__ import annotations

from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from citeflow.llm.arrays import uint64_view, mix64, lengths_to_offsets, segment_ids
from citeflow.llm.texts import (
    LOW_BYTE_MASKS,
    between,
    hash_spans,
    hash_strings,
    to_text_buffer,
    split_alphanumeric,
)

# Token kinds.
WORD, NUMBER, UNIT, NAME = range(4)

# Lexicon-only kinds, emitted as WORD: arithmetic operators, quantifiers and other common words.
_SIGN, _COUNTING, _COMMON = range(4, 7)

# A slot value stores its kind in the two lowest bits and its hash from this bit upward. For a name, that hash covers
# the last word only, and the bits in between encode the preceding words.
CORE_SHIFT = 32
LEAD_MASK = (1 << CORE_SHIFT) - 4

# Arithmetic operators, which are kept as template words.
SIGNS = "+=^×÷−"

# Spelled-out numbers.
NUMBER_WORDS = """
    zero one two three four five six seven eight nine ten eleven twelve thirteen fourteen fifteen sixteen seventeen
    eighteen nineteen twenty thirty forty fifty sixty seventy eighty ninety hundred thousand million billion dozen
""".split()

# Units of length, mass, volume, time, currency, etc. Plurals formed by appending "s" also match.
UNIT_WORDS = """
    mm cm km millimeter centimeter meter kilometer millimetre centimetre metre kilometre inch inches foot feet yard mile
    mg kg gram kilogram ounce oz pound lb ton tonne ml liter litre gallon pint cup
    second minute hour day week month year cent dollar euro yen rupee percent degree mph watt volt joule
""".split()

# Quantifiers that precede a counted noun, as in "how many apples".
QUANTIFIER_WORDS = ["many", "much"]

# Stop words, which are not treated as units after a number or as names at the start of a sentence.
COMMON_WORDS = """
    a after all also an and are as at before but by calculate can compute did do does each every explain find for from
    given he her his how i if in is it its less let more no now of on or she so solve suppose that the their then there
    these they this to was we were what when where which while who why with you
""".split()

_PREFILTER_BITS = 16
_FIRST_CHAR_MASKS = LOW_BYTE_MASKS[
    np.searchsorted([0, 0xC0, 0xE0, 0xF0], np.arange(256), "right")
]


def _build_lexicon() -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the sorted hashes of the lexicon words, their kinds, and a prefilter on the hashes' top bits."""
    words_by_kind = {
        _SIGN: SIGNS,
        _COUNTING: QUANTIFIER_WORDS,
        _COMMON: COMMON_WORDS,
        NUMBER: NUMBER_WORDS,
    }
    kind_by_word = {
        word: kind for kind, words in words_by_kind.items() for word in words
    }
    kind_by_word |= {unit + suffix: UNIT for unit in UNIT_WORDS for suffix in ("", "s")}
    hashes = hash_strings(list(kind_by_word))
    prefilter = np.isin(
        np.arange(1 << _PREFILTER_BITS), hashes >> (64 - _PREFILTER_BITS)
    )
    return (
        np.sort(hashes),
        np.array(list(kind_by_word.values()), np.uint8)[np.argsort(hashes)],
        prefilter,
    )


_LISTED, _LISTED_KINDS, _LISTED_SCREEN = _build_lexicon()


class TokenizedTexts(NamedTuple):
    """A batch of tokenized texts: token hashes, slot values (0 for non-placeholders), and per-text token offsets."""

    hashes: np.ndarray
    slots: np.ndarray
    bounds: np.ndarray


class _WordFeatures(NamedTuple):
    """Per-word hashes, kinds and flags.

    ``is_sign`` marks operators, ``is_counted`` marks units inferred only from their position, and ``is_close`` marks
    words adjacent to the previous word.
    """

    hashes: np.ndarray
    kinds: np.ndarray
    is_sign: np.ndarray
    is_counted: np.ndarray
    is_close: np.ndarray
    bounds: np.ndarray


def _classify_words(column: pa.Array) -> _WordFeatures:
    original = to_text_buffer(column)
    lowered = to_text_buffer(pc.utf8_lower(column))
    starts, ends, bounds = split_alphanumeric(lowered, SIGNS)
    hashes = hash_spans(lowered.data, starts, ends)
    first_bytes = lowered.data[starts]
    is_close = (starts <= np.roll(ends, 1) + 1) & (
        lowered.data[starts - 1] != ord("\n")
    )

    kinds = between(first_bytes, "0", "9") * np.uint8(NUMBER)
    candidates = np.flatnonzero(
        _LISTED_SCREEN.take((hashes >> (64 - _PREFILTER_BITS)).view(np.int64))
    )
    lexicon_indices = np.searchsorted(_LISTED[:-1], hashes[candidates])
    in_lexicon = _LISTED[lexicon_indices] == hashes[candidates]
    kinds[candidates[in_lexicon]] = _LISTED_KINDS[lexicon_indices[in_lexicon]]

    # Lowercasing changes the UTF-8 length of a few letters, in which case word offsets differ in the original text.
    is_aligned = np.array_equal(original.data >> 6 == 2, lowered.data >> 6 == 2)
    original_starts = (
        starts if is_aligned else split_alphanumeric(original, SIGNS).starts
    )
    case_diff = (
        uint64_view(original.data)[original_starts] ^ uint64_view(lowered.data)[starts]
    )
    is_capitalized = case_diff & _FIRST_CHAR_MASKS.take(first_bytes) != 0
    prev_kinds = np.roll(kinds, 1)
    follows_number = is_close & ((prev_kinds == NUMBER) | (prev_kinds == _COUNTING))
    is_name = is_capitalized & (
        (kinds == WORD) | (is_close & ~follows_number & ~np.roll(is_capitalized, 1))
    )
    is_sign = kinds == _SIGN
    is_counted = (kinds == WORD) & follows_number & ~is_capitalized
    kinds[kinds > NAME], kinds[is_name], kinds[is_counted] = WORD, NAME, UNIT
    return _WordFeatures(hashes, kinds, is_sign, is_counted, is_close, bounds)


def tokenize_templates(column: pa.Array) -> tuple[TokenizedTexts, TokenizedTexts]:
    """Return the template tokens and the plain word tokens for a column of texts.

    A unit is a word in ``UNIT_WORDS`` or a word that directly follows a number; slots of the latter are matched as
    loosely as number slots. Words of the same kind on one line, at most one character apart, merge into a single
    placeholder, as in "3.5" or "Mary Jane". Names are detected by capitalization, so a copy with different casing
    has a different template; the plain word tokens are there to match such copies.
    """
    hashes, kinds, is_sign, is_counted, is_close, bounds = _classify_words(column)
    is_token_start = np.append(
        (kinds == WORD) | (kinds != np.roll(kinds, 1)) | ~is_close, True
    )
    token_starts = np.flatnonzero(is_token_start)
    tokens = hashes[token_starts[:-1]]
    token_kinds = kinds[token_starts[:-1]]

    slot_words = np.flatnonzero(kinds != WORD)
    placeholders = np.flatnonzero(token_kinds != WORD)
    offsets = np.append(np.flatnonzero(is_token_start[slot_words]), len(slot_words))
    last_words = token_starts[placeholders + 1] - 1
    distance_to_end = last_words[segment_ids(offsets)] - slot_words
    full_hashes = np.add.reduceat(
        mix64(hashes[slot_words] + distance_to_end.view(np.uint64)), offsets[:-1]
    )
    core_hashes = np.where(
        kinds[last_words] == NAME, mix64(hashes[last_words]), full_hashes
    )
    values = (
        core_hashes << CORE_SHIFT
        | (full_hashes - core_hashes) & LEAD_MASK
        | np.where(is_counted, np.uint8(NUMBER), kinds)[last_words]
    )
    slots = np.zeros(len(tokens), np.uint64)
    slots[placeholders], tokens[placeholders] = values, kinds[last_words]
    template = TokenizedTexts(
        tokens, slots.view(np.int64), np.searchsorted(token_starts, bounds)
    )
    words = hashes[~is_sign]
    return template, TokenizedTexts(
        words, np.zeros(len(words), np.int64), lengths_to_offsets(~is_sign)[bounds]
    )
