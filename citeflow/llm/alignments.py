"""Check whether a text fills a benchmark item's template slots consistently, for each alignment of the two.

Swapping or merging names, or mixing listed units, changes the question and so invalidates the alignment. Two numbers
in an item may be equal by chance, so filling them with different values discards only the windows that contain them.
Names are compared by their last word, since a preceding word may be capitalized only because it starts a sentence:
"Today Ben" matches "Ben".
"""

from __future__ import annotations

from collections.abc import Sequence
from typing import NamedTuple

import numpy as np

from citeflow.llm.arrays import run_starts
from citeflow.llm.templates import CORE_SHIFT, LEAD_MASK, NAME, NUMBER

# Alignments are checked in vectorized batches, each using a matrix of about this many cells.
TABLE_CELLS = 1 << 20

_LOWEST = np.iinfo(np.int64).min
_HIGHEST = np.iinfo(np.int64).max


class SharedWindow(NamedTuple):
    """The occurrences of one token window in the item (``places``) and in the text (``found_at``).

    ``slots`` holds one value per token of each occurrence in the item, with 0 for a literal word. ``fillings`` holds
    one value per placeholder of each occurrence in the text.
    """

    places: np.ndarray
    slots: np.ndarray
    found_at: np.ndarray
    fillings: np.ndarray


def _find_slot_conflicts(
    keys: np.ndarray, fills: np.ndarray, is_active: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return per-slot conflict flags and an invalid flag for each alignment (row of ``fills``).

    Slots must be sorted by key. Slots that share a key conflict if the active ones are filled with different values.
    """
    starts = run_starts(keys)
    min_fill = np.minimum.reduceat(np.where(is_active, fills, _HIGHEST), starts, axis=1)
    max_fill = np.maximum.reduceat(np.where(is_active, fills, _LOWEST), starts, axis=1)
    has_conflict = min_fill >> CORE_SHIFT < max_fill >> CORE_SHIFT
    slot_types = keys[starts] & 3
    names = np.sort(min_fill[:, slot_types == NAME], axis=1)
    is_duplicate_name = (names[:, 1:] == names[:, :-1]) & (names[:, 1:] != _HIGHEST)
    is_invalid = has_conflict[:, slot_types != NUMBER].any(
        axis=1
    ) | is_duplicate_name.any(axis=1)
    return has_conflict.repeat(np.diff(starts, append=len(keys)), axis=1), is_invalid


def _values_differ(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    return ((a ^ b) >> CORE_SHIFT != 0) | (
        (a != b) & (a & LEAD_MASK != 0) & (b & LEAD_MASK != 0)
    )


def _any_in_ranges(
    flags: np.ndarray, starts: np.ndarray, ends: np.ndarray
) -> np.ndarray:
    """Return, for each row, whether any flag is set in each column range [start, end)."""
    prefix_sums = np.pad(flags.cumsum(axis=1, dtype=np.int32), ((0, 0), (1, 0)))
    return prefix_sums[:, ends] > prefix_sums[:, starts]


def compute_consistent_coverage(
    windows: Sequence[SharedWindow], item_length: int
) -> tuple[int, int, bool]:
    """Return an item's (matched tokens, matched literal words, any slot value changed) over consistent alignments."""
    width = len(windows[0].slots) // len(windows[0].places)
    # Pad the text by the item length on both sides to allow alignments that extend past either end.
    padded_len = max(window.found_at.max() for window in windows) + 2 * item_length
    item_window_ids = np.full(item_length, -1, np.int32)
    values = np.zeros(item_length, np.int64)
    text_window_ids = np.zeros(padded_len, np.int32)
    fills = np.zeros(padded_len, np.int64)
    is_alignment = np.zeros(padded_len, bool)
    for window_id, window in enumerate(windows, start=1):
        text_positions = window.found_at + item_length
        item_window_ids[window.places] = text_window_ids[text_positions] = window_id
        values[np.add.outer(window.places, np.arange(width)).ravel()] = window.slots
        fills[
            np.add.outer(text_positions, np.flatnonzero(window.slots[:width])).ravel()
        ] = window.fillings
        for item_position in window.places:
            is_alignment[text_positions - item_position] = True

    window_starts = np.flatnonzero(item_window_ids > 0)
    slot_positions = np.flatnonzero(values)
    slot_keys = np.where(
        np.isin(values & ~LEAD_MASK, values), values & ~LEAD_MASK, values
    )
    slots = slot_positions[np.argsort(slot_keys[slot_positions])]
    window_ranges = np.searchsorted(window_starts, [slots - width, slots], "right")
    slot_ranges = np.searchsorted(
        slot_positions, [window_starts, window_starts + width]
    )
    alignments = np.flatnonzero(is_alignment)
    batch_size = TABLE_CELLS // (len(window_starts) + len(slots)) + 1
    is_matched = np.zeros(len(window_starts), bool)
    has_changed_value = False
    for start in range(0, len(alignments), batch_size):
        shifts = alignments[start : start + batch_size, None]
        hits = text_window_ids[shifts + window_starts] == item_window_ids[window_starts]
        slot_fills = fills[shifts + slots]
        conflicts, is_invalid = _find_slot_conflicts(
            slot_keys[slots], slot_fills, _any_in_ranges(hits, *window_ranges)
        )
        hits &= ~is_invalid[:, None] & ~_any_in_ranges(
            conflicts[:, np.argsort(slots)], *slot_ranges
        )
        is_matched |= hits.any(axis=0)
        has_changed_value |= (
            _any_in_ranges(hits, *window_ranges)
            & _values_differ(slot_fills, values[slots])
        ).any()
    covered = np.unique(np.add.outer(window_starts[is_matched], np.arange(width)))
    return (
        len(covered),
        int(np.count_nonzero(values[covered] == 0)),
        bool(has_changed_value),
    )
