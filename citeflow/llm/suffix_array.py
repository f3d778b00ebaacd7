"""Blockwise suffix sorting with a difference cover (Kärkkäinen, "Fast BWT in small space", 2007).

Only the sampled suffixes, whose position modulo the period is in the cover, are fully ranked. For any two positions,
some shift smaller than the period moves both into the cover. Suffixes can therefore be sorted one bucket at a time by
their first ``PERIOD`` bytes, and any remaining tie is broken by a single comparison of sample ranks, regardless of
the common prefix length.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
from numpy.lib.stride_tricks import sliding_window_view

from citeflow.llm.arrays import uint64_view, run_starts

# Every remainder modulo the period is the difference of two members of the cover.
PERIOD = 64
COVER = (0, 1, 2, 5, 14, 16, 34, 42, 59)

BUCKET_SUFFIXES = 16_384

_IN_COVER = np.isin(np.arange(PERIOD), COVER)
_COVER_INDEX = np.cumsum(_IN_COVER) - 1
_REACHES_COVER = _IN_COVER[np.add.outer(np.arange(PERIOD), np.arange(PERIOD)) % PERIOD]
_COMMON_SHIFT = (_REACHES_COVER[:, None] & _REACHES_COVER).argmax(axis=2)


class _PartialSuffixOrder:
    """Partially sorted suffixes.

    ``group`` holds the start index of each suffix's tie group, and ``tied`` holds the indices that are still tied.
    """

    def __init__(self, padded_text: np.ndarray, positions: np.ndarray):
        # Presort by the first eight bytes: integer sorting is fast and leaves little work for the full prefix sort.
        positions = positions[
            np.argsort(uint64_view(padded_text)[positions].byteswap())
        ]
        prefixes = (
            sliding_window_view(padded_text, PERIOD)[positions]
            .view(f"S{PERIOD}")
            .ravel()
        )
        sort_order = np.argsort(prefixes, kind="stable")
        self.positions = positions[sort_order]
        self.group = np.zeros(len(positions), np.int64)
        self.tied = np.arange(len(positions))
        self._split(prefixes[sort_order])

    def _split(self, sorted_keys: np.ndarray) -> None:
        group_starts = run_starts(sorted_keys)
        group_sizes = np.diff(group_starts, append=len(sorted_keys))
        self.group[self.tied] = np.repeat(self.tied[group_starts], group_sizes)
        self.tied = self.tied[np.repeat(group_sizes > 1, group_sizes)]

    def refine(self, keys: np.ndarray) -> None:
        """Sort each tie group by ``keys``, which has one entry per tied suffix."""
        keys = (self.group[self.tied] << 32) + keys
        sort_order = np.argsort(keys, kind="stable")
        self.positions[self.tied] = self.positions[self.tied[sort_order]]
        self._split(keys[sort_order])


class SuffixSorter:
    """Sorts suffixes of a text under 2³⁰ bytes. Memory overhead is 9 ranks per 64 bytes, plus one bucket."""

    def __init__(self, text: np.ndarray):
        self._length = len(text)
        self._padded = np.pad(text, (0, PERIOD))
        sample = np.add.outer(np.arange(0, len(text), PERIOD), COVER).ravel()
        self._ranks = np.zeros(len(sample), np.int32)
        order = _PartialSuffixOrder(self._padded, sample[sample < len(text)])
        self._ranks[self._slot(order.positions)] = order.group
        # Prefix doubling: shifting a sampled suffix by a multiple of the period gives another sampled suffix.
        step = PERIOD
        while len(tied := order.tied):
            order.refine(self._rank(order.positions[tied] + step))
            self._ranks[self._slot(order.positions[tied])] = order.group[tied]
            step *= 2

    @staticmethod
    def _slot(positions: np.ndarray) -> np.ndarray:
        return positions // PERIOD * len(COVER) + _COVER_INDEX[positions & (PERIOD - 1)]

    def _rank(self, positions: np.ndarray) -> np.ndarray:
        """Look up sample ranks. Past the end they are negative and decreasing, so shorter suffixes sort first."""
        sample_ranks = self._ranks.take(self._slot(positions), mode="clip")
        return np.where(
            positions < self._length, sample_ranks, self._length - 1 - positions
        )

    def _sort(self, positions: np.ndarray) -> np.ndarray:
        order = _PartialSuffixOrder(self._padded, positions)
        # Vectorized quicksort over all tie groups, using the middle suffix of each group as its pivot.
        while len(order.tied):
            suffixes = order.positions[order.tied]
            group_starts = run_starts(order.group[order.tied])
            group_sizes = np.diff(group_starts, append=len(suffixes))
            pivots = np.repeat(suffixes[group_starts + group_sizes // 2], group_sizes)
            shift = _COMMON_SHIFT[suffixes & (PERIOD - 1), pivots & (PERIOD - 1)]
            order.refine(
                np.sign(self._rank(suffixes + shift) - self._rank(pivots + shift))
            )
        return order.positions

    def buckets(self, positions: np.ndarray) -> Iterator[np.ndarray]:
        """Yield the suffix array of ``positions`` bucket by bucket. Equal eight-byte prefixes share a bucket."""
        prefixes = uint64_view(self._padded)[positions].byteswap()
        splitters = np.unique(np.sort(prefixes)[BUCKET_SUFFIXES::BUCKET_SUFFIXES])
        bucket_ids = np.searchsorted(splitters, prefixes, "right").astype(np.uint16)
        for bucket_id in range(len(splitters) + 1):
            yield self._sort(positions[bucket_ids == bucket_id])
