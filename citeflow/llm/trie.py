"""An Elias-Fano trie of n-grams (Pibiri and Venturini, "Efficient Data Structures for Massive N-Gram Datasets").

Each level stores the children of all nodes in the previous level. A child's word id is offset by the last value of the
preceding context, so the level's values form one non-decreasing sequence, as do the pointers into it. Both are
Elias-Fano encoded. Probabilities are quantised to one byte each on a logarithmic scale.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

import numpy as np

from citeflow.llm.arrays import (
    uint64_view,
    lengths_to_offsets,
    concat_ranges,
    run_starts,
)

# Word id 0 marks out-of-vocabulary words and padding past the end of a text. It is never stored.
NO_WORD = 0

# Six codes per power of two keep the error within 6% for probabilities down to 2**-42. The last code represents zero.
_CODES_PER_BIT = 6
_ZERO_CODE = 255
CODE_TO_PROBABILITY = np.append(np.exp2(-np.arange(_ZERO_CODE) / _CODES_PER_BIT), 0)

_HEADER_BYTES = 24

# Select index: each sequence stores the position of every 1,024th one and zero in its high bits.
_SAMPLE_BITS = 10


def quantise(probabilities: np.ndarray) -> np.ndarray:
    return np.clip(
        np.rint(-_CODES_PER_BIT * np.log2(probabilities)), 0, _ZERO_CODE - 1
    ).astype(np.uint8)


def encode_elias_fano(values: np.ndarray) -> np.ndarray:
    """Encode a non-empty, non-decreasing sequence as bytes: packed low bits, then the high bits in unary."""
    n_low = max((int(values[-1]) // len(values)).bit_length() - 1, 0)
    high = np.zeros(len(values) + (values[-1] >> n_low) + 1, bool)
    high[(values >> n_low) + np.arange(len(values))] = True
    low = np.unpackbits(values.astype("<i8").view(np.uint8), bitorder="little").reshape(
        -1, 64
    )[:, :n_low]
    header = np.array([len(values), n_low, len(high)], "<i8").view(np.uint8)
    samples = [
        np.append(np.flatnonzero(high == bit)[:: 1 << _SAMPLE_BITS], len(high) - 1)
        for bit in (0, 1)
    ]
    samples = np.concatenate(samples).astype("<u4").view(np.uint8)
    return np.concatenate(
        [
            header,
            samples,
            np.pad(np.packbits(low, bitorder="little"), (0, 8)),
            np.packbits(high),
        ]
    )


class EliasFanoSequence:
    """Zero-copy reader for the output of ``encode_elias_fano``."""

    def __init__(self, encoded: np.ndarray):
        length, self._n_low, n_high = encoded[:_HEADER_BYTES].view("<i8").tolist()
        self._n_zeros = n_high - length
        n_samples = [
            ((count - 1) >> _SAMPLE_BITS) + 2 for count in (self._n_zeros, length)
        ]
        low_start = _HEADER_BYTES + 4 * sum(n_samples)
        self._samples = np.split(
            encoded[_HEADER_BYTES:low_start].view("<u4"), n_samples[:1]
        )
        self._low = uint64_view(encoded[low_start:])
        self._high = encoded[-n_high // 8 :]

    def _select(self, bit: int, ranks: np.ndarray) -> np.ndarray:
        """Return the positions of ``bit`` at the given ranks. Only the enclosing sample blocks are read, once each."""
        samples = self._samples[bit]
        blocks = ranks >> _SAMPLE_BITS
        unique_blocks = np.flatnonzero(np.bincount(blocks))
        starts = samples[unique_blocks].astype(np.int64)
        n_bytes = (samples[unique_blocks + 1] >> 3) - (starts >> 3) + 1
        matches = np.flatnonzero(
            np.unpackbits(self._high[concat_ranges(starts >> 3, n_bytes)]) == bit
        )
        local_starts = 8 * lengths_to_offsets(n_bytes)[:-1] + (starts & 7)
        rank_offsets, bit_offsets = np.zeros((2, len(samples)), np.int64)
        rank_offsets[unique_blocks] = (unique_blocks << _SAMPLE_BITS) - np.searchsorted(
            matches, local_starts
        )
        bit_offsets[unique_blocks] = starts - local_starts
        return matches.take(ranks - rank_offsets.take(blocks)) + bit_offsets.take(
            blocks
        )

    def _first_with_high(self, high: np.ndarray) -> np.ndarray:
        zero_ranks = np.clip(high - 1, 0, self._n_zeros - 1)
        return (self._select(0, zero_ranks) - zero_ranks) * (high > 0)

    def _low_bits(self, indices: np.ndarray) -> np.ndarray:
        bit_offsets = indices * self._n_low
        return (
            self._low[bit_offsets >> 3].view(np.int64) >> (bit_offsets & 7)
            & (1 << self._n_low) - 1
        )

    def get(self, indices: np.ndarray) -> np.ndarray:
        return (self._select(1, indices) - indices) << self._n_low | self._low_bits(
            indices
        )

    def successor(self, values: np.ndarray) -> np.ndarray:
        """Return the index of the first entry >= each value, or the sequence length if there is none."""
        high = values >> self._n_low
        begin = self._first_with_high(high)
        end = self._first_with_high(high + 1)
        rows = np.flatnonzero(begin < end)
        left = begin[rows]
        right = end[rows]
        low = values[rows] & (1 << self._n_low) - 1
        while len(rows):
            middle = (left + right) >> 1
            is_below = self._low_bits(middle) < low
            left = np.where(is_below, middle + 1, left)
            right = np.where(is_below, right, middle)
            begin[rows] = left
            active = np.flatnonzero(left < right)
            rows = rows[active]
            left = left[active]
            right = right[active]
            low = low[active]
        return begin


def build_trie(
    ngrams: Sequence[np.ndarray], divisors: np.ndarray, counts: np.ndarray
) -> dict[str, np.ndarray]:
    """Build the trie levels from n-gram counts. The input must include every n-gram for each two-word prefix in it.

    A node's ``share`` is the probability mass contributed by its own count, and its ``backoff`` is the weight left for
    the lower-order context after its children's shares. A bigram's share is its count divided by the divisor of its
    first word. Higher-order n-grams use an absolute discount of one, so singletons have no share and are pruned.
    """
    arrays = {}
    id_bound = max(int(words.max(initial=0)) for words in ngrams) + 1
    rows = np.arange(len(counts))
    nodes = np.zeros(len(counts), np.int64)
    totals = np.ones(1)
    for depth, words in enumerate(ngrams, start=1):
        keys, nodes = np.unique(nodes * id_bound + words[rows], return_inverse=True)
        parent_totals = totals
        totals = np.bincount(nodes, counts[rows])
        keep_mask = (keys % id_bound != NO_WORD) & (totals > (depth > 2))
        rows = rows[keep_mask[nodes]]
        nodes = (np.cumsum(keep_mask) - 1)[nodes[keep_mask[nodes]]]
        (parents, word_ids), totals = (
            np.divmod(keys[keep_mask], id_bound),
            totals[keep_mask],
        )

        gaps = np.diff(word_ids, prepend=0)
        first_children = run_starts(parents)
        gaps[first_children] = word_ids[first_children]
        arrays[f"values{depth}"] = encode_elias_fano(lengths_to_offsets(gaps))
        arrays[f"pointers{depth}"] = encode_elias_fano(
            lengths_to_offsets(np.bincount(parents, minlength=len(parent_totals)))
        )
        if depth == 2:
            arrays["share2"] = quantise(
                np.bincount(nodes, counts[rows] / divisors[rows])
            )
        elif depth > 2:
            arrays[f"share{depth}"] = quantise((totals - 1) / parent_totals[parents])
            arrays[f"backoff{depth - 1}"] = quantise(
                1 - np.bincount(parents, totals - 1, len(parent_totals)) / parent_totals
            )
    return arrays


class Trie:
    """N-gram lookups over the arrays produced by ``build_trie``."""

    def __init__(self, arrays: Mapping[str, np.ndarray], order: int):
        self._arrays = arrays
        self._levels = [
            (
                EliasFanoSequence(arrays[f"pointers{depth}"]),
                EliasFanoSequence(arrays[f"values{depth}"]),
            )
            for depth in range(1, order + 1)
        ]

    def look_up(self, ngrams: Sequence[np.ndarray]) -> np.ndarray:
        """Return the quantised codes along each n-gram's path: bigram share, bigram backoff, trigram share, and so on.

        Nodes missing from the trie get a share of zero and a backoff weight of one.
        """
        codes = np.zeros((len(ngrams[0]), 2 * len(ngrams) - 3), np.uint8)
        codes[:, ::2] = _ZERO_CODE
        rows = np.arange(len(codes))
        nodes = np.zeros(1, np.int64)
        for depth, (words, (pointers, values)) in enumerate(
            zip(ngrams, self._levels, strict=True), start=1
        ):
            begin = pointers.get(nodes)
            end = pointers.get(nodes + 1)
            targets = values.get(begin) + words[rows]
            indices = np.minimum(values.successor(targets), end)
            matched = np.flatnonzero(
                (indices > begin) & (values.get(indices) == targets)
            )
            rows, nodes = rows[matched], indices[matched] - 1
            for column, name in enumerate(
                (f"share{depth}", f"backoff{depth}"), start=2 * depth - 4
            ):
                if name in self._arrays:
                    codes[rows, column] = self._arrays[name][nodes]
        return codes
