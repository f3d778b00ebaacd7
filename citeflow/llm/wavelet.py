"""A wavelet matrix (Claude, Navarro and Ordóñez, 2015): a sequence that can be read and searched in packed form.

Symbols are first remapped to dense codes over the sequence's own alphabet, to minimize the bits per symbol. Bit plane k
holds bit k of every symbol, most significant bit first. After each plane the symbols are stably partitioned, zeros
first, so rank can trace a position down the planes and select can trace it back up.
"""

from __future__ import annotations

from collections.abc import Mapping

import numpy as np

# Rank index: each block of a plane stores the count of preceding ones, a space overhead of 1/16.
_BLOCK_BITS = 512


def build_matrix(symbols: np.ndarray) -> dict[str, np.ndarray]:
    """Build the wavelet matrix arrays for a non-empty sequence of fewer than 2**32 small integers."""
    present = np.zeros(int(symbols.max()) + 1, bool)
    present[symbols] = True
    alphabet = np.flatnonzero(present)
    codes = (
        (np.cumsum(present) - 1).astype(np.min_scalar_type(len(alphabet))).take(symbols)
    )
    n_planes = max(len(alphabet) - 1, 1).bit_length()
    n_blocks = len(codes) // _BLOCK_BITS + 1
    planes = np.zeros((n_planes, n_blocks * _BLOCK_BITS // 8), np.uint8)
    for plane, shift in zip(planes, reversed(range(n_planes)), strict=True):
        bits = codes & (1 << shift) != 0
        plane[: -(-len(bits) // 8)] = np.packbits(bits)
        codes = np.concatenate([codes.compress(~bits), codes.compress(bits)])
    popcounts = (
        np.bitwise_count(planes.view(np.uint64))
        .reshape(n_planes, n_blocks, -1)
        .sum(axis=2)
    )
    return {
        "length": np.array([len(symbols)]),
        "alphabet": alphabet.astype(np.uint32),
        "planes": planes,
        "ones_before": (np.cumsum(popcounts, axis=1) - popcounts).astype(np.uint32),
    }


class WaveletMatrix:
    """Queries over the arrays from ``build_matrix``. All except ``decode`` read one block per plane and position."""

    def __init__(self, arrays: Mapping[str, np.ndarray]):
        self.length = int(arrays["length"][0])
        self._alphabet = arrays["alphabet"]
        self._ones_before = arrays["ones_before"].reshape(
            -1, self.length // _BLOCK_BITS + 1
        )
        self._blocks = arrays["planes"].reshape(
            *self._ones_before.shape, _BLOCK_BITS // 8
        )
        self._planes = range(len(self._blocks))
        self._zeros = [
            self.length - int(self._rank(plane, np.array([self.length]))[0])
            for plane in self._planes
        ]

    def _rank(self, plane: int, positions: np.ndarray) -> np.ndarray:
        """Count the set bits before each position."""
        blocks, bit_offsets = np.divmod(positions, _BLOCK_BITS)
        prefix_bits = np.unpackbits(self._blocks[plane, blocks], axis=1) & (
            np.arange(_BLOCK_BITS) < bit_offsets[:, None]
        )
        return self._ones_before[plane, blocks] + prefix_bits.sum(
            axis=1, dtype=np.int64
        )

    def _select(self, plane: int, bit: int, ranks: np.ndarray) -> np.ndarray:
        """Return the positions of ``bit`` at the given zero-based ranks."""
        ones_before = self._ones_before[plane].astype(np.int64)
        block_ranks = (
            ones_before
            if bit
            else np.arange(len(ones_before)) * _BLOCK_BITS - ones_before
        )
        blocks, inverse = np.unique(
            np.searchsorted(block_ranks, ranks, "right") - 1, return_inverse=True
        )
        matches = np.flatnonzero(np.unpackbits(self._blocks[plane, blocks]) == bit)
        local_positions = matches[
            np.searchsorted(matches, inverse * _BLOCK_BITS)
            + ranks
            - block_ranks[blocks[inverse]]
        ]
        return blocks[inverse] * _BLOCK_BITS + local_positions % _BLOCK_BITS

    def _step_down(
        self, plane: int, positions: np.ndarray, bits: np.ndarray | int
    ) -> np.ndarray:
        ones_before = self._rank(plane, positions)
        return np.where(bits, self._zeros[plane] + ones_before, positions - ones_before)

    def _bits_of(self, symbol: int) -> list[int]:
        code = int(np.searchsorted(self._alphabet, symbol))
        return [code >> shift & 1 for shift in reversed(self._planes)]

    def _bottom_range(self, symbol: int, start: int, end: int) -> range:
        if symbol not in self._alphabet:
            return range(0)
        bounds = np.array([start, end])
        for plane, bit in enumerate(self._bits_of(symbol)):
            bounds = self._step_down(plane, bounds, bit)
        return range(*bounds)

    def access(self, positions: np.ndarray) -> np.ndarray:
        """Return the symbols at the given positions."""
        codes = np.zeros(len(positions), np.int64)
        for plane in self._planes:
            bits = (
                self._blocks[plane].ravel()[positions >> 3] >> (7 - (positions & 7)) & 1
            )
            codes = codes << 1 | bits
            positions = self._step_down(plane, positions, bits)
        return self._alphabet[codes]

    def count(self, symbol: int, start: int = 0, end: int | None = None) -> int:
        """Count the occurrences of a symbol in ``[start, end)``."""
        return len(
            self._bottom_range(symbol, start, self.length if end is None else end)
        )

    def locate(self, symbol: int) -> np.ndarray:
        """Return all positions of a symbol in ascending order."""
        bottom_range = self._bottom_range(symbol, 0, self.length)
        positions = np.arange(bottom_range.start, bottom_range.stop)
        for plane, bit in reversed(list(enumerate(self._bits_of(symbol)))):
            positions = self._select(plane, bit, positions - bit * self._zeros[plane])
        return positions

    def decode(self) -> np.ndarray:
        """Decode the full sequence by inverting each plane's permutation, starting from the last plane."""
        codes = np.zeros(self.length, np.min_scalar_type(len(self._alphabet)))
        for shift, plane in enumerate(reversed(self._planes)):
            bits = np.unpackbits(self._blocks[plane], count=self.length).view(bool)
            lower_codes, codes = codes, np.empty_like(codes)
            codes[np.flatnonzero(~bits)] = lower_codes[: self._zeros[plane]]
            codes[np.flatnonzero(bits)] = lower_codes[self._zeros[plane] :] | 1 << shift
        return self._alphabet.take(codes)
