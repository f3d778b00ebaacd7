"""A lossless counting quotient filter (based on Pandey et al., SIGMOD 2017).

A key is a sequence of word ids packed into limbs of up to 64 bits. The first limb is permuted invertibly using a hash
of the other limbs. The top bits of the result are the key's *quotient*, which is stored implicitly: one bit per
quotient marks it as occupied, and the keys that share it form one *run* of slots. A slot holds either a key's full
remainder or one digit of the preceding key's count; a count of one needs no digits.

Filters are built and merged in bulk, so they need no free slots. Keys are stored in ascending order, so filters can
be partitioned by key prefix or merged without a full re-sort.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from typing import NamedTuple

import numpy as np

from citeflow.llm.arrays import mix64, lengths_to_offsets, concat_ranges, run_starts

# The SplitMix64 multipliers. They are odd, and therefore invertible modulo any power of two.
_MULTIPLIERS = (0xBF58476D1CE4E5B9, 0x94D049BB133111EB)

# Even with a tiny vocabulary, keys need enough bits to be partitioned across many filters.
_MIN_ID_BITS = 16
_MIN_DIGIT_BITS = 4


class KeyShape(NamedTuple):
    """The bit layout of keys made of ``n_words`` ids below ``n_ids``. Key arrays have one row per limb."""

    n_words: int
    n_ids: int

    @property
    def id_bits(self) -> int:
        return max((self.n_ids - 1).bit_length(), _MIN_ID_BITS)

    @property
    def limb_bits(self) -> list[int]:
        ids_per_limb = 64 // self.id_bits
        return [
            min(ids_per_limb, self.n_words - start) * self.id_bits
            for start in range(0, self.n_words, ids_per_limb)
        ]

    def _places(self) -> Iterator[tuple[int, int]]:
        """Yield the limb index and bit offset of each id."""
        ids_per_limb = 64 // self.id_bits
        return (
            (word // ids_per_limb, word % ids_per_limb * self.id_bits)
            for word in range(self.n_words)
        )

    def _stir(self, keys: np.ndarray) -> None:
        """XOR the first limb in place with a hash of the other limbs. This operation is its own inverse."""
        tail_hash = np.zeros(keys.shape[1], np.uint64)
        for limb in keys[1:]:
            tail_hash = mix64(tail_hash ^ limb)
        keys[0] ^= tail_hash >> (64 - self.limb_bits[0])

    def _scramble(self, keys: np.ndarray, multipliers: Iterable[int]) -> None:
        """Permute the first limb in place. To invert, pass the multipliers' modular inverses in reverse order."""
        first_limb, bits = keys[0], self.limb_bits[0]
        first_limb ^= first_limb >> (bits + 1) // 2
        for multiplier in multipliers:
            first_limb *= multiplier
            first_limb &= (1 << bits) - 1
            first_limb ^= first_limb >> (bits + 1) // 2

    def permute(self, ids: Iterable[np.ndarray]) -> np.ndarray:
        """Encode n-grams as keys, given one array of ids per word position."""
        limbs = [0] * len(self.limb_bits)
        for column, (limb, shift) in zip(ids, self._places(), strict=True):
            limbs[limb] |= column.astype(np.uint64) << shift
        keys = np.array(limbs)
        self._stir(keys)
        self._scramble(keys, _MULTIPLIERS)
        return keys

    def restore(self, keys: np.ndarray) -> np.ndarray:
        """Decode keys back to word ids. This is the inverse of ``permute``."""
        keys = keys.copy()
        self._scramble(
            keys,
            [pow(multiplier, -1, 1 << 64) for multiplier in reversed(_MULTIPLIERS)],
        )
        self._stir(keys)
        return np.array(
            [
                keys[limb] >> shift & (1 << self.id_bits) - 1
                for limb, shift in self._places()
            ],
            np.int64,
        )


def sum_counts_by_key(
    keys: np.ndarray, counts: np.ndarray, presorted: bool = False
) -> tuple[np.ndarray, np.ndarray]:
    """Return the distinct keys in ascending order with their summed counts. ``presorted`` merges sorted runs."""
    order = np.argsort(keys[0], kind="stable" if presorted else None)
    keys = keys.take(order, axis=1)
    counts = counts[order]
    group_starts = run_starts(*keys)
    first_limbs = keys[0, group_starts]
    if len(collisions := first_limbs[1:][first_limbs[1:] == first_limbs[:-1]]):
        tied = np.flatnonzero(np.isin(keys[0], collisions))
        order = tied[np.lexsort(keys[::-1, tied])]
        keys[:, tied], counts[tied] = keys[:, order], counts[order]
        group_starts = run_starts(*keys)
    return keys.take(group_starts, axis=1), np.add.reduceat(counts, group_starts)


def _pack_bit_planes(values: np.ndarray, bits: int) -> Iterator[np.ndarray]:
    """Yield the low ``bits`` bits of the values: one plane per whole byte, then one per remaining bit."""
    octets = values.astype("<u8", copy=False).view(np.uint8).reshape(-1, 8)
    yield from octets.T[: bits // 8]
    yield from (np.packbits(octets[:, bits // 8] & 1 << bit) for bit in range(bits % 8))


class QuotientFilter(NamedTuple):
    """Counts for the keys whose first ``prefix_bits`` bits equal ``prefix``. The prefix is not stored per key.

    ``occupied`` has one entry per quotient; ``ends_run``, ``is_digit`` and each row of ``slots`` have one per slot.
    The n-th occupied quotient corresponds to the n-th run.
    """

    shape: KeyShape
    prefix: int
    prefix_bits: int
    occupied: np.ndarray
    ends_run: np.ndarray
    is_digit: np.ndarray
    slots: np.ndarray

    @property
    def remainder_bits(self) -> int:
        """The number of bits in the first limb after the prefix and quotient. Also the width of a count digit."""
        return (
            self.shape.limb_bits[0]
            - self.prefix_bits
            - (len(self.occupied) - 1).bit_length()
        )

    @classmethod
    def build(
        cls,
        shape: KeyShape,
        keys: np.ndarray,
        counts: np.ndarray,
        prefix: int = 0,
        prefix_bits: int = 0,
    ) -> QuotientFilter:
        """Build a filter from distinct ascending keys and positive counts, with one to two quotients per key."""
        free_bits = shape.limb_bits[0] - prefix_bits
        quotient_bits = max(
            min(max(len(counts), 1).bit_length(), free_bits - _MIN_DIGIT_BITS), 0
        )
        remainder_bits = free_bits - quotient_bits
        quotients = (keys[0] >> remainder_bits & (1 << quotient_bits) - 1).view(
            np.int64
        )

        extra_counts = (counts - 1).astype(np.uint64)
        n_digits = sum(
            (extra_counts >> shift > 0).astype(np.int64)
            for shift in range(0, 63, remainder_bits)
        )
        key_slots = lengths_to_offsets(n_digits + 1)
        repeated = np.flatnonzero(n_digits)
        digit_slots = concat_ranges(key_slots[repeated] + 1, n_digits[repeated])
        key_indices = repeated.repeat(n_digits[repeated])
        slots = np.zeros((len(keys), key_slots[-1]), np.uint64)
        slots[:, key_slots[:-1]] = keys
        slots[0, digit_slots] = extra_counts[key_indices] >> (
            (digit_slots - key_slots[key_indices] - 1) * remainder_bits
        ).view(np.uint64)
        slots[0] &= (1 << remainder_bits) - 1

        occupied, (ends_run, is_digit) = np.zeros(1 << quotient_bits, bool), np.zeros(
            (2, key_slots[-1]), bool
        )
        occupied[quotients] = is_digit[digit_slots] = True
        ends_run[key_slots[run_starts(quotients)] - 1] = True
        return cls(shape, prefix, prefix_bits, occupied, ends_run, is_digit, slots)

    def _counts(self) -> np.ndarray:
        key_slots = np.flatnonzero(~self.is_digit)
        digit_slots = np.flatnonzero(self.is_digit)
        key_indices = digit_slots - np.arange(len(digit_slots)) - 1
        shifts = (digit_slots - key_slots[key_indices] - 1) * self.remainder_bits
        counts = np.ones(len(key_slots), np.int64)
        np.add.at(
            counts, key_indices, self.slots[0, digit_slots].view(np.int64) << shifts
        )
        return counts

    def entries(self) -> tuple[np.ndarray, np.ndarray]:
        """Return all keys in ascending order, and their counts."""
        key_slots = np.flatnonzero(~self.is_digit)
        high_bits = np.flatnonzero(self.occupied).view(np.uint64) + self.prefix * len(
            self.occupied
        )
        keys = self.slots.take(key_slots, axis=1)
        keys[0] |= (
            high_bits[lengths_to_offsets(self.ends_run)[key_slots]]
            << self.remainder_bits
        )
        return keys, self._counts()

    def counts_of(self, keys: np.ndarray) -> np.ndarray:
        """Look up each key's count, or 0 if absent. The rank of its quotient selects the only run that can hold it."""
        high_bits, remainders = np.divmod(keys[0], 1 << self.remainder_bits)
        prefixes, quotients = np.divmod(high_bits.view(np.int64), len(self.occupied))
        candidates = np.flatnonzero(
            (prefixes == self.prefix) & self.occupied[quotients]
        )
        runs = lengths_to_offsets(self.occupied)[quotients[candidates]]
        bounds = np.append(0, np.flatnonzero(self.ends_run) + 1)
        lengths = bounds[runs + 1] - bounds[runs]
        slots = concat_ranges(bounds[runs], lengths)
        candidates = candidates.repeat(lengths)
        probes = np.vstack([remainders, keys[1:]])[:, candidates]
        is_match = (self.slots[:, slots] == probes).all(axis=0) & ~self.is_digit[slots]
        counts = np.zeros(keys.shape[1], np.int64)
        counts[candidates[is_match]] = self._counts()[
            lengths_to_offsets(~self.is_digit)[slots[is_match]]
        ]
        return counts

    def to_bytes(self) -> bytes:
        header = np.array(
            [self.prefix, self.prefix_bits, len(self.occupied), len(self.is_digit)],
            "<u4",
        )
        bitmaps = map(np.packbits, (self.occupied, self.ends_run, self.is_digit))
        widths = [self.remainder_bits, *self.shape.limb_bits[1:]]
        planes = (
            plane
            for limb, bits in zip(self.slots, widths, strict=True)
            for plane in _pack_bit_planes(limb, bits)
        )
        return np.concatenate([header.view(np.uint8), *bitmaps, *planes]).tobytes()

    @classmethod
    def from_bytes(cls, shape: KeyShape, data: bytes) -> QuotientFilter:
        remaining = np.frombuffer(data, np.uint8)

        def read_bytes(n_bytes: int) -> np.ndarray:
            nonlocal remaining
            chunk, remaining = remaining[:n_bytes], remaining[n_bytes:]
            return chunk

        def read_bits(count: int) -> np.ndarray:
            return np.unpackbits(read_bytes((count + 7) // 8), count=count)

        prefix, prefix_bits, n_quotients, n_slots = read_bytes(16).view("<u4").tolist()
        octets = np.zeros((len(shape.limb_bits), n_slots, 8), np.uint8)
        bitmaps = [
            read_bits(count).view(bool) for count in (n_quotients, n_slots, n_slots)
        ]
        result = cls(shape, prefix, prefix_bits, *bitmaps, octets.view("<u8")[:, :, 0])
        for limb, bits in zip(
            octets, [result.remainder_bits, *shape.limb_bits[1:]], strict=True
        ):
            limb[:, : bits // 8] = (
                read_bytes(bits // 8 * n_slots).reshape(bits // 8, n_slots).T
            )
            for bit in range(bits % 8):
                limb[:, bits // 8] |= read_bits(n_slots) << bit
        return result


def merge_filter_entries(
    filters: Iterable[QuotientFilter],
) -> tuple[np.ndarray, np.ndarray]:
    """Merge the entries of several filters into distinct ascending keys and summed counts."""
    keys, counts = zip(
        *(quotient_filter.entries() for quotient_filter in filters), strict=True
    )
    return sum_counts_by_key(np.hstack(keys), np.concatenate(counts), presorted=True)


def build_filters_by_prefix(
    shape: KeyShape, keys: np.ndarray, counts: np.ndarray, prefix_bits: int
) -> Iterator[QuotientFilter]:
    """Partition ascending keys by their first ``prefix_bits`` bits, and yield one filter per distinct prefix."""
    prefixes = keys[0] >> 1 >> (shape.limb_bits[0] - prefix_bits - 1)
    bounds = [*run_starts(prefixes), len(counts)]
    for part in map(slice, bounds, bounds[1:]):
        yield QuotientFilter.build(
            shape, keys[:, part], counts[part], int(prefixes[part.start]), prefix_bits
        )
