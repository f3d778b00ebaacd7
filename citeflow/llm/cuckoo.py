"""Cuckoo filter: an approximate set of 64-bit hashes that supports deletion and uses about two bytes per entry.

Based on Fan, Andersen, Kaminsky and Mitzenmacher (CoNEXT 2014). Each hash is stored as a 16-bit fingerprint in one of
two buckets. Either bucket can be derived from the other and the fingerprint alone, so a fingerprint can be evicted to
its alternate bucket to make room. There are no false negatives, and the false positive rate is about 1 in 8,000.
"""

from __future__ import annotations

import numpy as np

from citeflow.llm.arrays import mix64

BUCKET_SLOTS = 4

# Maximum load factor of a new filter, leaving headroom for later insertions.
_INITIAL_LOAD = 0.7
_MAX_KICKS = 500


class FilterFullError(OverflowError):
    """Raised when a fingerprint cannot be inserted. The filter may have lost members and must be rebuilt."""


class CuckooFilter:
    """A fingerprint table with a power-of-two bucket count, where 0 marks an empty slot. Operations are vectorized."""

    def __init__(self, table: bytes):
        self._table = np.frombuffer(table, "<u2").reshape(-1, BUCKET_SLOTS).copy()

    @classmethod
    def holding(cls, hashes: np.ndarray) -> CuckooFilter:
        """Build a filter containing ``hashes``, doubling the table size until they fit."""
        n_buckets = 1 << int(len(hashes) / _INITIAL_LOAD / BUCKET_SLOTS).bit_length()
        while True:
            cuckoo_filter = cls(bytes(2 * BUCKET_SLOTS * n_buckets))
            try:
                cuckoo_filter.insert(hashes)
            except FilterFullError:
                if n_buckets > 64 * len(hashes):
                    raise
                n_buckets *= 2
            else:
                return cuckoo_filter

    def to_bytes(self) -> bytes:
        return self._table.tobytes()

    def _locate(self, hashes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        return (hashes & len(self._table) - 1).view(np.int64), np.maximum(
            hashes >> 48, 1
        ).astype(np.uint16)

    def _other(self, buckets: np.ndarray, fingerprints: np.ndarray) -> np.ndarray:
        return buckets ^ (
            (mix64(fingerprints.astype(np.uint64)) | 1) & len(self._table) - 1
        ).view(np.int64)

    def contains(self, hashes: np.ndarray) -> np.ndarray:
        buckets, fingerprints = self._locate(hashes)
        candidates = np.hstack(
            [self._table[buckets], self._table[self._other(buckets, fingerprints)]]
        )
        return (candidates == fingerprints[:, None]).any(axis=1)

    def insert(self, hashes: np.ndarray) -> None:
        """Insert hashes in rounds of one fingerprint per bucket, evicting a random entry if the bucket is full.

        Evicted and still-pending fingerprints try their alternate bucket in the next round.
        """
        buckets, pending = self._locate(hashes)
        rng = np.random.default_rng(len(hashes))
        for _ in range(_MAX_KICKS):
            if not len(pending):
                return
            targets, first_idx = np.unique(buckets, return_index=True)
            is_free = self._table[targets] == 0
            victim_slots = rng.integers(BUCKET_SLOTS, size=len(first_idx))
            slots = np.where(is_free.any(axis=1), is_free.argmax(axis=1), victim_slots)
            self._table[targets, slots], pending[first_idx] = (
                pending[first_idx],
                self._table[targets, slots],
            )
            buckets = self._other(buckets, pending)[pending != 0]
            pending = pending[pending != 0]
        raise FilterFullError(
            f"no place for {len(pending)} fingerprints in {len(self._table)} buckets"
        )

    def delete(self, hashes: np.ndarray) -> None:
        """Remove one fingerprint per hash. Only delete inserted hashes, or a colliding member could be removed."""
        buckets, pending = self._locate(hashes)
        for _attempt in range(2):
            for slot in range(BUCKET_SLOTS):
                matches = np.flatnonzero(self._table[buckets, slot] == pending)
                targets, first_idx = np.unique(buckets[matches], return_index=True)
                self._table[targets, slot] = 0
                buckets = np.delete(buckets, matches[first_idx])
                pending = np.delete(pending, matches[first_idx])
            buckets = self._other(buckets, pending)
        if len(pending):
            raise KeyError(f"{len(pending)} hashes were not in the filter")
