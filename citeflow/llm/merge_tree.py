"""Apply byte-pair encoding (BPE) merges using a segment tree.

Each leaf of a word's tree holds (rank, position) for the symbol pair starting at that position, and each internal
node holds the minimum of its children. The root is therefore the leftmost pair with the lowest rank. A merge updates
three leaves and their paths to the root, and merging stops when the root holds no mergeable pair.
"""

from __future__ import annotations

import numpy as np

from citeflow.llm.arrays import lengths_to_offsets, concat_ranges

_REMOVED = -1
_POSITION_BITS = 32
_POSITION_MASK = (1 << _POSITION_BITS) - 1

# Trees of the same size are processed as one vectorized batch. Below this many, the scalar path is faster.
_MIN_VECTORIZED_WORDS = 16


class MergeRules:
    """A vocabulary's merge rules, given as rows of (left, right, merged) ids ordered by rank."""

    def __init__(self, rules: np.ndarray, n_ids: int):
        self._stride = n_ids + 1
        self._no_rank = len(rules)
        self._merged = rules[:, 2]
        self._rank_of = {
            pair: rank
            for rank, pair in enumerate(
                (rules[:, 0] * self._stride + rules[:, 1]).tolist()
            )
        }
        sorted_pairs = [
            *sorted(self._rank_of.items()),
            (self._stride**2, self._no_rank),
        ]
        self._pairs, self._ranks = np.array(sorted_pairs).T.copy()

    def apply(
        self, symbols: np.ndarray, offsets: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Merge the symbols of a batch of words until no rule applies. Return the token ids and per-word offsets."""
        symbols = symbols.astype(np.int64)
        lengths = np.diff(offsets)
        heights = np.frexp(lengths)[1]
        for height in np.unique(heights[lengths > 1]).tolist():
            words = np.flatnonzero(heights == height)
            positions = concat_ranges(offsets[words], lengths[words])
            mask = np.arange(1 << height) < lengths[words, None]
            rows = np.full(mask.shape, _REMOVED)
            rows[mask] = symbols[positions]
            if len(words) >= _MIN_VECTORIZED_WORDS:
                symbols[positions] = self._merge_in_lockstep(rows)[mask]
            else:
                symbols[positions] = np.array(
                    [self._merge_one(row) for row in rows.tolist()]
                )[mask]
        keep_mask = symbols != _REMOVED
        return symbols[keep_mask], lengths_to_offsets(keep_mask)[offsets]

    def _leaves(
        self, left: np.ndarray, right: np.ndarray, position: np.ndarray
    ) -> np.ndarray:
        pairs = left * self._stride + right
        indices = np.searchsorted(self._pairs, pairs)
        return (
            np.where(self._pairs[indices] == pairs, self._ranks[indices], self._no_rank)
            << _POSITION_BITS
            | position
        )

    def _merge_in_lockstep(self, rows: np.ndarray) -> np.ndarray:
        """Merge all rows at once, with one tree per row. Each row ends in padding, which prevents cross-row merges."""
        size = rows.shape[1]
        symbols = rows.ravel()
        positions = np.arange(rows.size)
        next_pos = np.roll(positions, -1)
        prev_pos = np.roll(positions, 1)
        levels = [self._leaves(symbols, symbols[next_pos], positions)]
        for _ in range(size.bit_length() - 1):
            levels.append(np.minimum(levels[-1][::2], levels[-1][1::2]))
        no_pair = self._no_rank << _POSITION_BITS
        while len(roots := levels[-1][levels[-1] < no_pair]):
            merge_pos = roots & _POSITION_MASK
            left = prev_pos[merge_pos]
            removed_pos = next_pos[merge_pos]
            right = next_pos[removed_pos]
            symbols[merge_pos], symbols[removed_pos] = (
                self._merged[roots >> _POSITION_BITS],
                _REMOVED,
            )
            next_pos[merge_pos], prev_pos[right] = right, merge_pos
            levels[0][removed_pos] = no_pair
            levels[0][left] = self._leaves(symbols[left], symbols[merge_pos], left)
            levels[0][merge_pos] = self._leaves(
                symbols[merge_pos], symbols[right], merge_pos
            )
            nodes = np.concatenate([left, merge_pos, removed_pos])
            for child_level, parent_level in zip(levels, levels[1:], strict=False):
                min_values = np.minimum(child_level[nodes], child_level[nodes ^ 1])
                nodes >>= 1
                parent_level[nodes] = min_values
        return rows

    def _merge_one(self, symbols: list[int]) -> list[int]:
        size = len(symbols)
        next_pos = [*range(1, size), 0]
        prev_pos = [size - 1, *range(size - 1)]
        no_pair = self._no_rank << _POSITION_BITS
        tree = [no_pair] * (2 * size)

        def update_leaf(pos: int) -> None:
            rank = self._rank_of.get(
                symbols[pos] * self._stride + symbols[next_pos[pos]]
            )
            node = size + pos
            value = no_pair if rank is None else rank << _POSITION_BITS | pos
            while node and tree[node] != value:
                tree[node] = value
                node, value = node >> 1, min(value, tree[node ^ 1])

        for pos in range(size):
            update_leaf(pos)
        while tree[1] < no_pair:
            merge_pos = tree[1] & _POSITION_MASK
            removed_pos = next_pos[merge_pos]
            symbols[merge_pos], symbols[removed_pos] = (
                int(self._merged[tree[1] >> _POSITION_BITS]),
                _REMOVED,
            )
            next_pos[merge_pos], prev_pos[next_pos[removed_pos]] = (
                next_pos[removed_pos],
                merge_pos,
            )
            for pos in (removed_pos, prev_pos[merge_pos], merge_pos):
                update_leaf(pos)
        return symbols
