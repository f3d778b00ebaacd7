"""Exact nearest-neighbour search by dot product using a block-max inverted index (Ding and Suel, SIGIR 2011).

Rare terms have short posting lists, which are scanned in full. The long posting lists of common terms are stored in
blocks of examples, along with each term's maximum weight per block. These maxima give an upper bound on the score of
any example in a block. For each query, the blocks with the highest bounds are scored first, and the rest are pruned
unless their bound reaches the current k-th best score. Queries are processed in batches.
"""

from __future__ import annotations

import numpy as np

from citeflow.llm.arrays import lengths_to_offsets, segment_ids, concat_ranges

BLOCK_EXAMPLES = 256

# A posting list is long if it contains at least one in this many examples. Long lists are stored densely in each block.
_LONG_LIST_SHARE = 16

# Fraction of blocks scored up front to establish the pruning threshold.
_FIRST_BLOCKS = 0.2

# Approximate number of array cells per query batch, counting both scores and postings from short lists.
_BATCH_CELLS = 1 << 21


def quantize_weights(weights: np.ndarray) -> np.ndarray:
    """Quantize unit-vector weights to 24 bits so that dot products do not depend on summation order."""
    return (np.maximum(np.rint(weights * (1 << 24)), 1) / (1 << 24)).astype(np.float32)


def _kth_highest_score(scores: np.ndarray, k: int) -> np.ndarray:
    """Return the k-th highest score in each row, clamped to be strictly positive."""
    index = max(scores.shape[1] - k, 0)
    return np.maximum(
        np.partition(scores, index, axis=1)[:, index : index + 1], np.finfo(float).tiny
    )


def _order_by_similarity(matrix: np.ndarray) -> np.ndarray:
    """Return an ordering that puts vectors with similar terms in the same blocks, keeping other blocks' maxima low.

    Vector and term positions are alternately set to the weighted mean of each other, which clusters them by language.
    """
    positions = np.arange(matrix.shape[1], dtype=matrix.dtype)
    epsilon = np.finfo(matrix.dtype).tiny
    for weights in (matrix, matrix.T) * 3 + (matrix,):
        positions = weights @ positions / (weights.sum(axis=1) + epsilon)
    return np.argsort(positions, kind="stable")


class BlockMaxIndex:
    """Inverted index of sparse vectors with positive weights. Vector i has ``terms[offsets[i]:offsets[i + 1]]``."""

    def __init__(
        self, offsets: np.ndarray, terms: np.ndarray, weights: np.ndarray, n_terms: int
    ):
        n_vectors = len(offsets) - 1
        doc_freqs = np.bincount(terms, minlength=n_terms)
        n_padded = (n_vectors // BLOCK_EXAMPLES + 1) * BLOCK_EXAMPLES
        is_long = doc_freqs * _LONG_LIST_SHARE >= n_padded
        self._column = np.where(is_long, np.cumsum(is_long) - 1, -1).astype(np.int32)

        vector_ids = segment_ids(offsets).astype(np.int32)
        is_dense = is_long[terms]
        matrix = np.zeros((n_padded, is_long.sum()), weights.dtype)
        matrix[vector_ids[is_dense], self._column[terms[is_dense]]] = weights[is_dense]
        self._vector_at = _order_by_similarity(matrix)
        self._blocks = []
        for block in np.split(matrix[self._vector_at], n_padded // BLOCK_EXAMPLES):
            columns = np.flatnonzero(block.any(axis=0))
            self._blocks.append((columns, np.ascontiguousarray(block[:, columns].T)))
        self._maxima = np.maximum.reduceat(
            matrix[self._vector_at], np.arange(0, n_padded, BLOCK_EXAMPLES)
        ).T

        term_order = np.argsort(terms[~is_dense], kind="stable")
        self._places = np.argsort(self._vector_at).astype(np.min_scalar_type(n_padded))[
            vector_ids[~is_dense][term_order]
        ]
        self._weights = weights[~is_dense][term_order]
        self._postings_of = lengths_to_offsets(doc_freqs * ~is_long)

    def nearest(
        self, offsets: np.ndarray, terms: np.ndarray, weights: np.ndarray, k: int
    ) -> tuple[np.ndarray, ...]:
        """Return each query's top-k vector IDs, their scores, and the number of blocks scored.

        Only vectors that share a term with the query are returned, and ties go to the lowest ID. IDs and scores are
        matrices with k columns, sorted by descending score. A score of 0 marks an empty entry.
        """
        posting_offsets = lengths_to_offsets(
            self._postings_of[terms + 1] - self._postings_of[terms]
        )[offsets]
        batch_ids = (posting_offsets + np.arange(len(offsets)) * len(self._vector_at))[
            :-1
        ] // _BATCH_CELLS
        boundaries = np.flatnonzero(np.diff(batch_ids, prepend=-1, append=-1))
        top_ids = np.zeros((len(batch_ids), k), np.int32)
        top_scores = np.zeros((len(batch_ids), k))
        n_blocks = np.zeros(len(batch_ids), np.int64)
        for start, end in zip(boundaries[:-1], boundaries[1:], strict=True):
            batch = slice(offsets[start], offsets[end])
            scores, n_blocks[start:end] = self._scores(
                offsets[start : end + 1], terms[batch], weights[batch], k
            )
            indices = np.flatnonzero(scores >= _kth_highest_score(scores, k))
            (query_ids, positions), candidate_scores = np.divmod(
                indices, scores.shape[1]
            ), scores.take(indices)
            order = np.lexsort(
                (self._vector_at[positions], -candidate_scores, query_ids)
            )
            ranks = (
                np.arange(len(query_ids))
                - lengths_to_offsets(np.bincount(query_ids))[query_ids]
            )
            indices = (start + query_ids[ranks < k], ranks[ranks < k])
            order = order[ranks < k]
            top_ids[indices], top_scores[indices] = (
                self._vector_at[positions[order]],
                candidate_scores[order],
            )
        return top_ids, top_scores, n_blocks

    def _scores(
        self, offsets: np.ndarray, terms: np.ndarray, weights: np.ndarray, k: int
    ) -> tuple[np.ndarray, ...]:
        """Return a query-by-position score matrix and the number of blocks scored per query.

        Scores are exact in every block that could contain a top-k result, and partial in pruned blocks.
        """
        query_ids = segment_ids(offsets)
        weights = weights.astype(float)
        shape = (len(offsets) - 1, len(self._vector_at))
        lengths = self._postings_of[terms + 1] - self._postings_of[terms]
        postings = concat_ranges(self._postings_of[terms], lengths)
        flat_indices = np.repeat(query_ids * shape[1], lengths)
        products = np.repeat(weights, lengths)
        flat_indices += self._places.take(postings)
        products *= self._weights.take(postings)
        scores = (
            np.bincount(flat_indices, products, shape[0] * shape[1])
            .astype(float, copy=False)
            .reshape(shape)
        )

        dense_queries = np.zeros((shape[0], len(self._maxima)))
        is_dense = self._column[terms] >= 0
        dense_queries[query_ids[is_dense], self._column[terms[is_dense]]] = weights[
            is_dense
        ]
        block_scores = scores.reshape(shape[0], -1, BLOCK_EXAMPLES)
        max_gains = dense_queries @ self._maxima
        bounds = block_scores.max(axis=2) + max_gains

        def score_blocks(mask: np.ndarray) -> np.ndarray:
            for block_id in np.flatnonzero(mask.any(axis=0)):
                rows, (columns, block) = (
                    np.flatnonzero(mask[:, block_id]),
                    self._blocks[block_id],
                )
                block_scores[rows, block_id] += (
                    dense_queries[rows].take(columns, axis=1) @ block
                )
            return mask

        first_pass = score_blocks(
            (max_gains > 0)
            & (bounds >= np.quantile(bounds, 1 - _FIRST_BLOCKS, axis=1, keepdims=True))
        )
        second_pass = score_blocks(
            (max_gains > 0) & (bounds >= _kth_highest_score(scores, k)) & ~first_pass
        )
        return scores, (first_pass | second_pass).sum(axis=1)
