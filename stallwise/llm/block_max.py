"""Exact top-k search over sparse vectors using a block-max inverted index.

Based on Ding and Suel, "Faster Top-k Document Retrieval Using Block-Max Indexes" (2011). Vectors
are split into blocks, and each term's posting list stores its maximum weight per block. These
maxima give an upper bound on a query's score in a block. Each query scans the block with the
highest bound first, then prunes blocks whose bound is below its current k-th best score.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence
from dataclasses import dataclass

import numpy as np

from stallwise.llm.arrays import (
    slices_by_cost,
    run_offsets,
    run_indices,
    ranges,
    run_sums,
)

BLOCK_VECTORS = 512

# A posting list covering at least 1 / _DENSE_ROW_DIVISOR of a block is stored as a dense row of
# weights, because matrix multiplication is much faster than reading individual postings.
_DENSE_ROW_DIVISOR = 12
_QUERY_TERMS_PER_BATCH = 1 << 16
_MIN_QUERY_COST = 16
# Round scores before comparing them so floating-point summation order cannot affect ties.
_DECIMALS = 9


@dataclass(frozen=True)
class SparseVectors:
    """Non-negative sparse vectors, stored as ragged arrays of term ids and weights."""

    terms: np.ndarray
    weights: np.ndarray
    lengths: np.ndarray

    def take(self, indices: np.ndarray) -> SparseVectors:
        """Return the vectors at ``indices``, in the given order."""
        positions = ranges(run_offsets(self.lengths)[indices], self.lengths[indices])
        return SparseVectors(
            self.terms[positions], self.weights[positions], self.lengths[indices]
        )


@dataclass(frozen=True)
class _Block:
    """The posting lists of one block, longest first.

    Dense lists are stored in ``full_rows`` and the rest in ``postings``, as pairs of block-local
    vector id and weight.
    """

    terms: np.ndarray
    maxima: np.ndarray
    full_rows: np.ndarray
    postings: SparseVectors

    @classmethod
    def of(cls, vectors: SparseVectors, size: int) -> _Block:
        terms, list_ids, lengths = np.unique(
            vectors.terms, return_inverse=True, return_counts=True
        )
        by_length = np.argsort(-lengths, kind="stable")
        list_ids = np.argsort(by_length)[list_ids]
        lengths = lengths[by_length]
        local_ids = run_indices(vectors.lengths)
        maxima = np.zeros(len(terms))
        np.maximum.at(maxima, list_ids, vectors.weights)

        dense_rows = np.zeros(
            (np.count_nonzero(lengths * _DENSE_ROW_DIVISOR >= size), size)
        )
        is_dense = list_ids < len(dense_rows)
        dense_rows[list_ids[is_dense], local_ids[is_dense]] = vectors.weights[is_dense]
        lengths[: len(dense_rows)] = 0
        sparse_idx = np.argsort(list_ids)[np.count_nonzero(is_dense) :]
        postings = SparseVectors(
            local_ids[sparse_idx].astype(np.int16),
            vectors.weights[sparse_idx],
            lengths.astype(np.int16),
        )
        return cls(terms[by_length], maxima, dense_rows, postings)

    def scores(self, queries: SparseVectors) -> np.ndarray:
        """Compute the dot product of each query with every vector in the block.

        Query terms must be indices into the block's ``terms``.
        """
        (n_dense, size), query_ids = self.full_rows.shape, run_indices(queries.lengths)
        is_dense = queries.terms < n_dense
        dense_queries = np.zeros((len(queries.lengths), n_dense))
        dense_queries[query_ids[is_dense], queries.terms[is_dense]] = queries.weights[
            is_dense
        ]
        postings = self.postings.take(queries.terms[~is_dense])
        products = postings.weights * np.repeat(
            queries.weights[~is_dense], postings.lengths
        )
        flat_idx = (
            np.repeat(query_ids[~is_dense] * size, postings.lengths) + postings.terms
        )
        sparse_scores = np.bincount(flat_idx, products, len(dense_queries) * size)
        return dense_queries @ self.full_rows + sparse_scores.reshape(-1, size)


@dataclass(frozen=True)
class BlockMaxIndex:
    """An inverted index over ``n_terms`` terms, with ``block_vectors`` vectors per block."""

    blocks: Sequence[_Block]
    n_terms: int
    block_vectors: int

    @classmethod
    def of(
        cls,
        vectors: SparseVectors,
        n_terms: int,
        block_vectors: int = BLOCK_VECTORS,
        weigh: Callable[[SparseVectors], SparseVectors] = lambda block: block,
    ) -> BlockMaxIndex:
        """Build the index. Bounds are tightest when similar vectors are adjacent.

        ``weigh`` transforms the vectors before indexing. It is applied one block at a time to
        avoid copying the entire input.
        """
        vector_ids = np.arange(len(vectors.lengths))
        chunks = np.split(vector_ids, vector_ids[block_vectors::block_vectors])
        blocks = [
            _Block.of(weigh(vectors.take(chunk)), block_vectors) for chunk in chunks
        ]
        return cls(blocks, n_terms, block_vectors)

    def search(self, queries: SparseVectors, k: int) -> tuple[np.ndarray, np.ndarray]:
        """Return the ids and scores of each query's top ``k`` vectors by dot product.

        Ties go to the lower id. If fewer than ``k`` vectors share a term with a query, its results
        are padded with id -1 and score 0.
        """
        top_ids = np.full((len(queries.lengths), k), -1)
        top_scores = np.zeros(top_ids.shape)
        query_ids = np.arange(len(top_ids))
        for batch in slices_by_cost(
            queries.lengths + _MIN_QUERY_COST, _QUERY_TERMS_PER_BATCH
        ):
            self._search(
                queries.take(query_ids[batch]), top_ids[batch], top_scores[batch]
            )
        return top_ids, top_scores

    def _search(
        self, queries: SparseVectors, top_ids: np.ndarray, top_scores: np.ndarray
    ) -> None:
        """Update the top-k results in place, batching the queries that scan the same block."""
        term_lookup = np.full(self.n_terms, -1, np.int32)
        block_queries = [
            _restrict_to_block_terms(block, queries, term_lookup)
            for block in self.blocks
        ]
        bounds = np.array(
            [
                run_sums(
                    restricted.weights * block.maxima[restricted.terms],
                    restricted.lengths,
                )
                for block, restricted in zip(self.blocks, block_queries)
            ]
        ).round(_DECIMALS)
        is_best = bounds.argmax(axis=0) == np.arange(len(bounds))[:, None]
        for pass_mask in (is_best, ~is_best):
            for block_id, (block, bound) in enumerate(zip(self.blocks, bounds)):
                active = np.flatnonzero(
                    pass_mask[block_id] & (bound >= top_scores[:, -1]) & (bound > 0)
                )
                if len(active):
                    block_scores = block.scores(
                        block_queries[block_id].take(active)
                    ).round(_DECIMALS)
                    merge_args = (
                        top_ids[active],
                        top_scores[active],
                        block_id * self.block_vectors,
                    )
                    top_ids[active], top_scores[active] = _merge_top_k(
                        block_scores, *merge_args
                    )


def _restrict_to_block_terms(
    block: _Block, queries: SparseVectors, term_lookup: np.ndarray
) -> SparseVectors:
    """Drop query terms missing from the block and map the rest to block-local indices.

    ``term_lookup`` is a scratch buffer that must be all -1 on entry and is reset before returning.
    """
    term_lookup[block.terms] = np.arange(len(block.terms))
    local_terms = term_lookup[queries.terms]
    term_lookup[block.terms] = -1
    matched_idx = np.flatnonzero(local_terms >= 0)
    lengths = np.diff(np.searchsorted(matched_idx, run_offsets(queries.lengths)))
    return SparseVectors(
        local_terms[matched_idx], queries.weights[matched_idx], lengths
    )


def _merge_top_k(
    block_scores: np.ndarray,
    top_ids: np.ndarray,
    top_scores: np.ndarray,
    id_offset: int,
) -> tuple[np.ndarray, np.ndarray]:
    """Merge a block's scores into each query's top k. Its vector ids start at ``id_offset``."""
    thresholds = top_scores[:, -1].copy()
    k = min(top_ids.shape[1], block_scores.shape[1])
    thresholds[thresholds == 0] = np.partition(
        block_scores[thresholds == 0], -k, axis=1
    )[:, -k]
    query_ids, local_ids = np.nonzero(
        block_scores >= np.maximum(thresholds, 10.0**-_DECIMALS / 2)[:, None]
    )
    ids = np.append(top_ids, id_offset + local_ids)
    scores = np.append(top_scores, block_scores[query_ids, local_ids])
    query_ids = np.append(
        np.repeat(np.arange(len(top_ids)), top_ids.shape[1]), query_ids
    )
    top_positions = run_offsets(np.bincount(query_ids))[:-1, None] + np.arange(
        top_ids.shape[1]
    )
    best_idx = np.lexsort((ids, -scores, query_ids))[top_positions]
    return ids[best_idx], scores[best_idx]
