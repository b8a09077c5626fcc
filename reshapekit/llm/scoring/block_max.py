"""Exact top-k dot-product search over a block-max inverted index."""

from typing import NamedTuple

import numpy as np

from reshapekit.llm.common import arrays

# Round scores to this many decimals so that summation order cannot affect tie-breaking.
_DECIMALS = 12
# Approximate number of scores or upper bounds held in memory at once.
_CELLS = 2**19


class SparseRows(NamedTuple):
    """Concatenated sparse vectors: row ``lengths``, column indices (``terms``) and ``values``."""

    lengths: np.ndarray
    terms: np.ndarray
    values: np.ndarray

    def take(self, rows: np.ndarray) -> "SparseRows":
        """Return the vectors at the given row indices."""
        indices = arrays.concat_ranges(
            arrays.lengths_to_offsets(self.lengths)[rows], self.lengths[rows]
        )
        return SparseRows(self.lengths[rows], self.terms[indices], self.values[indices])


class BlockMaxIndex:
    """A block-max inverted index of non-negative vectors (based on Ding and Suel, 2011).

    Consecutive vectors form blocks, and each posting list stores its maximum weight per block.
    This gives an upper bound on a query's score in each block. Blocks are scanned in descending
    order of that bound until no remaining block can change the result. Storing similar vectors
    together tightens the bounds.
    """

    def __init__(self, vectors: SparseRows, n_terms: int, block_size: int = 32):
        self._block_size = block_size
        self._n_blocks = max(-(-len(vectors.lengths) // block_size), 1)
        order = np.argsort(vectors.terms, kind="stable")
        self._vectors = arrays.owners(vectors.lengths)[order]
        self._weights = vectors.values[order]

        # A segment holds the postings for one (term, block) pair.
        keys = (
            vectors.terms[order].astype(np.int64) * self._n_blocks
            + self._vectors // block_size
        )
        self._starts, self._sizes = arrays.find_runs(keys)
        self._keys = np.append(keys[self._starts], n_terms * self._n_blocks)
        self._maxima = np.maximum.reduceat(self._weights, self._starts)
        self._first_segment = np.searchsorted(
            self._keys, np.arange(n_terms + 1) * self._n_blocks
        )

    def search(self, queries: SparseRows, k: int) -> tuple[np.ndarray, np.ndarray]:
        """Return the indices and scores of each query's top ``k`` vectors, highest score first.

        Ties go to the lower index. If fewer than ``k`` vectors have a positive score, the indices
        are padded with -1.
        """
        n_queries = len(queries.lengths)
        top_ids = np.full((n_queries, k), -1)
        scores = np.zeros((n_queries, k))
        batch_size = max(_CELLS // (self._n_blocks + 8 * self._block_size), 1)
        for start in range(0, n_queries, batch_size):
            rows = np.arange(start, min(start + batch_size, n_queries))
            top_ids[rows], scores[rows] = self._search(queries.take(rows), k)
        return top_ids, scores

    def _search(self, queries: SparseRows, k: int) -> tuple[np.ndarray, np.ndarray]:
        bounds = self._bounds(queries)
        block_order = np.argsort(-bounds, axis=1)
        top_ids = np.full((len(bounds), k), -1)
        scores = np.zeros((len(bounds), k))
        active, n_scanned = np.arange(len(bounds)), 0
        while n_scanned < self._n_blocks:
            bound = bounds[active, block_order[active, n_scanned]]
            active = active[
                (bound > 0) & (bound >= scores[active, -1] - 10.0**-_DECIMALS)
            ]
            if not len(active):
                break
            blocks = block_order[active, n_scanned : n_scanned + min(n_scanned + 1, 8)]
            n_scanned += blocks.shape[1]

            vector_ids = blocks[:, :, None] * self._block_size + np.arange(
                self._block_size
            )
            candidate_ids = np.hstack(
                [top_ids[active], vector_ids.reshape(len(active), -1)]
            )
            candidate_scores = np.hstack(
                [scores[active], self._scores(queries.take(active), blocks)]
            )
            top_k = np.lexsort((candidate_ids, -candidate_scores))[:, :k]
            top_ids[active] = np.take_along_axis(candidate_ids, top_k, 1)
            scores[active] = np.take_along_axis(candidate_scores, top_k, 1)
        return top_ids, scores

    def _bounds(self, queries: SparseRows) -> np.ndarray:
        """Compute an upper bound on the score for each (query, block) pair."""
        counts = np.diff(self._first_segment)[queries.terms]
        segments = arrays.concat_ranges(self._first_segment[queries.terms], counts)
        rows = arrays.owners(queries.lengths).repeat(counts)
        flat_indices = rows * self._n_blocks + self._keys[segments] % self._n_blocks
        contributions = queries.values.repeat(counts) * self._maxima[segments]
        size = len(queries.lengths) * self._n_blocks
        return np.bincount(flat_indices, contributions, size).reshape(
            -1, self._n_blocks
        )

    def _scores(self, queries: SparseRows, blocks: np.ndarray) -> np.ndarray:
        """Compute each query's exact score against every vector in its row of ``blocks``."""
        pair_queries = queries.take(np.arange(len(blocks)).repeat(blocks.shape[1]))
        pair_ids = arrays.owners(pair_queries.lengths)
        keys = (
            pair_queries.terms.astype(np.int64) * self._n_blocks
            + blocks.ravel()[pair_ids]
        )
        segments = np.searchsorted(self._keys, keys)
        found = self._keys[segments] == keys
        sizes = self._sizes[segments[found]]
        postings = arrays.concat_ranges(self._starts[segments[found]], sizes)
        flat_indices = pair_ids[found].repeat(sizes) * self._block_size
        flat_indices += self._vectors[postings] % self._block_size
        contributions = (
            pair_queries.values[found].repeat(sizes) * self._weights[postings]
        )
        scores = np.bincount(
            flat_indices, contributions, blocks.size * self._block_size
        )
        return scores.round(_DECIMALS).reshape(len(blocks), -1)
