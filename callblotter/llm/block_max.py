"""Exact nearest-neighbour search by cosine similarity, using a block-max inverted index (Ding and Suel, 2011).

The indexed vectors are split into blocks, and each term's posting list stores its maximum weight per block. These
maxima give an upper bound on the score of any vector in a block. A query scans blocks in descending order of bound
and stops at the first that cannot beat its k-th best score. The search is vectorised across a batch of queries.
"""

from typing import NamedTuple

import numpy as np

from callblotter.llm.arrays import (
    counts_to_offsets,
    counts_to_parent_indices,
    concat_ranges,
    slice_by_cost,
)

BLOCK = 128

_CELLS_PER_STEP = 2_000_000

# Each neighbour is packed into an integer sort key (higher is better): scaled cosine, then reversed row index.
_COSINE_SCALE = 10**12
_MAX_ROWS = 2**23


class Vectors(NamedTuple):
    """Sparse vectors with positive weights, stored contiguously. Vector `i` has `counts[i]` terms and weights."""

    counts: np.ndarray
    terms: np.ndarray
    weights: np.ndarray

    def take(self, rows: np.ndarray) -> "Vectors":
        entries = concat_ranges(counts_to_offsets(self.counts)[rows], self.counts[rows])
        return Vectors(self.counts[rows], self.terms[entries], self.weights[entries])


class BlockMaxIndex:
    """Inverted index of unit vectors over terms 0 to `n_terms` - 1. Prunes best when similar vectors are adjacent."""

    def __init__(self, vectors: Vectors, n_terms: int):
        if len(vectors.counts) > _MAX_ROWS - BLOCK:
            raise ValueError(f"An index holds fewer than {_MAX_ROWS - BLOCK} vectors.")
        rows = counts_to_parent_indices(vectors.counts)
        self._blocks = len(vectors.counts) // BLOCK + 1
        cells = vectors.terms * self._blocks + rows // BLOCK
        order = np.argsort(cells, kind="stable")
        self._starts = counts_to_offsets(
            np.bincount(cells, minlength=n_terms * self._blocks)
        )
        self._slots = (rows[order] % BLOCK).astype(np.uint8)
        self._weights = vectors.weights[order]
        self._maxima = np.zeros((n_terms, self._blocks))
        np.maximum.at(self._maxima.reshape(-1), cells, vectors.weights)

    def search(self, queries: Vectors, k: int) -> tuple[np.ndarray, np.ndarray]:
        """Return row indices and cosine similarities of each query's `k` nearest vectors, breaking ties by row.

        Vectors that share no term with a query are excluded. Missing results are padded with row -1 and cosine 0.
        """
        top_k = np.zeros((len(queries.counts), k), np.int64)
        non_empty = np.flatnonzero(queries.counts)
        for chunk in slice_by_cost(
            queries.counts[non_empty] * max(BLOCK, self._blocks), _CELLS_PER_STEP
        ):
            top_k[non_empty[chunk]] = self._search_together(
                queries.take(non_empty[chunk]), k
            )
        scaled_cosines, reversed_rows = np.divmod(top_k[:, ::-1], _MAX_ROWS)
        return (
            np.where(scaled_cosines > 0, _MAX_ROWS - 1 - reversed_rows, -1),
            scaled_cosines / _COSINE_SCALE,
        )

    def _search_together(self, queries: Vectors, k: int) -> np.ndarray:
        """Return the encoded top `k` neighbours of each query in the batch, worst first."""
        contributions = queries.weights[:, None] * self._maxima[queries.terms]
        bounds = np.minimum(
            np.add.reduceat(contributions, counts_to_offsets(queries.counts)[:-1])
            + 1e-14,
            1,
        )
        encoded_bounds = _encode_neighbours(bounds, np.arange(self._blocks) * BLOCK)
        top_k = np.full((len(bounds), k), _MAX_ROWS - 1)
        active = np.arange(len(bounds))
        for blocks in np.argsort(-encoded_bounds, axis=1).T:
            active = active[encoded_bounds[active, blocks[active]] > top_k[active, 0]]
            if not len(active):
                break
            cosines = self._score(queries.take(active), blocks[active])
            candidates = _encode_neighbours(
                cosines, blocks[active, None] * BLOCK + np.arange(BLOCK)
            )
            top_k[active] = np.sort(np.hstack([top_k[active], candidates]), axis=1)[
                :, -k:
            ]
        return top_k

    def _score(self, queries: Vectors, blocks: np.ndarray) -> np.ndarray:
        """Compute the cosine similarity between query `i` and every vector in block `blocks[i]`."""
        query_idx = counts_to_parent_indices(queries.counts)
        cells = queries.terms * self._blocks + blocks[query_idx]
        lengths = self._starts[cells + 1] - self._starts[cells]
        postings = concat_ranges(self._starts[cells], lengths)
        products = np.repeat(queries.weights, lengths) * self._weights[postings]
        sums = np.bincount(
            np.repeat(query_idx, lengths) * BLOCK + self._slots[postings],
            products,
            len(blocks) * BLOCK,
        )
        return sums.reshape(-1, BLOCK)


def _encode_neighbours(cosines: np.ndarray, rows: np.ndarray) -> np.ndarray:
    return np.rint(cosines * _COSINE_SCALE).astype(np.int64) * _MAX_ROWS + (
        _MAX_ROWS - 1 - rows
    )
