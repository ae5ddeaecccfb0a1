"""Exact nearest-neighbour search over sparse vectors using a block-max inverted index.

Based on Ding and Suel, "Faster top-k document retrieval using block-max indexes" (2011). Vectors
are partitioned into blocks, and each posting list stores its maximum weight per block. These
maxima give an upper bound on a query's score in each block. Blocks are scored in descending order
of upper bound until no remaining block can reach the current top-k threshold.
"""

from typing import NamedTuple

import numpy as np

from rollbook.llm import ragged

BLOCK_SIZE = 32

_INITIAL_BLOCKS = 8


class SparseRows(NamedTuple):
    """Sparse vectors with positive weights, in compressed sparse row (CSR) format."""

    terms: np.ndarray
    weights: np.ndarray
    offsets: np.ndarray


class BlockMaxIndex:
    """Inverted index for top-k dot product search. Term ids must be less than ``n_terms``."""

    def __init__(
        self, rows: SparseRows, n_terms: int, block_size: int = BLOCK_SIZE
    ) -> None:
        row_ids = ragged.row_indices(rows.offsets)
        # Cluster rows by their highest-weighted terms to keep the upper bounds tight.
        terms_by_weight = rows.terms[np.lexsort((-rows.weights, row_ids))]
        sort_keys = [
            row.tolist() for row in np.split(terms_by_weight, rows.offsets[1:])[:-1]
        ]
        self._rows = np.array(
            sorted(range(len(sort_keys)), key=sort_keys.__getitem__), np.int64
        )
        self._block_size = block_size
        self._n_blocks = -(-len(sort_keys) // block_size)

        positions = np.argsort(self._rows)[row_ids]
        order = np.lexsort((positions, rows.terms))
        terms, (blocks, slots) = rows.terms[order], np.divmod(
            positions[order], block_size
        )
        self._slots = slots.astype(np.int32)
        self._weights = rows.weights[order]

        # A run is the segment of a term's posting list that falls within one block.
        runs = np.flatnonzero(
            ragged.run_start_mask(terms) | ragged.run_start_mask(blocks)
        )
        self._run_offsets = np.append(runs, len(terms))
        self._run_blocks, self._run_maxima = blocks[runs], np.maximum.reduceat(
            self._weights, runs
        )
        self._term_offsets = np.searchsorted(terms[runs], np.arange(n_terms + 1))

    def nearest(
        self, terms: np.ndarray, weights: np.ndarray, k: int
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return up to ``k`` rows that share a term with the query, and their dot products.

        Results are sorted by descending score, with ties broken by lowest row index.
        """
        runs, run_weights = _expand_rows(self._term_offsets, terms, weights)
        blocks = self._run_blocks[runs]
        upper_bounds = np.bincount(
            blocks, run_weights * self._run_maxima[runs], self._n_blocks
        )
        pending = np.argsort(-upper_bounds)
        rows, scores = np.empty(0, np.int64), np.empty(0)
        threshold = np.finfo(float).tiny
        batch_size = _INITIAL_BLOCKS
        while len(pending := pending[upper_bounds[pending] >= threshold]):
            batch = pending[:batch_size]
            pending = pending[batch_size:]
            batch_size = 4 * batch_size
            block_offsets = np.full(self._n_blocks, -1)
            block_offsets[batch] = np.arange(len(batch)) * self._block_size
            selected = np.flatnonzero(block_offsets[blocks] >= 0)
            postings, run_indices = _expand_rows(
                self._run_offsets, runs[selected], selected
            )
            bins = block_offsets[blocks[run_indices]] + self._slots[postings]
            products = np.bincount(
                bins, run_weights[run_indices] * self._weights[postings]
            )

            block, slot = np.divmod(
                hits := np.flatnonzero(products >= threshold), self._block_size
            )
            rows = np.concatenate(
                [rows, self._rows[batch[block] * self._block_size + slot]]
            )
            scores = np.concatenate([scores, products[hits]])
            top_k = np.lexsort((rows, -scores))[:k]
            rows, scores = rows[top_k], scores[top_k]
            if len(rows) == k:
                threshold = scores[-1]
        return rows, scores


def _expand_rows(
    offsets: np.ndarray, rows: np.ndarray, values: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the flat indices spanned by ``rows``, and each row's value repeated per index."""
    lengths = offsets[rows + 1] - offsets[rows]
    return ragged.concat_ranges(offsets[rows], lengths), np.repeat(values, lengths)
