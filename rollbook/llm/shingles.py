"""Word shingling and exact comparison of shingle sets.

A shingle is represented by a 64-bit hash of its words.
"""

from hashlib import blake2b

import numpy as np
import pyarrow as pa

from rollbook.llm import ragged
from rollbook.llm.words import GOLDEN_GAMMA, Words, mix64

_MATRIX_CELLS = 2**22


def shingle_sets(texts: pa.Array, width: int) -> tuple[np.ndarray, np.ndarray]:
    """Return each text's sorted, distinct shingles of ``width`` words, and the set offsets.

    A text with fewer than ``width`` words yields one shingle, and a text with no words yields none.
    """
    words = Words.of(texts)
    word_counts = np.diff(words.offsets)
    padded_offsets = ragged.lengths_to_offsets(np.maximum(word_counts, width))
    padded_hashes = np.zeros(padded_offsets[-1] + width, np.uint64)
    padded_hashes[ragged.concat_ranges(padded_offsets[:-1], word_counts)] = (
        words.hashes()
    )
    rolling_hashes = padded_hashes[:-width].copy()
    for shift in range(1, width):
        rolling_hashes *= GOLDEN_GAMMA
        rolling_hashes += padded_hashes[shift : shift - width]
    shingle_counts = np.maximum(word_counts - width + 1, word_counts > 0)
    shingles = mix64(
        rolling_hashes[ragged.concat_ranges(padded_offsets[:-1], shingle_counts)]
    )
    return ragged.unique_per_row(shingles, ragged.lengths_to_offsets(shingle_counts))


def set_digests(shingles: np.ndarray, offsets: np.ndarray) -> list[bytes]:
    """Return a 128-bit digest of each sorted shingle set."""
    return [
        blake2b(row, digest_size=16).digest()
        for row in np.split(shingles, offsets[1:-1])
    ]


def meets_jaccard_threshold(overlap, left_size, right_size, threshold_percent: int):
    """Check whether Jaccard similarity meets the threshold. Accepts NumPy arrays or Columns."""
    return 100 * overlap >= threshold_percent * (left_size + right_size - overlap)


def pairwise_overlaps(left: pa.ListArray, right: pa.ListArray) -> np.ndarray:
    """Return the intersection size of ``left[i]`` and ``right[i]`` for each row."""
    pairs = zip(_split_sets(left), _split_sets(right), strict=True)
    return np.array(
        [len(np.intersect1d(*pair, assume_unique=True)) for pair in pairs], np.int64
    )


def _split_sets(sets: pa.ListArray) -> list[np.ndarray]:
    values, offsets = ragged.flat_values(sets)
    return np.split(values, offsets[1:])[:-1]


def overlap_matrix(sets: pa.ListArray) -> np.ndarray:
    """Return each set's intersection size with every other set. The set count must be bounded."""
    values, offsets = ragged.flat_values(sets)
    _, inverse, counts = np.unique(values, return_inverse=True, return_counts=True)
    shared = counts[inverse] > 1
    rows = ragged.row_indices(offsets)[shared]
    columns = np.cumsum(counts > 1)[inverse[shared]]
    overlaps = np.zeros((len(sets), len(sets)))
    block_width = max(1, min(_MATRIX_CELLS // len(sets), columns.max(initial=0) + 1))
    blocks, columns = np.divmod(columns, block_width)
    for block in np.unique(blocks):
        incidence = np.zeros((len(sets), block_width), np.float32)
        incidence[rows[blocks == block], columns[blocks == block]] = 1
        overlaps += incidence @ incidence.T
    return overlaps
