"""Minimum edit distance between a pattern and any substring of a text.

Implements the bit-parallel algorithm of Myers, "A fast bit-vector algorithm for approximate string
matching based on dynamic programming" (1999). Each column of the DP table is encoded as two bit
vectors marking the cells that differ from the cell above by +1 (``v_pos``) and -1 (``v_neg``).
"""

from collections import defaultdict
from typing import TypeVar

import numpy as np

WORD_BITS = 64

Bits = TypeVar("Bits", int, np.ndarray)


def _next_column(
    matches: Bits, v_pos: Bits, v_neg: Bits
) -> tuple[Bits, Bits, Bits, Bits]:
    """Return the next column's vertical (+1, -1) and horizontal (+1, -1) delta bit vectors."""
    diag_zero = (((matches & v_pos) + v_pos) ^ v_pos) | matches | v_neg
    h_pos = v_neg | ~(diag_zero | v_pos)
    h_neg = v_pos & diag_zero
    h_pos_shifted = h_pos << 1
    return (
        (h_neg << 1) | ~(diag_zero | h_pos_shifted),
        h_pos_shifted & diag_zero,
        h_pos,
        h_neg,
    )


def substring_distance(pattern: str, text: str) -> int:
    """Return the minimum substring edit distance for a single pattern of any length."""
    char_masks: dict[str, int] = defaultdict(int)
    for i, char in enumerate(pattern):
        char_masks[char] |= 1 << i
    mask = (1 << len(pattern)) - 1
    high_bit = mask - (mask >> 1)
    v_pos = mask
    v_neg = 0
    distance = len(pattern)
    min_distance = len(pattern)
    for char in text:
        v_pos, v_neg, h_pos, h_neg = _next_column(
            char_masks[char], v_pos & mask, v_neg & mask
        )
        if h_pos & high_bit:
            distance += 1
        elif h_neg & high_bit:
            distance -= 1
            min_distance = min(min_distance, distance)
    return min_distance


def substring_distances(
    patterns: np.ndarray, lengths: np.ndarray, texts: np.ndarray
) -> np.ndarray:
    """Compute substring edit distances, vectorised over paired rows of ``patterns`` and ``texts``.

    ``patterns`` is padded to WORD_BITS columns. ``lengths`` gives each pattern's unpadded length,
    which must be at least 1.
    """
    high_bit = np.uint64(1) << (lengths - 1).astype(np.uint64)
    v_neg = np.zeros(len(patterns), np.uint64)
    v_pos = ~v_neg
    distance = lengths.copy()
    min_distance = lengths.copy()
    for symbols in texts.T:
        matches = np.packbits(patterns == symbols[:, None], bitorder="little").view(
            "<u8"
        )
        v_pos, v_neg, h_pos, h_neg = _next_column(matches, v_pos, v_neg)
        distance += (h_pos & high_bit) != 0
        distance -= (h_neg & high_bit) != 0
        np.minimum(min_distance, distance, out=min_distance)
    return min_distance
