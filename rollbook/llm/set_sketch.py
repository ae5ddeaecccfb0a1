"""SetSketch, from Ertl, "SetSketch: filling the gap between MinHash and HyperLogLog" (2021).

Each element generates points with exponentially distributed spacing and assigns each point to a
register. A register stores the truncated logarithm of its minimum point. The sketch of a union is
therefore the element-wise maximum of the sketches, and the probability that two sets collide in a
register is at least their Jaccard similarity.
"""

import math

import numpy as np

from rollbook.llm import ragged
from rollbook.llm.words import GOLDEN_GAMMA, mix64

NUM_REGISTERS = 128

# The paper's base and rate parameters for 16-bit registers.
_BASE, _RATE = 1.001, 20.0
_MAX_REGISTER_VALUE = 2**16 - 1

_POINTS_PER_BATCH = 2**16
_SEARCH_STEPS = 24


def sketch_sets(elements: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Return NUM_REGISTERS registers per set of 64-bit hashes, all zero for an empty set."""
    minima = np.full((len(offsets) - 1, NUM_REGISTERS), np.inf)
    set_ids = ragged.row_indices(offsets)
    last_points = np.zeros(len(elements))
    n_drawn = 0
    while len(elements):
        draws = np.arange(n_drawn + 1, n_drawn + n_drawn // 2 + 2, dtype=np.uint64)[
            :, None
        ]
        batch_size = max(1, _POINTS_PER_BATCH // len(draws))
        for batch in (
            slice(i, i + batch_size) for i in range(0, len(elements), batch_size)
        ):
            bits = mix64(elements[batch] + draws * GOLDEN_GAMMA)
            uniform = ((bits >> 12).view(np.int64) + 0.5) / 2**52
            points = last_points[batch] - np.log(uniform).cumsum(axis=0)
            flat_idx = set_ids[batch] * NUM_REGISTERS + (
                bits & (NUM_REGISTERS - 1)
            ).view(np.int64)
            np.minimum.at(minima.ravel(), flat_idx.ravel(), points.ravel())
            last_points[batch] = points[-1]
        n_drawn += len(draws)
        # An element's points only increase, so drop it once they exceed all minima of its set.
        active = np.flatnonzero(last_points < minima.max(axis=1)[set_ids])
        elements, set_ids, last_points = (
            elements[active],
            set_ids[active],
            last_points[active],
        )
    registers = np.floor(1 - np.log(minima / (_RATE * NUM_REGISTERS)) / math.log(_BASE))
    return registers.clip(0, _MAX_REGISTER_VALUE).astype("<u2")


def count_shared_bands(sketches: np.ndarray, band_size: int) -> np.ndarray:
    """Count the LSH bands in which each sketch collides with a non-identical sketch."""
    _, unique_idx, inverse = np.unique(
        _as_bytes(sketches), return_index=True, return_inverse=True
    )
    shared_counts = np.zeros(len(unique_idx), np.int32)
    for start in range(0, NUM_REGISTERS - band_size + 1, band_size):
        band_keys = _as_bytes(sketches[unique_idx, start : start + band_size])
        _, bucket_ids, bucket_sizes = np.unique(
            band_keys, return_inverse=True, return_counts=True
        )
        shared_counts += bucket_sizes[bucket_ids] > 1
    return shared_counts[inverse]


def _as_bytes(rows: np.ndarray) -> np.ndarray:
    return np.ascontiguousarray(rows).view(f"V{rows[0].nbytes}").ravel()


class JointEstimate:
    """Jaccard similarity estimator for pairs of sketches with known set cardinalities."""

    def __init__(
        self,
        left: np.ndarray,
        right: np.ndarray,
        left_size: np.ndarray,
        right_size: np.ndarray,
    ) -> None:
        self._greater = (left > right).sum(axis=1)
        self._less = (left < right).sum(axis=1)
        self._left_share = left_size / (left_size + right_size)
        self._ceiling = np.minimum(left_size, right_size) / np.maximum(
            left_size, right_size
        )

    def _log_likelihood(self, similarity: np.ndarray | float) -> np.ndarray:
        left = self._left_share
        right = 1 - self._left_share
        p_greater, p_less = (
            -np.log1p(-exclusive_fraction * (_BASE - 1) / _BASE) / math.log(_BASE)
            for exclusive_fraction in (
                left - right * similarity,
                right - left * similarity,
            )
        )
        counts = self._greater, self._less, NUM_REGISTERS - self._greater - self._less
        probs = np.maximum(
            [p_greater, p_less, 1 - p_greater - p_less], np.finfo(float).tiny
        )
        return (counts * np.log(probs)).sum(axis=0)

    def most_likely(self) -> np.ndarray:
        """Find the maximum-likelihood similarity by ternary search (log-likelihood is concave)."""
        low = np.zeros(len(self._ceiling))
        high = self._ceiling
        for _ in range(_SEARCH_STEPS):
            mid_low = (2 * low + high) / 3
            mid_high = (low + 2 * high) / 3
            increasing = self._log_likelihood(mid_low) < self._log_likelihood(mid_high)
            low = np.where(increasing, mid_low, low)
            high = np.where(increasing, high, mid_high)
        return (low + high) / 2

    def may_reach(self, threshold: float, risk: float) -> np.ndarray:
        """Return a mask of the pairs whose similarity could plausibly reach ``threshold``.

        A pair is rejected if its set sizes rule that out, or if its estimate is below the threshold
        and the likelihood ratio of the threshold to the estimate is at most ``risk``.
        """
        estimate = self.most_likely()
        log_ratio = self._log_likelihood(threshold) - self._log_likelihood(estimate)
        return (self._ceiling >= threshold) & (
            (estimate >= threshold) | (log_ratio > math.log(risk))
        )
