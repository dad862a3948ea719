"""SetSketch (Ertl, "SetSketch: Filling the Gap between MinHash and HyperLogLog", 2021).

Each register stores the minimum of one exponential random variable per element, quantized to a
power of ``BASE``. Sketches are merged by element-wise maximum. The probability that two sets match
in a register is at least their Jaccard similarity.
"""

import numpy as np

from wickwork.llm.arrays import parent_indices, mix64

# The paper's parameters for two-byte registers, which support sets of 1 to 10^18 elements.
BASE, RATE = 1.001, 20.0

_DRAW_STEP = np.uint64(0x9E3779B97F4A7C15)


def sketch(elements: np.ndarray, offsets: np.ndarray, n_registers: int) -> np.ndarray:
    """Compute one row of registers per set of 64-bit ``elements``; all zeros for an empty set.

    Each element seeds a sequence of exponentially spaced points assigned to random registers.
    Sampling stops once a point exceeds all of the set's minima: after one or two in a large set.
    """
    minima = np.full((len(offsets) - 1, n_registers), np.inf)
    set_ids = parent_indices(np.diff(offsets))
    last_points = np.zeros(len(elements))
    n_drawn = 0
    while len(elements):
        draws = np.arange(n_drawn, n_drawn + 1 + n_drawn // 4, dtype=np.uint64)
        bits = mix64(elements + _DRAW_STEP * draws[:, None]).view(np.int64)
        spacings = -np.log(((bits & (1 << 40) - 1) + 0.5) / (1 << 40))
        points = last_points + np.cumsum(spacings, axis=0)
        registers = (bits >> 40 & (1 << 24) - 1) * n_registers >> 24
        np.minimum.at(
            minima.ravel(), (set_ids * n_registers + registers).ravel(), points.ravel()
        )
        active = np.flatnonzero(points[-1] < minima.max(axis=1)[set_ids])
        elements = elements[active]
        set_ids = set_ids[active]
        last_points = points[-1, active]
        n_drawn += len(draws)
    levels = np.floor(1 - np.log(minima / (RATE * n_registers)) / np.log(BASE))
    return np.clip(levels, 0, 0xFFFF).astype(np.uint16)


def merge(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """Merge sketches pairwise, returning the sketch of each union."""
    return np.maximum(left, right)


class JointLikelihood:
    """The likelihood function of Jaccard similarity for pairs of sketches of non-empty sets."""

    def __init__(
        self,
        left: np.ndarray,
        right: np.ndarray,
        left_sizes: np.ndarray,
        right_sizes: np.ndarray,
    ) -> None:
        self._n_greater = (left > right).sum(axis=1)
        self._n_less = (left < right).sum(axis=1)
        self._n_equal = left.shape[1] - self._n_greater - self._n_less
        self._left_share = left_sizes / (left_sizes + right_sizes)
        self._ceiling = np.minimum(left_sizes, right_sizes) / np.maximum(
            left_sizes, right_sizes
        )

    def log_likelihood(self, similarity: np.ndarray | float) -> np.ndarray:
        """Return the log likelihood of the observed greater, less and equal register counts."""
        left_share = self._left_share
        right_share = 1 - self._left_share
        p_greater = _greater_register_probability(left_share - right_share * similarity)
        p_less = _greater_register_probability(right_share - left_share * similarity)
        unequal_term = self._n_greater * np.log(p_greater) + self._n_less * np.log(
            p_less
        )
        return unequal_term + self._n_equal * np.log1p(-p_greater - p_less)

    def estimate(self) -> np.ndarray:
        """Find the maximum-likelihood similarity by ternary search, which relies on concavity."""
        low = np.zeros_like(self._ceiling)
        high = self._ceiling
        for _ in range(24):
            mid_low = (2 * low + high) / 3
            mid_high = (low + 2 * high) / 3
            is_increasing = self.log_likelihood(mid_low) < self.log_likelihood(mid_high)
            low = np.where(is_increasing, mid_low, low)
            high = np.where(is_increasing, high, mid_high)
        return (low + high) / 2

    def may_reach(self, threshold: float, max_log_ratio: float = 18.0) -> np.ndarray:
        """Check whether set sizes and a likelihood-ratio test allow similarity >= ``threshold``."""
        mle = self.estimate()
        constrained_mle = np.minimum(np.maximum(mle, threshold), self._ceiling)
        is_plausible = (
            self.log_likelihood(mle) - self.log_likelihood(constrained_mle)
            <= max_log_ratio
        )
        return is_plausible & (self._ceiling >= threshold - 1e-9)


def _greater_register_probability(exclusive_share: np.ndarray) -> np.ndarray:
    """Return the probability a set's register is greater, given its exclusive share of the union."""
    return -np.log1p(-np.maximum(exclusive_share, 1e-12) * (BASE - 1) / BASE) / np.log(
        BASE
    )
