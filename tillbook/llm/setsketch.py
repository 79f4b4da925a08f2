"""SetSketch (Ertl, 2021): minima of exponential hash values, truncated to powers of a base.

As in MinHash, the fraction of equal registers approximates the Jaccard similarity of two sets. As
in HyperLogLog, registers are small and are merged by taking their maximum.
"""

from __future__ import annotations

import math
from dataclasses import dataclass

import numpy as np

_GOLDEN_RATIO = np.uint64(0x9E3779B97F4A7C15)
_MAX_REGISTER_VALUE = np.iinfo(np.uint16).max
_SEARCH_STEPS = 30


@dataclass(frozen=True)
class SetSketch:
    """Builds sketches of ``registers`` 16-bit values. The defaults support up to 10^20 elements."""

    registers: int
    base: float = 1.001
    rate: float = 20.0

    def of(self, elements: np.ndarray) -> np.ndarray:
        """Compute the sketch of a set of 64-bit hashes; the empty set gives all zeros.

        Each element seeds an ascending sequence of exponentially spaced points. Points are assigned
        to pseudorandom registers, which keep their minimum. A sequence stops once it exceeds every
        register's minimum, so a large set costs one point per element rather than one per register.
        """
        minima = np.full(self.registers, np.inf)
        points_to_fill = self.registers * (math.log(self.registers) + 2)
        seeds = elements
        last_points = np.zeros(len(elements))
        while len(seeds):
            draws = np.arange(
                1, math.ceil(points_to_fill / len(elements)) + 1, dtype=np.uint64
            )
            states = seeds[:, None] + draws * _GOLDEN_RATIO
            bits = mix64(states)
            spacings = -np.log(((bits >> 24) + 0.5) * 2.0**-40) / (
                self.rate * self.registers
            )
            spacings[:, 0] += last_points
            points = spacings.cumsum(axis=1)
            register_indices = ((bits & 0xFFFFFF) * self.registers >> 24).astype(
                np.intp
            )
            np.minimum.at(minima, register_indices.ravel(), points.ravel())
            active = points[:, -1] < minima.max()
            seeds = states[active, -1]
            last_points = points[active, -1]
        levels = np.floor(1 - np.log(minima) / math.log(self.base))
        return levels.clip(0, _MAX_REGISTER_VALUE).astype("<u2")

    @staticmethod
    def merge(a: np.ndarray, b: np.ndarray) -> np.ndarray:
        """Merge two sketches into the sketch of the union of their sets."""
        return np.maximum(a, b)

    def likelihood(
        self, a: np.ndarray, b: np.ndarray, size_a: np.ndarray, size_b: np.ndarray
    ) -> JointLikelihood:
        """Build the similarity likelihood for row-wise sketch pairs. The sets must be non-empty."""
        outcomes = np.stack(
            [(a > b).sum(axis=1), (a < b).sum(axis=1), (a == b).sum(axis=1)]
        )
        return JointLikelihood(self.base, outcomes, size_a / (size_a + size_b))


@dataclass(frozen=True)
class JointLikelihood:
    """The trinomial likelihood of a sketch pair's counts of higher, lower and equal registers."""

    base: float
    outcomes: np.ndarray
    share_a: np.ndarray

    def log_at(self, similarity: np.ndarray | float) -> np.ndarray:
        """Return the log-likelihood of each pair at the given Jaccard similarity."""
        shares = np.stack([self.share_a, 1 - self.share_a])
        exclusive_shares = shares - shares[::-1] * similarity
        p_unequal = -np.log1p(
            -exclusive_shares * (self.base - 1) / self.base
        ) / math.log(self.base)
        probabilities = np.vstack([p_unequal, 1 - p_unequal.sum(axis=0)])
        return (self.outcomes * np.log(probabilities.clip(1e-300))).sum(axis=0)

    def estimate(self) -> np.ndarray:
        """Estimate each pair's similarity by ternary search on the concave log-likelihood."""
        min_share = np.minimum(self.share_a, 1 - self.share_a)
        low = np.zeros_like(min_share)
        high = min_share / (1 - min_share)
        for _ in range(_SEARCH_STEPS):
            left = (2 * low + high) / 3
            right = (low + 2 * high) / 3
            increasing = self.log_at(left) < self.log_at(right)
            low = np.where(increasing, left, low)
            high = np.where(increasing, high, right)
        return (low + high) / 2

    def evidence_below(self, threshold: float) -> np.ndarray:
        """Return each pair's log-likelihood ratio in favour of a similarity below ``threshold``."""
        mle = self.estimate()
        return np.where(mle < threshold, self.log_at(mle) - self.log_at(threshold), 0.0)


def mix64(values: np.ndarray) -> np.ndarray:
    """Mix 64-bit values with the SplitMix64 output function."""
    values = (values ^ (values >> 30)) * np.uint64(0xBF58476D1CE4E5B9)
    values = (values ^ (values >> 27)) * np.uint64(0x94D049BB133111EB)
    return values ^ (values >> 31)
