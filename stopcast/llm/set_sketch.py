"""SetSketch (Ertl, VLDB 2021): a compact, mergeable sketch for estimating set similarity.

Every element draws an exponential random value for each register. A register stores the negative
logarithm of the minimum value drawn, truncated to 16 bits. The sketch of a union is therefore the
element-wise maximum of the input sketches, and the probability that two sets match in a register
is approximately their Jaccard similarity.
"""

from __future__ import annotations

import numpy as np

from stopcast.llm.arrays import GOLDEN_GAMMA, mix64, get_parent_indices

# Logarithm base for quantizing register values, and rate of the exponential distribution.
BASE = 1.001
RATE = 20.0


def compute_sketches(
    elements: np.ndarray, offsets: np.ndarray, n_registers: int
) -> np.ndarray:
    """Compute one row of registers per list of 64-bit hashes. An empty list yields all zeros.

    Each element draws its values in ascending order, as exponentially spaced arrivals at random
    registers, and stops when it can no longer lower any minimum. For a large set this takes a few
    draws per element, regardless of the number of registers.
    """
    minima = np.full((len(offsets) - 1, n_registers), np.inf)
    set_indices = get_parent_indices(offsets)
    seeds = mix64(elements)
    last_arrivals = np.zeros(len(elements))
    n_drawn = 0
    while len(seeds):
        draws = np.arange(n_drawn, n_drawn + 1 + n_drawn // 3, dtype=np.uint64)
        bits = mix64(seeds + (draws * GOLDEN_GAMMA)[:, None])
        arrivals = last_arrivals - np.log(((bits >> 32) + 0.5) / 2**32).cumsum(axis=0)
        registers = ((bits & 0xFFFFFFFF) * np.uint64(n_registers) >> 32).view(np.int64)
        np.minimum.at(
            minima.ravel(),
            (set_indices * n_registers + registers).ravel(),
            arrivals.ravel(),
        )
        active = np.flatnonzero(arrivals[-1] < minima.max(axis=1)[set_indices])
        set_indices = set_indices[active]
        seeds = seeds[active]
        last_arrivals = arrivals[-1][active]
        n_drawn += len(draws)
    levels = np.floor(1 - np.log(minima / (RATE * n_registers)) / np.log(BASE))
    return levels.clip(0, np.iinfo(np.uint16).max).astype("<u2")


def merge(sketch: np.ndarray, other: np.ndarray) -> np.ndarray:
    """Return the sketch of the union of two sets."""
    return np.maximum(sketch, other)


class JointLikelihood:
    """Likelihood of the Jaccard similarity of set pairs, given their sketches and known sizes."""

    def __init__(
        self, sketch: np.ndarray, other: np.ndarray, size: np.ndarray, other_size
    ):
        self._greater = np.count_nonzero(sketch > other, axis=1)
        self._less = np.count_nonzero(sketch < other, axis=1)
        self._equal = sketch.shape[1] - self._greater - self._less
        self._share = size / (size + other_size)

    def log_likelihood(self, jaccard: np.ndarray | float) -> np.ndarray:
        """Return the log-likelihood of ``jaccard`` given the greater/less/equal register counts."""
        u, v = self._share, 1 - self._share
        p_greater, p_less = (
            -np.log1p(-exclusive_fraction * (BASE - 1) / BASE) / np.log(BASE)
            for exclusive_fraction in (u - v * jaccard, v - u * jaccard)
        )
        outcomes = (
            (self._greater, p_greater),
            (self._less, p_less),
            (self._equal, 1 - p_greater - p_less),
        )
        return sum(count * np.log(np.maximum(prob, 1e-300)) for count, prob in outcomes)

    def estimate(self) -> np.ndarray:
        """Return the maximum-likelihood similarity, using the closed form for a base near 1."""
        u, v = self._share, 1 - self._share
        u_term = u * u * (self._equal + self._less)
        v_term = v * v * (self._equal + self._greater)
        root = np.sqrt(
            (u_term - v_term) ** 2 + 4 * self._less * self._greater * (u * v) ** 2
        )
        return (u_term + v_term - root) / (
            2 * u * v * (self._equal + self._less + self._greater)
        )

    def may_reach(self, jaccard: float, max_log_ratio: float = 18.0) -> np.ndarray:
        """Return whether each pair may reach ``jaccard``, using a likelihood-ratio test.

        A pair is rejected if its estimate is lower and at least ``exp(max_log_ratio)`` times as
        likely as ``jaccard``.
        """
        mle = self.estimate()
        log_ratio = self.log_likelihood(mle) - self.log_likelihood(jaccard)
        return (mle >= jaccard) | (log_ratio < max_log_ratio)
