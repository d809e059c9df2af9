"""Deterministic Poisson bootstrap sampling, reproducible in any task.

In a bootstrap of a large table, a cell representing n rows is drawn Poisson(n) times. That count
is derived from a hash of the cell, the seed and the tree index. It is therefore independent of
partitioning and task retries, and is never stored.
"""

from __future__ import annotations

import numpy as np

from stopcast.models.binning import BinnedBlock

_QUANTILE_INDEX_BITS = 12
# Poisson quantiles are precomputed up to this mean. Larger cells rescale the table's last row.
_MAX_TABULATED_MEAN = 32


def _build_poisson_quantiles() -> np.ndarray:
    means = np.arange(_MAX_TABULATED_MEAN + 1)[:, None]
    ratios = np.hstack([np.exp(-means), means / np.arange(1, 4 * _MAX_TABULATED_MEAN)])
    probabilities = (np.arange(1 << _QUANTILE_INDEX_BITS) + 0.5) / (
        1 << _QUANTILE_INDEX_BITS
    )
    cdfs = ratios.cumprod(axis=1).cumsum(axis=1)
    return np.concatenate([cdf.searchsorted(probabilities) for cdf in cdfs]).astype(
        np.uint8
    )


def _generate_odd_multiplier(*seeds: int) -> np.uint64:
    return np.random.SeedSequence(seeds).generate_state(1, np.uint64)[0] | np.uint64(1)


class BootstrapSampler:
    """Draws per-tree bootstrap samples from one block of cells."""

    def __init__(self, block: BinnedBlock, seed: int):
        self._block, self._seed = block, seed
        self._quantiles = _build_poisson_quantiles()
        target, counts, _ = block.figures
        self._line = (
            np.minimum(counts, _MAX_TABULATED_MEAN).astype(np.intp)
            << _QUANTILE_INDEX_BITS
        )
        self._large = (counts > _MAX_TABULATED_MEAN).nonzero()[0]
        self._hash = np.ones(len(target), np.uint64)
        target_words = target.astype(float).view(np.uint32).reshape(-1, 2).T
        for position, part in enumerate([*target_words, *block.bins]):
            self._hash = (self._hash + part) * _generate_odd_multiplier(
                seed, 0, position
            )
            self._hash ^= self._hash >> 32

    def draw(self, tree: int) -> BinnedBlock:
        """Return all cells, weighted by their draw count (possibly zero) for the given tree."""
        quantile = (self._hash * _generate_odd_multiplier(self._seed, 1, tree)) >> (
            64 - _QUANTILE_INDEX_BITS
        )
        draws = self._quantiles.take(self._line + quantile.view(np.int64)).astype(float)
        target, counts, _ = self._block.figures
        mean = counts[self._large]
        deviation = draws[self._large] - _MAX_TABULATED_MEAN
        draws[self._large] = np.rint(
            mean + deviation * np.sqrt(mean / _MAX_TABULATED_MEAN)
        )
        return BinnedBlock(
            self._block.bins, np.stack([target, draws, np.minimum(draws, counts)])
        )
