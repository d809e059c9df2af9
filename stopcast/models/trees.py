"""NumPy routines for regression trees over binned features.

The forest uses Spark to reduce its input to bounded-size aggregates: histograms, or the cells of
one small node. These helpers compute splits from those aggregates. A cell is a group of rows
that share the same bins.

A tree is an array of ``NODE_DTYPE`` records with the root first. A row goes to the child ``left``
if its bin for ``feature`` is at most ``cut``, and to ``left + 1`` otherwise. A leaf points to
itself. Bins are stored as a matrix with features on the first axis.
"""

from __future__ import annotations

from collections.abc import Iterator, Mapping, Sequence
from typing import NamedTuple

import numpy as np

BIN_BITS = 8
MAX_BINS = 1 << BIN_BITS
NODE_DTYPE = np.dtype(
    [("left", "<i4"), ("feature", "<u2"), ("cut", "u1"), ("value", "<f8")]
)

# A gain below this fraction of the parent's score is treated as floating-point error.
_GAIN_TOLERANCE = 1e-12
# Nodes with at least this many cells are faster to split with dense histograms.
_DENSE_CELLS = 512
# Smaller nodes are grown in batches of roughly this many bins, to fit in the CPU cache.
_BATCH_BINS = 1 << 17


class SplitRule(NamedTuple):
    """Minimum rows per leaf, minimum rows to split a node, and the L2 penalty on leaf values."""

    min_leaf: int = 1
    min_split: int = 2
    l2: float = 0.0

    @property
    def telling_rows(self) -> int:
        """The value a cell's row count can be capped at without changing the allowed splits."""
        return max(self.min_leaf, self.min_split - 1)


class Splits(NamedTuple):
    """The best split per node. ``entry`` is the last histogram entry assigned to the left child."""

    gain: np.ndarray
    feature: np.ndarray
    cut: np.ndarray
    entry: np.ndarray


class HistogramInputs:
    """Per-cell weight, weighted target and optional row count, for repeated aggregation by key.

    The statistics are packed into complex numbers and summed in one pass. Weight and row count
    are integers, so they share the real part as long as both sums can be represented exactly.
    """

    def __init__(self, stats: np.ndarray):
        self._lines, self._together = stats, None
        row_counts = stats[2:].sum(axis=0)
        self._unit = 2.0 ** int(row_counts.sum()).bit_length()
        if (stats[0].sum() + 1) * self._unit < 2**53:
            self._together = np.empty(stats.shape[1], complex)
            self._together.real, self._together.imag = (
                stats[0] + row_counts / self._unit,
                stats[1],
            )

    def by(self, keys: np.ndarray, n_keys: int) -> list[np.ndarray]:
        """Sum each statistic by key."""
        if self._together is None:
            return [np.bincount(keys, stat, n_keys) for stat in self._lines]
        sums = np.zeros(n_keys, complex)
        np.add.at(sums, keys, self._together)
        if len(self._lines) == 2:
            return [sums.real, sums.imag]
        weight = np.floor(sums.real)
        return [weight, sums.imag, (sums.real - weight) * self._unit]


def make_leaves(values: Sequence[float], first: int = 0) -> np.ndarray:
    """Create leaf records with consecutive node indices starting at ``first``."""
    nodes = np.zeros(len(values), NODE_DTYPE)
    nodes["left"] = np.arange(first, first + len(values))
    nodes["cut"] = MAX_BINS - 1
    nodes["value"] = values
    return nodes


def _take_unchecked(values: np.ndarray, positions: np.ndarray) -> np.ndarray:
    """Return ``values[..., positions]`` without bounds checks. The positions must be valid."""
    return values.take(positions, axis=-1, mode="wrap")


def find_leaf_indices(tree: np.ndarray, bins: np.ndarray) -> np.ndarray:
    """Return the leaf index for each row."""
    n_rows = bins.shape[1]
    left = tree["left"].astype(np.intp)
    cut = tree["cut"].copy()
    offset = tree["feature"].astype(np.intp) * n_rows
    flat_bins = bins.ravel()
    row_idx = np.arange(n_rows)
    node = np.zeros(n_rows, np.intp)
    while not np.array_equal(child := _take_unchecked(left, node), node):
        node = child + (
            _take_unchecked(flat_bins, _take_unchecked(offset, node) + row_idx)
            > _take_unchecked(cut, node)
        )
    return node


def predict(tree: np.ndarray, bins: np.ndarray) -> np.ndarray:
    """Return the tree's prediction for each row."""
    return tree["value"][find_leaf_indices(tree, bins)]


def iter_reached_leaves(
    tree: np.ndarray, bins: np.ndarray, rows: np.ndarray
) -> Iterator[tuple[int, np.ndarray]]:
    """Yield each leaf reached by ``rows``, with its row indices. Intended for small trees."""
    stack = [(0, rows)] if len(rows) else []
    while stack:
        node, rows = stack.pop()
        left, feature, cut, _ = tree.item(node)
        if left == node:
            yield node, rows
            continue
        goes_right = _take_unchecked(bins[feature], rows) > cut
        child_rows = rows.compress(~goes_right), rows.compress(goes_right)
        stack += [
            (child, subset)
            for child, subset in enumerate(child_rows, left)
            if len(subset)
        ]


def group_positions_by_leaf(
    leaf_indices: np.ndarray,
) -> Iterator[tuple[int, np.ndarray]]:
    """Return an iterator of ``(leaf, row indices)`` pairs for the non-empty leaves."""
    counts = np.bincount(leaf_indices)
    leaves = counts.nonzero()[0]
    order = leaf_indices.astype(np.min_scalar_type(len(counts))).argsort(kind="stable")
    return zip(
        leaves.tolist(), np.split(order, counts[leaves].cumsum()[:-1]), strict=True
    )


def attach_subtrees(
    base_tree: np.ndarray, subtrees: Mapping[int, np.ndarray]
) -> np.ndarray:
    """Return a copy of ``base_tree`` with the given leaves replaced by subtrees."""
    parts, size = [base_tree.copy()], len(base_tree)
    for node, subtree in subtrees.items():
        if len(subtree) > 1:
            reindexed = subtree.copy()
            reindexed["left"] += size - 1
            parts[0][node] = reindexed[0]
            parts.append(reindexed[1:])
            size += len(reindexed) - 1
    return np.concatenate(parts)


def find_best_splits(
    slots: np.ndarray,
    histograms: Sequence[np.ndarray],
    totals: np.ndarray,
    rule: SplitRule,
) -> Splits:
    """Find each node's best split. Gain is 0 if no split helps; ties go to the earlier feature.

    ``slots`` encodes the non-empty bins as ``feature * MAX_BINS + bin``, grouped by node and
    ascending within each node. Passing multiple nodes requires at least two features.
    ``histograms`` holds each entry's weight, weighted target and, if leaves have a minimum size,
    row count. ``totals`` holds the same three statistics per node.
    """
    feature = slots >> BIN_BITS
    last_idx = (
        np.append(feature[1:] != feature[:-1], True)
        .nonzero()[0]
        .reshape(totals.shape[1], -1)
    )
    sizes = np.diff(last_idx[:, -1], prepend=-1)
    starts = sizes.cumsum() - sizes

    def compute_child_sums(stat_idx: int) -> tuple[np.ndarray, np.ndarray]:
        # Subtract the node total from each feature's last entry to reset the cumulative sum.
        left = histograms[stat_idx].copy()
        left[last_idx] -= totals[stat_idx][:, None]
        left.cumsum(out=left)
        return left, totals[stat_idx].repeat(sizes) - left

    score = np.zeros(len(slots))
    for weight, total in zip(compute_child_sums(0), compute_child_sums(1), strict=True):
        weight[last_idx] = np.inf
        total *= total
        total /= weight + rule.l2 if rule.l2 else weight
        score += total
    if rule.min_leaf > 1:
        score *= np.minimum(*compute_child_sums(2)) >= rule.min_leaf

    best_score = np.maximum.reduceat(score, starts)
    parent_score = totals[1] ** 2 / (totals[0] + rule.l2)
    candidates = (score == best_score.repeat(sizes)).nonzero()[0]
    best_idx = candidates[candidates.searchsorted(starts)]
    midpoint = (slots[best_idx] + _take_unchecked(slots, best_idx + 1) - 1) // 2
    gain = np.where(
        best_score - parent_score > _GAIN_TOLERANCE * parent_score,
        best_score - parent_score,
        0,
    )
    return Splits(
        gain, feature[best_idx].astype(np.intp), midpoint % MAX_BINS, best_idx
    )


class _HistogramIndex:
    """Maps each cell to its histogram entry, per feature, for the current tree level.

    The next level lists all left children, then all right children. Its entries are two copies
    of the current entries with the empty ones removed, so they stay ordered without sorting.
    """

    def __init__(self, slots: np.ndarray, entries: np.ndarray):
        self.slots, self.entries = slots, entries

    def keep(self, cells: np.ndarray) -> None:
        """Filter the index to the given cells."""
        self.entries = _take_unchecked(self.entries, cells)

    def add_up(self, stats: np.ndarray) -> list[np.ndarray]:
        """Drop empty entries, then sum each cell statistic by entry."""
        is_nonempty = np.zeros(len(self.slots), bool)
        new_idx = np.empty(len(self.slots), np.intp)
        is_nonempty[self.entries.ravel()] = True
        nonempty = is_nonempty.nonzero()[0]
        self.slots, new_idx[nonempty] = _take_unchecked(
            self.slots, nonempty
        ), np.arange(len(nonempty))
        self.entries = _take_unchecked(new_idx, self.entries)
        tiled_stats = np.tile(stats, len(self.entries))
        return [np.bincount(self.entries.ravel(), stat) for stat in tiled_stats]

    def split(self, cell_to_node: np.ndarray, splits: Splits) -> np.ndarray:
        """Advance to the next level and return a mask of the cells that go right."""
        n_cells = len(cell_to_node)
        flat_idx = _take_unchecked(splits.feature * n_cells, cell_to_node) + np.arange(
            n_cells
        )
        goes_right = _take_unchecked(self.entries.ravel(), flat_idx) > _take_unchecked(
            splits.entry, cell_to_node
        )
        self.entries += len(self.slots) * goes_right
        self.slots = np.tile(self.slots, 2)
        return goes_right


class _TreeBuilder:
    """State for growing a tree. ``leaf`` is each cell's node after the large nodes are split.

    Histograms only include bins present in the data. ``slots`` lists those bins, and ``ranks``
    holds each cell's index among them, per feature.
    """

    def __init__(self, bins: np.ndarray, sums: np.ndarray, depth: int, rule: SplitRule):
        self.bins, self.sums, self.rule = bins, sums, rule
        self.n_lines = 3 if rule.min_leaf > 1 else 2
        is_present = np.stack(
            [np.bincount(feature_bins, minlength=MAX_BINS) > 0 for feature_bins in bins]
        )
        self.ranks = np.stack(
            list(
                map(
                    _take_unchecked,
                    (is_present.cumsum(axis=1) - 1).astype(np.uint8),
                    bins,
                )
            )
        )
        self.slots = np.flatnonzero(is_present).astype(np.int32)
        self.widths = is_present.sum(axis=1)
        self.starts = self.widths.cumsum() - self.widths

        self.leaf = np.zeros(bins.shape[1], np.intp)
        self.gains = np.zeros(min(2 * len(self.leaf), 2 << depth))
        self.nodes, self.size = make_leaves(self.gains), 1
        self.levels_left = np.full(len(self.gains), depth)

    def _split(self, level: np.ndarray, splits: Splits) -> np.ndarray:
        """Apply splits with positive gain. Return all left children, then all right children."""
        has_gain = splits.gain > 0
        parents = level[has_gain]
        left = self.size + 2 * np.arange(len(parents))
        self.nodes["left"][parents], self.gains[parents] = left, splits.gain[has_gain]
        self.nodes["feature"][parents] = splits.feature[has_gain]
        self.nodes["cut"][parents] = splits.cut[has_gain]
        self.levels_left[left] = self.levels_left[left + 1] = (
            self.levels_left[parents] - 1
        )
        self.levels_left[level] = 0
        self.size += 2 * len(parents)
        return np.concatenate([left, left + 1])

    def _dense_histograms(
        self, cells: np.ndarray, node: np.ndarray, n_nodes: int
    ) -> np.ndarray:
        """Build dense histograms for the given cells, indexed by statistic, node and slot."""
        histograms = np.empty((self.n_lines, n_nodes, len(self.slots)))
        inputs = HistogramInputs(_take_unchecked(self.sums[: self.n_lines], cells))
        for ranks, start, width in zip(
            self.ranks, self.starts, self.widths, strict=True
        ):
            sums = inputs.by(
                node * width + _take_unchecked(ranks, cells), n_nodes * width
            )
            for histogram, stat in zip(histograms, sums, strict=True):
                histogram[:, start : start + width] = stat.reshape(n_nodes, width)
        return histograms

    def split_large_nodes(self) -> None:
        """Split large nodes using histogram subtraction.

        Only the smaller child is aggregated; its sibling is derived from the parent's histogram.
        """
        min_cells = max(_DENSE_CELLS, self.rule.min_split)
        n_cells = len(self.leaf)
        if n_cells < min_cells or not self.levels_left[0]:
            return
        level = np.array([0])
        cells = np.arange(n_cells)
        node = np.zeros(n_cells, np.intp)
        histograms = self._dense_histograms(cells, node, 1)
        while True:
            totals = histograms[..., : self.widths[0]].sum(axis=2)
            self.nodes["value"][level] = totals[1] / (totals[0] + self.rule.l2)
            nonempty = np.flatnonzero(histograms[0] > 0)
            slots = _take_unchecked(np.tile(self.slots, len(level)), nonempty)
            stats = _take_unchecked(histograms.reshape(self.n_lines, -1), nonempty)
            self._split(level, find_best_splits(slots, stats, totals, self.rule))

            # A node that was not split is its own left child.
            parents = self.nodes[level]
            children = (parents["left"][:, None] + [0, 1]).ravel()
            flat_idx = (
                _take_unchecked(parents["feature"].astype(np.intp) * n_cells, node)
                + cells
            )
            child = 2 * node + (
                _take_unchecked(self.bins.ravel(), flat_idx)
                > _take_unchecked(parents["cut"], node)
            )
            sizes = np.bincount(child, minlength=len(children))
            is_large = (sizes >= min_cells) & (
                self.levels_left[parents["left"]] > 0
            ).repeat(2)
            larger = 2 * np.arange(len(level)) + (sizes[1::2] > sizes[::2])
            larger = larger[is_large[larger]]
            smaller = larger ^ 1
            next_nodes = np.append(larger, (larger ^ 1)[is_large[larger ^ 1]])
            if not len(next_nodes):
                self.leaf[cells] = _take_unchecked(children, child)
                return

            cell_idx, node_idx = _find_cells_in_nodes(smaller, len(children), child)
            smaller_hist = self._dense_histograms(
                _take_unchecked(cells, cell_idx), node_idx, len(smaller)
            )
            larger_hist = histograms.take(larger // 2, axis=1) - smaller_hist
            histograms = np.hstack(
                [larger_hist, smaller_hist.compress(is_large[smaller], axis=1)]
            )
            done_idx = _take_unchecked(~is_large, child).nonzero()[0]
            self.leaf[_take_unchecked(cells, done_idx)] = _take_unchecked(
                children, _take_unchecked(child, done_idx)
            )
            cell_idx, node = _find_cells_in_nodes(next_nodes, len(children), child)
            level = children[next_nodes]
            cells = _take_unchecked(cells, cell_idx)

    def _settle(self, level: np.ndarray, node: np.ndarray, sums: np.ndarray) -> tuple:
        """Set this level's node values, and return the totals and a mask of splittable nodes.

        Cells whose node was not split use the sentinel index ``len(level)``.
        """
        totals = np.stack([np.bincount(node, stat)[: len(level)] for stat in sums])
        self.nodes["value"][level] = totals[1] / (totals[0] + self.rule.l2)
        can_split = totals[2] >= max(self.rule.min_split, 2 * self.rule.min_leaf)
        can_split &= (self.levels_left[level] > 0) & (
            np.bincount(node)[: len(level)] > 1
        )
        return totals, can_split

    def split_small_nodes(self) -> None:
        """Grow the rest of the tree, a batch of nodes at a time."""
        sizes = np.bincount(self.leaf)
        level = sizes.nonzero()[0]
        node = _take_unchecked((sizes > 0).cumsum() - 1, self.leaf)
        roots = level[self._settle(level, node, self.sums)[1]]
        if not len(roots):
            return
        costs = np.maximum(sizes[roots] * len(self.bins), len(self.slots) // 4)
        batch_ids = (costs.cumsum() - costs) // _BATCH_BINS
        cells, root_idx = _find_cells_in_nodes(roots, len(sizes), self.leaf)
        for batch_id, cell_idx in group_positions_by_leaf(
            _take_unchecked(batch_ids, root_idx)
        ):
            start, end = batch_ids.searchsorted([batch_id, batch_id + 1])
            self._grow_batch(
                roots[start:end],
                _take_unchecked(cells, cell_idx),
                _take_unchecked(root_idx, cell_idx) - start,
            )

    def _grow_batch(
        self, level: np.ndarray, cells: np.ndarray, node: np.ndarray
    ) -> None:
        entries = (
            _take_unchecked(self.ranks, cells)
            + self.starts[:, None]
            + node * len(self.slots)
        )
        hist_index = _HistogramIndex(np.tile(self.slots, len(level)), entries)
        sums = _take_unchecked(self.sums, cells)
        while True:
            totals, can_split = self._settle(level, node, sums)
            active_nodes = can_split.nonzero()[0]
            if not len(active_nodes):
                return
            active_cells, node = _find_cells_in_nodes(
                active_nodes, len(level) + 1, node
            )
            if len(active_cells) < sums.shape[1]:
                hist_index.keep(active_cells)
                sums = _take_unchecked(sums, active_cells)

            stats = hist_index.add_up(sums[: self.n_lines])
            splits = find_best_splits(
                hist_index.slots,
                stats,
                _take_unchecked(totals, active_nodes),
                self.rule,
            )
            level = self._split(level[active_nodes], splits)
            has_gain = splits.gain > 0
            goes_right = hist_index.split(node, splits)
            child = (
                _take_unchecked(has_gain.cumsum() - 1, node)
                + len(level) // 2 * goes_right
            )
            node = np.where(_take_unchecked(has_gain, node), child, len(level))


def _find_cells_in_nodes(
    selected_nodes: np.ndarray, n_nodes: int, node: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the positions of cells in ``selected_nodes``, and their nodes' indices within it."""
    index_map = np.full(n_nodes, -1)
    index_map[selected_nodes] = np.arange(len(selected_nodes))
    node_idx = _take_unchecked(index_map, node)
    positions = (node_idx >= 0).nonzero()[0]
    return positions, _take_unchecked(node_idx, positions)


def grow_tree(
    bins: np.ndarray,
    sums: np.ndarray,
    depth: int,
    rule: SplitRule,
    order: Sequence[int] = (),
) -> tuple[np.ndarray, np.ndarray]:
    """Grow a tree greedily, many nodes at a time, and return it with each node's gain.

    ``sums`` has shape ``(3, n_cells)``: each cell's weight, weighted target and row count.
    Features are evaluated in ``order`` if provided.
    """
    non_constant = [
        f for f in order or range(len(bins)) if bins[f].min() < bins[f].max()
    ]
    features = np.resize(non_constant or [0], max(len(non_constant), 2))
    builder = _TreeBuilder(bins[features], sums, depth, rule)
    builder.split_large_nodes()
    builder.split_small_nodes()
    tree = builder.nodes[: builder.size]
    gains = builder.gains[: builder.size]
    tree["feature"] = np.where(gains > 0, features[tree["feature"]], 0)
    return tree, gains
