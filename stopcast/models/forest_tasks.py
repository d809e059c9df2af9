"""The two Spark jobs that train a forest: splitting large nodes and growing small subtrees."""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass
from itertools import chain

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame, GroupedData

from stopcast.models import trees
from stopcast.models.binning import BinnedBlock, unpack
from stopcast.models.bootstrap import BootstrapSampler
from stopcast.models.packing import pack_subtree, pack_lines, unpack_arrays

Batches = Iterator[pa.RecordBatch]

# A histogram stores the weight, weighted target and row count per feature and bin. Each cell's row
# count is capped at ``SplitRule.telling_rows``, so the sum is also a tight bound on the cell count.
_NUM_STATS = 3
_PIECE_SCHEMA = (
    "tree long, node long, path string, levels_left long, partition int, data binary"
)
_SPLIT_SCHEMA = (
    "tree long, node long, path string, value double, gain double, feature long, cut long, "
    "child_values array<double>, child_rows array<double>"
)
GROWN_SCHEMA = "tree long, node long, path string, nodes binary, is_fork boolean, gains array<double>"


def histogram_bytes(n_features: int) -> int:
    """Return the size of one node's histogram in bytes."""
    return 8 * _NUM_STATS * n_features * trees.MAX_BINS


def pack_histogram(histogram: np.ndarray) -> bytes:
    """Serialize one node's histogram."""
    return pack_lines(*histogram.reshape(_NUM_STATS, -1))


def add_to_histograms(
    histograms: np.ndarray, cells: BinnedBlock, slots: np.ndarray
) -> None:
    """Accumulate each cell, in place, into the histogram indexed by its entry in ``slots``."""
    inputs = trees.HistogramInputs(cells.figures)
    key_offsets = slots * trees.MAX_BINS
    for feature, bins in enumerate(cells.bins):
        stats = inputs.by(key_offsets + bins, len(histograms) * trees.MAX_BINS)
        for stat_idx, sums in enumerate(stats):
            histograms[:, stat_idx, feature] += sums.reshape(len(histograms), -1)


class _PatternRuns:
    """Runs of consecutive cells that differ only in the target, so no split can separate them."""

    def __init__(self, block: BinnedBlock):
        is_first = np.append(
            True, (block.bins[:, 1:] != block.bins[:, :-1]).any(axis=0)
        )
        self._bins = block.bins.compress(is_first, axis=1)
        self._run_of_cell = is_first.cumsum() - 1

    def merge(self, sample: BinnedBlock) -> BinnedBlock:
        """Aggregate each run into a single cell by summing its statistics."""
        sums = [np.bincount(self._run_of_cell, stat) for stat in sample.figures]
        return BinnedBlock(self._bins, np.stack(sums))


@dataclass(frozen=True)
class ForestTasks:
    """One training pass over the blocks of a binned table.

    ``plan`` maps each tree to its top levels and the leaves to expand, which are given as
    ``(node, levels_left, partition)``. Each shuffled payload holds either a task's histogram for
    one node or a block's cells for one node. ``merge_runs`` merges cells with identical bins.
    """

    plan: Broadcast
    n_partitions: int
    n_features: int
    rule: trees.SplitRule
    bootstrap: bool
    seed: int
    merge_runs: bool = False

    def splits(self, blocks: DataFrame) -> DataFrame:
        """Return each leaf's value and best split. The gain is 0 if there is no valid split."""
        return self.splits_of(
            self._by_node(blocks.mapInArrow(self._add_histograms, _PIECE_SCHEMA))
        )

    def branches(self, blocks: DataFrame) -> DataFrame:
        """Grow the subtree below each leaf and return it with its gain per feature."""
        return self.branches_of(self._by_node(self.parcels(blocks)))

    def parcels(self, blocks: DataFrame) -> DataFrame:
        """Return the sampled cells of each leaf, as one payload per block."""
        return blocks.mapInArrow(self._deal_cells, _PIECE_SCHEMA)

    def splits_of(self, histograms: GroupedData) -> DataFrame:
        """Like :meth:`splits`, but for histograms already grouped by node."""

        def choose_split(batches: Batches) -> Batches:
            yield self._choose_split(batches)

        return histograms.applyInArrow(choose_split, _SPLIT_SCHEMA)

    def branches_of(self, payloads: GroupedData) -> DataFrame:
        """Like :meth:`branches`, but for cell payloads already grouped by node."""

        def grow_subtree(node_payloads: pa.Table) -> pa.Table:
            return self._grow_branch(node_payloads)

        return payloads.applyInArrow(grow_subtree, GROWN_SCHEMA)

    def empty_histograms(self, n_nodes: int) -> np.ndarray:
        """Return zeroed histograms indexed by node, statistic, feature and bin."""
        return np.zeros((n_nodes, _NUM_STATS, self.n_features, trees.MAX_BINS))

    def _by_node(self, payloads: DataFrame) -> GroupedData:
        # There are few nodes and their cost is known, so hash partitioning would add needless skew.
        partitioned = payloads.repartitionById(self.n_partitions, "partition")
        return partitioned.groupBy("partition", "tree", "node")

    def _feature_order(self, tree: int) -> list[int]:
        """Return the random feature order that all nodes of a tree use to break ties."""
        return (
            np.random.default_rng([self.seed, tree])
            .permutation(self.n_features)
            .tolist()
        )

    def _samples(
        self, blocks: Batches
    ) -> Iterator[tuple[int, BinnedBlock, np.ndarray]]:
        """Yield the sampled cells in planned leaves and their leaf indices, per block and tree."""
        for block in unpack(blocks, self.n_features):
            sampler = BootstrapSampler(block, self.seed)
            runs = _PatternRuns(block)
            for tree, (top_tree, leaves) in self.plan.value.items():
                sample = sampler.draw(tree) if self.bootstrap else block
                sample = sample.summed(self.rule.telling_rows)
                sample = runs.merge(sample) if self.merge_runs else sample
                in_bag = (sample.figures[0] > 0).nonzero()[0]
                reached = dict(trees.iter_reached_leaves(top_tree, sample.bins, in_bag))
                by_slot = {
                    i: reached[node]
                    for i, (node, *_) in enumerate(leaves)
                    if node in reached
                }
                if by_slot:
                    slots = np.repeat(list(by_slot), list(map(len, by_slot.values())))
                    yield tree, sample.take(
                        np.concatenate(list(by_slot.values()))
                    ), slots

    def _pieces(self, tree: int, payloads: dict[int, bytes]) -> pa.RecordBatch:
        _, leaves = self.plan.value[tree]
        nodes, levels_left, partitions = zip(
            *(leaves[slot] for slot in payloads), strict=True
        )
        return pa.record_batch(
            {
                "tree": [tree] * len(payloads),
                "node": nodes,
                "path": [""] * len(payloads),
                "levels_left": levels_left,
                "partition": pa.array(partitions, pa.int32()),
                "data": list(payloads.values()),
            }
        )

    def _add_histograms(self, blocks: Batches) -> Batches:
        """Build one histogram per planned leaf, aggregated over all of the task's blocks."""
        totals = {}
        for tree, sample, slots in self._samples(blocks):
            if tree not in totals:
                totals[tree] = self.empty_histograms(len(self.plan.value[tree][1]))
            add_to_histograms(totals[tree], sample, slots)
        for tree, histograms in totals.items():
            non_empty = (
                (slot, hist) for slot, hist in enumerate(histograms) if hist[0, 0].any()
            )
            yield self._pieces(
                tree, {slot: pack_histogram(hist) for slot, hist in non_empty}
            )

    def _choose_split(self, batches: Batches) -> pa.RecordBatch:
        """Sum one node's partial histograms incrementally and find its best split."""
        first = next(batches)
        tree = first["tree"][0].as_py()
        node = first["node"][0].as_py()
        payloads = chain.from_iterable(
            batch["data"] for batch in chain([first], batches)
        )
        summed = sum(
            np.array(unpack_arrays(payload.as_py()), float) for payload in payloads
        )
        order = self._feature_order(tree)
        histogram = summed.reshape(_NUM_STATS, self.n_features, -1)[:, order]

        slots = np.flatnonzero(histogram[0])
        totals = histogram[:, 0].sum(axis=1, keepdims=True)
        stats = histogram.reshape(_NUM_STATS, -1)[:, slots]
        (gain,), (feature,), (split_bin,), _ = trees.find_best_splits(
            slots, stats, totals, self.rule
        )
        children = np.split(histogram[:, feature], [split_bin + 1], axis=1)
        weights, target_sums, row_counts = np.stack(
            [child.sum(axis=1) for child in children], axis=1
        )
        split = {
            "tree": tree,
            "node": node,
            "path": first["path"][0].as_py(),
            "value": target_sums.sum() / weights.sum(),
            "gain": gain if row_counts.sum() >= self.rule.min_split else 0.0,
            "feature": order[feature],
            "cut": split_bin,
            "child_values": target_sums / np.maximum(weights, 1),
            "child_rows": row_counts,
        }
        return pa.RecordBatch.from_pylist([split])

    def _deal_cells(self, blocks: Batches) -> Batches:
        """Serialize each block's sampled cells into one payload per tree and leaf."""
        for tree, sample, slots in self._samples(blocks):
            by_leaf = trees.group_positions_by_leaf(slots)
            yield self._pieces(
                tree, {slot: sample.take(idx).to_bytes() for slot, idx in by_leaf}
            )

    def _grow_branch(self, payloads: pa.Table) -> pa.Table:
        """Grow the subtree below one small node from all of its cells."""
        (node_key,) = payloads.select(["tree", "node", "path"]).slice(0, 1).to_pylist()
        block = BinnedBlock.concatenate(unpack(payloads.to_batches(), self.n_features))
        max_depth = payloads["levels_left"][0].as_py()
        order = self._feature_order(node_key["tree"])
        nodes, gains = trees.grow_tree(
            block.bins, block.figures, max_depth, self.rule, order
        )
        feature_gains = np.bincount(nodes["feature"], gains, self.n_features)
        return pa.Table.from_pylist(
            [
                {
                    **node_key,
                    "nodes": pack_subtree(nodes),
                    "is_fork": False,
                    "gains": feature_gains,
                }
            ]
        )
