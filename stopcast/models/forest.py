"""Random forest training, with each tree fitted on a bootstrap sample of the whole table.

The method follows PLANET (Panda et al., VLDB 2009) and grows each tree in up to three phases.

*Top levels (trunk).* Nodes too large for one task are split using histograms: tasks compute
partial histograms for all such nodes across all trees, a shuffle merges them by node, and only the
chosen splits are collected. One pass splits a whole level.

*Distributed subtrees (limbs).* A trunk stops when a level would exceed one pass, or the trunks one
broadcast. Remaining large nodes are grown in DataFrames; see ``stopcast.models.limbs``.

*Local subtrees (branches).* Once a node is small enough, its cells are shuffled to one task, which
grows the rest of that subtree. Deep trees thus take a few passes instead of one per level, and
their nodes are only collected to the driver if the forest is small.

MLlib's forest has no minimum node size for a split, and keeps every node in a single process.
It can still be used through ``stopcast.models.mllib``.
"""

from __future__ import annotations

import logging
import math
from collections import Counter, defaultdict
from collections.abc import Sequence
from dataclasses import dataclass
from functools import reduce
from typing import NamedTuple

import numpy as np
from pyspark.sql import DataFrame, Row

from stopcast.cluster import get_task_slots
from stopcast.models import trees
from stopcast.models.binning import BinnedTable, TreeLearner
from stopcast.models.forest_model import (
    CompactForest,
    ForestLimits,
    ForestModel,
    ForestSummary,
    StoredForest,
    build_subtree_table,
)
from stopcast.models.forest_tasks import ForestTasks, histogram_bytes
from stopcast.models.limbs import grow_subtrees
from stopcast.models.packing import unpack_branch
from stopcast.sources.storage import materialize

log = logging.getLogger(__name__)

_BRANCH_CELLS_PER_TASK = 2_000_000


class _OpenNode(NamedTuple):
    """A trunk leaf that may still be split. ``rows`` is an upper bound on its cell count."""

    tree: int
    node: int
    levels_left: int
    rows: float


@dataclass(frozen=True)
class RandomForest(TreeLearner):
    """Random forest regression estimator. Every split considers all features.

    ``min_leaf`` is the minimum row count per leaf, and ``min_split`` the minimum to split a node.
    """

    n_trees: int = 100
    depth: int = 30
    min_leaf: int = 1
    min_split: int = 2
    bootstrap: bool = True
    seed: int = 42
    limits: ForestLimits = ForestLimits()

    def __post_init__(self):
        if min(self.n_trees, self.depth, self.min_leaf) < 1:
            raise ValueError("n_trees, depth and min_leaf must be at least 1")

    def fit_binned(self, table: BinnedTable) -> ForestModel:
        """Fit the trees, in batches if their combined trunks might exceed the broadcast limit."""
        max_rows_per_cell = trees.SplitRule(self.min_leaf, self.min_split).telling_rows
        n_rows = min(table.n_rows, table.n_cells * max_rows_per_cell)
        large_nodes_per_level = n_rows // self.limits.branch_cells
        trunk_bound = min(2 << self.depth, 3 + 2 * self.depth * large_nodes_per_level)
        tree_batches = self.limits.waves(self.n_trees, trunk_bound)
        gains = np.zeros((self.n_trees, len(table.binner.features)))
        subtree_dfs, max_trunk_size = [], 1
        for tree_ids in tree_batches:
            builder = _ForestBuilder(self, table, tree_ids, gains)
            builder.grow_trunks()
            is_compact = (
                not builder.large and builder.node_bound() <= self.limits.compact_nodes
            )
            if len(tree_batches) == 1 and is_compact:
                fitted_trees = builder.collect_trees()
                return CompactForest(_summarise(table, gains), fitted_trees)
            subtree_dfs.append(builder.store_subtrees())
            max_trunk_size = max(max_trunk_size, *map(len, builder.trunks.values()))
        tree_batches = self.limits.waves(self.n_trees, max_trunk_size)
        return StoredForest(
            _summarise(table, gains), reduce(DataFrame.union, subtree_dfs), tree_batches
        )


def _summarise(table: BinnedTable, gains: np.ndarray) -> ForestSummary:
    """Build the summary. Feature importance is the mean share of gain over trees that split."""
    nonzero_gains = gains[gains.sum(axis=1) > 0]
    shares = nonzero_gains / nonzero_gains.sum(axis=1, keepdims=True)
    importances = shares.sum(axis=0) / max(len(shares), 1)
    return ForestSummary(table.binner, len(gains), table.n_rows, importances.tolist())


class _ForestBuilder:
    """Builds one batch of trees, accumulating their split gains into ``gains`` in place."""

    def __init__(
        self,
        forest: RandomForest,
        table: BinnedTable,
        tree_ids: range,
        gains: np.ndarray,
    ):
        self.forest = forest
        self.blocks = table.blocks
        self.gains = gains
        self.spark = table.blocks.sparkSession
        self.n_features = len(table.binner.features)
        self.trunks = {
            tree: trees.make_leaves([table.target_mean]) for tree in tree_ids
        }
        self.large = [
            _OpenNode(tree, 0, forest.depth, table.n_rows) for tree in tree_ids
        ]
        self.small: list[_OpenNode] = []

    def _tasks(
        self, nodes: Sequence[_OpenNode], n_partitions: int, merge_runs: bool = True
    ) -> ForestTasks:
        """Build the tasks for one pass, balancing the nodes across partitions by row count."""
        assignments = defaultdict(list)
        for rank, node in enumerate(sorted(nodes, key=lambda node: -node.rows)):
            round_index, offset = divmod(rank, n_partitions)
            partition = n_partitions - 1 - offset if round_index % 2 else offset
            assignments[node.tree].append((node.node, node.levels_left, partition))
        plan = {
            tree: (self.trunks[tree], tree_nodes)
            for tree, tree_nodes in assignments.items()
        }
        return ForestTasks(
            plan=self.spark.sparkContext.broadcast(plan),
            n_partitions=n_partitions,
            n_features=self.n_features,
            rule=trees.SplitRule(self.forest.min_leaf, self.forest.min_split),
            bootstrap=self.forest.bootstrap,
            seed=self.forest.seed,
            merge_runs=merge_runs,
        )

    def grow_trunks(self) -> None:
        """Split level by level until no large nodes remain or the trunks reach a size limit."""
        nodes_per_pass = max(
            1, self.forest.limits.histogram_bytes // histogram_bytes(self.n_features)
        )
        while self.large and self._has_room(nodes_per_pass):
            level, self.large = self.large, []
            for start in range(0, len(level), nodes_per_pass):
                self._split(level[start : start + nodes_per_pass])

    def _has_room(self, nodes_per_pass: int) -> bool:
        """Check that each tree's next level fits one pass and the new trunks fit one broadcast."""
        max_width = max(Counter(node.tree for node in self.large).values())
        n_nodes = sum(map(len, self.trunks.values())) + 2 * len(self.large)
        return max_width <= nodes_per_pass and n_nodes <= self.forest.limits.trunk_nodes

    def _split(self, nodes: Sequence[_OpenNode]) -> None:
        log.info("Splitting %d large nodes of %d trees", len(nodes), len(self.trunks))
        tasks = self._tasks(nodes, min(get_task_slots(self.spark), len(nodes)))
        splits = tasks.splits(self.blocks).collect()
        tasks.plan.destroy()
        self._apply_splits(nodes, {(row.tree, row.node): row for row in splits})

    def _apply_splits(
        self, nodes: Sequence[_OpenNode], splits: dict[tuple, Row]
    ) -> None:
        new_values = defaultdict(list)
        for tree, node, levels_left, *_ in nodes:
            # A tiny table's bootstrap sample can be empty, which leaves the root unchanged.
            if (split := splits.get((tree, node))) is None:
                continue
            trunk = self.trunks[tree]
            trunk["value"][node] = split.value
            if not split.gain:
                continue
            left_child = len(trunk) + len(new_values[tree])
            trunk[node] = (left_child, split.feature, split.cut, split.value)
            new_values[tree] += split.child_values
            self.gains[tree, split.feature] += split.gain
            for child, n_rows in enumerate(split.child_rows, left_child):
                if levels_left > 1 and n_rows >= self.forest.min_split:
                    queue = (
                        self.large
                        if n_rows > self.forest.limits.branch_cells
                        else self.small
                    )
                    queue.append(_OpenNode(tree, child, levels_left - 1, n_rows))
        for tree, values in new_values.items():
            trunk = self.trunks[tree]
            self.trunks[tree] = np.concatenate(
                [trunk, trees.make_leaves(values, len(trunk))]
            )

    def node_bound(self) -> float:
        """Return an upper bound on the node count of the trunks and their local subtrees."""
        max_leaves = (
            min(2**node.levels_left, node.rows / self.forest.min_leaf)
            for node in self.small
        )
        return sum(map(len, self.trunks.values())) + 2 * sum(max_leaves)

    def _branches(self) -> DataFrame:
        slots = get_task_slots(self.spark)
        n_cells = sum(node.rows for node in self.small)
        n_partitions = slots * max(
            1, math.ceil(n_cells / slots / _BRANCH_CELLS_PER_TASK)
        )
        log.info("Growing %d branches in %d tasks", len(self.small), n_partitions)
        return self._tasks(self.small, n_partitions).branches(self.blocks)

    def collect_trees(self) -> list[np.ndarray]:
        """Grow the local subtrees, collect them to the driver and attach them to their trunks."""
        branches = defaultdict(dict)
        branches_df = self._branches().select("tree", "node", "nodes", "gains")
        for tree, node, nodes, gains in sorted(branches_df.collect()):
            branches[tree][node] = unpack_branch(nodes)
            self.gains[tree] += gains
        return [
            trees.attach_subtrees(trunk, branches[tree])
            for tree, trunk in self.trunks.items()
        ]

    def store_subtrees(self) -> DataFrame:
        """Grow and materialise all remaining subtrees, then union them with the trunks."""
        subtrees_df = materialize(self._branches())
        if self.large:
            log.info("Growing limbs from %d large nodes", len(self.large))
            tasks = self._tasks(self.large, n_partitions=1, merge_runs=False)
            large_subtrees_df = grow_subtrees(
                tasks, self.blocks, self.forest.limits.branch_cells
            )
            tasks.plan.destroy()
            subtrees_df = subtrees_df.union(large_subtrees_df)
        gains_df = (
            subtrees_df.selectExpr("tree", "posexplode(gains)")
            .groupBy("tree", "pos")
            .sum("col")
        )
        for tree, feature, gain in gains_df.collect():
            self.gains[tree, feature] += gain
        return subtrees_df.drop("gains").union(
            materialize(build_subtree_table(self.spark, self.trunks))
        )
