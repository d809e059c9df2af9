"""Gradient-boosted trees under squared loss, with an optional L2 penalty on leaf values.

With G a node's residual sum and H its row count, a split maximises the children's summed
``G^2 / (H + l2)`` and a leaf adds ``rate * G / (H + l2)`` (Chen and Guestrin, KDD 2016).

Every split is chosen from histograms of all rows by node, feature and bin. Tasks compute partial
histograms, a shuffle merges them by level, and only the best splits are collected. At one level
per pass, 100 trees of depth 5 take 500 passes. Each pass therefore also evaluates later levels
using *speculative* splits, and commits the results up to the first mismatch. Speculative splits
come from a bounded pilot sample. They affect the number of passes, never the fitted model.
"""

from __future__ import annotations

import logging
from collections.abc import Iterable, Iterator, Mapping, Sequence
from contextlib import ExitStack
from dataclasses import asdict, dataclass
from functools import partial
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Row
from pyspark.sql import functions as F
from pyspark.sql.functions import expr

from stopcast.cluster import cached
from stopcast.functions.numbers import to_number
from stopcast.models.binning import (
    BinnedTable,
    Binner,
    BinnedBlock,
    TreeLearner,
    unpack,
)
from stopcast.models.trees import MAX_BINS
from stopcast.operators.labels import filter_labelled
from stopcast.schema import RAW_PREDICTION, TARGET
from stopcast.sources.storage import Scratch

log = logging.getLogger(__name__)

Batches = Iterator[pa.RecordBatch]

# Relative tolerance for tied scores. Ties are broken by first feature, then lowest bin.
_TIE_TOLERANCE = 1e-10
_MIN_CELLS_PER_TASK = 1 << 14
# Well below this workload (cells x levels), a task's scheduling overhead exceeds its run time.
_CELL_LEVELS_PER_TASK = 1 << 19
_HISTOGRAM_BYTES_PER_PASS = 32 << 20
# Up to this many nodes, one byte-array scan per node is cheaper than a per-row split lookup.
_MAX_SWEPT_NODES = 32
# Number of passes between replacing the targets with their residuals. The residuals are written
# to storage: a cache built on another cache embeds its plan twice, doubling the plan each time.
_PASSES_PER_REBASE = 25


class TreeLevel(NamedTuple):
    """The splits of one tree level, and the leaf values (``steps``) if it is the last level.

    Node ``n`` routes a row to child ``2 * n`` if its bin of ``features[n]`` is at most ``cuts[n]``,
    and otherwise to ``2 * n + 1``. An unsplit node uses the last bin as its threshold.
    """

    features: np.ndarray
    cuts: np.ndarray
    steps: np.ndarray

    def children(self, nodes: np.ndarray, bins: np.ndarray) -> np.ndarray:
        """Return each row's node index on the next level."""
        if len(self.cuts) > _MAX_SWEPT_NODES:
            flat_indices = (self.features * len(nodes)).take(nodes) + np.arange(
                len(nodes)
            )
            return 2 * nodes + (bins.ravel().take(flat_indices) > self.cuts.take(nodes))
        goes_right = np.zeros(len(nodes), bool)
        for node, cut in enumerate(self.cuts.tolist()):
            goes_right |= (nodes == node) & (bins[self.features[node]] > cut)
        return 2 * nodes + goes_right


class _TreeTraversal:
    """Tracks each row's current node and residual while traversing a sequence of trees."""

    def __init__(
        self, bins: np.ndarray, residuals: np.ndarray, depth: int, weights=None
    ):
        self.bins = np.ascontiguousarray(bins)
        self.residuals = residuals
        self.weights = weights
        self.nodes = np.zeros(len(residuals), np.min_scalar_type((1 << depth) - 1))
        self.n_nodes, self.depth = 1, depth

    @classmethod
    def of(cls, block: BinnedBlock, depth: int, base: float = 0.0) -> _TreeTraversal:
        return cls(block.bins, block.figures[0] - base, depth, block.figures[1])

    def follow(self, *levels: TreeLevel) -> _TreeTraversal:
        """Traverse the levels, subtracting leaf values from the residuals after each tree."""
        for level in levels:
            self.nodes, self.n_nodes = (
                level.children(self.nodes, self.bins),
                2 * self.n_nodes,
            )
            if self.n_nodes == 1 << self.depth:
                self.residuals = self.residuals - level.steps.take(self.nodes)
                self.nodes, self.n_nodes = np.zeros_like(self.nodes), 1
        return self

    def histograms(self) -> np.ndarray:
        """Return the row count and residual sum per node, feature and bin."""
        sums = np.empty((2, self.n_nodes, len(self.bins), MAX_BINS))
        stats = self.weights, self.weights * self.residuals
        node_offsets = self.nodes.astype(np.intp) * MAX_BINS
        for feature, bins in enumerate(self.bins):
            indices = node_offsets + bins
            for total, values in zip(sums[:, :, feature], stats, strict=True):
                total[:] = np.bincount(indices, values, total.size).reshape(total.shape)
        return sums


@dataclass(frozen=True)
class BoostedModel:
    """The target mean plus trees of ``depth`` levels each. Hyperparameters determine its size.

    ``train_losses`` is the mean squared error on the ``n_train`` rows after 0, 1, 2, ... trees.
    """

    binner: Binner
    base: float
    n_train: int
    train_losses: Sequence[float]
    depth: int
    levels: Sequence[TreeLevel]

    def predict(self, bins: np.ndarray) -> np.ndarray:
        """Return predictions for a batch of binned rows."""
        traversal = _TreeTraversal(bins, np.zeros(bins.shape[1]), self.depth)
        return self.base - traversal.follow(*self.levels).residuals

    def transform(self, rows: DataFrame, output: str = RAW_PREDICTION) -> DataFrame:
        """Add a column with the unrounded prediction."""
        return rows.withColumn(output, self.binner.apply(rows, self.predict, "double"))

    def _squared_errors(self, batches: Batches) -> Batches:
        for batch in filter(len, batches):
            residuals = batch.column(0).to_numpy() - self.base
            traversal = _TreeTraversal(
                self.binner.to_bins(batch.columns[1:]), residuals, self.depth
            )
            totals = [np.square(residuals).sum()]
            for start in range(0, len(self.levels), self.depth):
                traversal.follow(*self.levels[start : start + self.depth])
                totals.append(np.square(traversal.residuals).sum())
            n_trees = range(len(totals))
            n_rows = [len(batch)] * len(totals)
            yield pa.record_batch(
                {"n_trees": n_trees, "n_rows": n_rows, "total": totals}
            )

    def loss_curve(self, rows: DataFrame, target: str = TARGET) -> DataFrame:
        """Compute ``(n_trees, n_rows, mse)`` for the first 0, 1, 2, ... trees in a single scan."""
        return (
            filter_labelled(rows, target)
            .select(
                to_number(rows.schema[target]).alias("target"),
                *self.binner.inputs(rows),
            )
            .mapInArrow(self._squared_errors, "n_trees long, n_rows long, total double")
            .groupBy("n_trees")
            .agg(
                F.sum("n_rows").alias("n_rows"), expr("sum(total) / sum(n_rows) AS mse")
            )
        )

    def to_dict(self) -> dict:
        """Return the model, including fill values and cut points, as a JSON-serialisable dict."""
        levels = [[array.tolist() for array in level] for level in self.levels]
        return {**vars(self), "binner": asdict(self.binner), "levels": levels}

    @classmethod
    def from_dict(cls, data: Mapping) -> BoostedModel:
        """Deserialise a model from the output of ``to_dict``."""
        levels = [TreeLevel(*map(np.array, level)) for level in data["levels"]]
        return cls(**{**data, "binner": Binner(**data["binner"]), "levels": levels})


@dataclass(frozen=True)
class GradientBoosting(TreeLearner):
    """Gradient boosting estimator. ``pilot_cells`` is the approximate pilot sample size limit."""

    n_trees: int = 100
    depth: int = 5
    rate: float = 0.1
    l2: float = 0.0
    pilot_cells: int = 1 << 17

    def fit_binned(self, table: BinnedTable) -> BoostedModel:
        """Fit the model, committing at least one level per pass. Per-row state is recomputable."""
        n_features = len(table.binner.features)
        bytes_per_tree = (16 * n_features * MAX_BINS) << self.depth
        max_lookahead = max(1, _HISTOGRAM_BYTES_PER_PASS // bytes_per_tree)
        max_tasks = table.n_cells // _MIN_CELLS_PER_TASK + 1
        blocks = table.blocks.coalesce(max_tasks)
        trainer = _BoostingTrainer(
            table.n_cells, n_features, self.depth, self.rate, self.l2
        )
        pilot = trainer.pilot(table, self.pilot_cells)
        base = table.target_mean
        committed = []
        losses = [table.target_variance]
        n_applied = 0
        n_passes = 0
        lookahead = 1

        with ExitStack() as stack:
            while (n_fitted := len(losses) - 1) < self.n_trees:
                n_ahead = min(lookahead, max_lookahead, self.n_trees - n_fitted)
                candidates = trainer.guess(
                    pilot, committed[n_fitted * self.depth :], n_ahead
                )
                results = trainer.measure(
                    blocks, base, committed[n_applied:], candidates
                )
                lookahead = max(8 * lookahead, 1)
                for candidate, (level, gain) in zip(candidates, results, strict=True):
                    committed.append(level)
                    if is_last_level := len(committed) % self.depth == 0:
                        losses.append(max(losses[-1] - gain / table.n_rows, 0.0))
                    if not _levels_match(candidate, level, is_last_level):
                        # Lookahead is wasted work while even the first candidate is wrong.
                        lookahead = 0 if candidate is candidates[0] else 1
                        break
                tree_boundary = (len(losses) - 1) * self.depth
                pilot = trainer.less(
                    pilot, 0.0, committed[n_fitted * self.depth : tree_boundary]
                )

                n_passes += 1
                if n_passes % _PASSES_PER_REBASE == 0:
                    rebase = partial(
                        trainer.rebased, base, committed[n_applied:tree_boundary]
                    )
                    with stack.pop_all():
                        scratch = stack.enter_context(Scratch(blocks.sparkSession))
                        checkpoint_df = scratch.keep(
                            blocks.mapInArrow(rebase, "data binary")
                        )
                    blocks = stack.enter_context(
                        cached(checkpoint_df.coalesce(max_tasks))
                    )
                    base, n_applied = 0.0, tree_boundary
        log.info(
            "Boosted in %d passes, to a squared error of %.4f", n_passes, losses[-1]
        )
        return BoostedModel(
            table.binner, table.target_mean, table.n_rows, losses, self.depth, committed
        )


@dataclass(frozen=True)
class _BoostingTrainer:
    """Spark jobs and task-level computations for training a boosted model."""

    n_cells: int
    n_features: int
    depth: int
    rate: float
    l2: float

    def less(
        self, block: BinnedBlock, base: float, levels: Sequence[TreeLevel]
    ) -> BinnedBlock:
        """Return the block with targets replaced by residuals after ``base`` and complete trees."""
        residuals = (
            _TreeTraversal.of(block, self.depth).follow(*levels).residuals - base
        )
        return BinnedBlock(block.bins, np.vstack([residuals, block.figures[1:]]))

    def rebased(self, base: float, levels, batches: Batches) -> Batches:
        """Replace targets with residuals in each block of a partition; see ``less``."""
        for block in unpack(batches, self.n_features):
            yield pa.record_batch({"data": [self.less(block, base, levels).to_bytes()]})

    def pilot(self, table: BinnedTable, max_cells: int) -> BinnedBlock:
        """Collect a systematic sample of cells, with the target mean subtracted."""
        stride = -(-table.n_cells // max_cells)

        def sample_partition(batches: Batches) -> Batches:
            offset = 0
            for block in unpack(batches, self.n_features):
                n_cells = block.bins.shape[1]
                indices = np.arange(offset, n_cells, stride)
                offset = (offset - n_cells) % stride
                yield pa.record_batch({"data": [block.take(indices).to_bytes()]})

        sample_df = table.blocks.mapInArrow(sample_partition, "data binary").filter(
            "length(data) > 0"
        )
        cells = BinnedBlock.concatenate(
            unpack(sample_df.toArrow().to_batches(), self.n_features)
        )
        return self.less(cells, table.target_mean, [])

    def guess(
        self, pilot: BinnedBlock, partial_tree: Sequence[TreeLevel], n_trees: int
    ) -> list[TreeLevel]:
        """Fit candidate levels on the pilot sample, extending ``partial_tree`` to ``n_trees`` trees.

        Always returns at least one level.
        """
        traversal = _TreeTraversal.of(pilot, self.depth).follow(*partial_tree)
        candidates = []
        for _ in range(max(n_trees * self.depth - len(partial_tree), 1)):
            candidates.append(self._best_splits(traversal.histograms())[0])
            traversal.follow(candidates[-1])
        return candidates

    def _best_splits(self, histograms: np.ndarray) -> tuple[TreeLevel, float]:
        """Return the best level for these histograms and its leaves' reduction in squared error."""
        left = histograms.cumsum(axis=3)
        sides = np.stack([left, left[..., -1:] - left]).reshape(
            2, 2, histograms.shape[1], -1
        )
        counts, residuals = sides[:, 0], sides[:, 1]
        means = residuals / np.maximum(counts + self.l2, 1)
        scores = (means * residuals).sum(axis=0)
        unsplit_scores = scores[:, MAX_BINS - 1]
        max_scores = scores.max(axis=1)
        best = (scores >= max_scores[:, None] * (1 - _TIE_TOLERANCE)).argmax(axis=1)
        best[max_scores <= unsplit_scores * (1 + 2 * _TIE_TOLERANCE)] = MAX_BINS - 1

        nodes, (features, cuts) = np.arange(len(best)), np.divmod(best, MAX_BINS)
        # Move each threshold to the midpoint of the empty bins that follow it.
        is_equivalent = left[0, nodes, features] == counts[0, nodes, best][:, None]
        cuts = np.minimum(cuts + (is_equivalent.sum(axis=1) - 1) // 2, MAX_BINS - 1)
        counts, residuals, means = (
            x[:, nodes, best].T.ravel() for x in (counts, residuals, means)
        )
        steps = self.rate * means
        return TreeLevel(features, cuts, steps), float(
            steps @ (2 * residuals - counts * steps)
        )

    def measure(
        self, blocks: DataFrame, base: float, committed, candidates: Sequence[TreeLevel]
    ) -> list[tuple[TreeLevel, float]]:
        """Compute the exact level for each candidate in one pass, assuming earlier ones are right.

        Uses the table's RDD, which is planned only once. Running hundreds of passes as separate
        queries would accumulate their plans and metrics in the application's memory.
        """

        def aggregate_histograms(
            rows: Iterator[Row],
        ) -> Iterable[tuple[int, np.ndarray]]:
            totals = {}
            for row in rows:
                block = BinnedBlock.from_bytes(row.data, self.n_features)
                traversal = _TreeTraversal.of(block, self.depth, base).follow(
                    *committed
                )
                for index, candidate in enumerate(candidates):
                    totals[index] = traversal.histograms() + totals.get(index, 0)
                    traversal.follow(candidate)
            return totals.items()

        def find_splits(histograms: np.ndarray) -> tuple[tuple, float]:
            level, gain = self._best_splits(histograms)
            return tuple(level), gain

        rdd = blocks.rdd
        max_tasks = self.n_cells * len(candidates) // _CELL_LEVELS_PER_TASK + 1
        if max_tasks < rdd.getNumPartitions():
            rdd = rdd.coalesce(max_tasks)
        n_reducers = min(len(candidates), rdd.getNumPartitions())
        splits = (
            rdd.mapPartitions(aggregate_histograms)
            .reduceByKey(np.add, n_reducers)
            .mapValues(find_splits)
        )
        results = [
            (TreeLevel(*level), gain) for _, (level, gain) in sorted(splits.collect())
        ]
        splits.cleanShuffleDependencies()
        return results


def _levels_match(candidate: TreeLevel, level: TreeLevel, is_last_level: bool) -> bool:
    """Check that the splits match and, on a tree's last level, the leaf values up to rounding."""
    same_splits = (candidate.features == level.features).all() and (
        candidate.cuts == level.cuts
    ).all()
    return same_splits and (
        not is_last_level or np.allclose(candidate.steps, level.steps, 1e-9, 1e-9)
    )
