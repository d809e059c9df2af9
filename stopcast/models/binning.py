"""Compact binned representation of the training data, shared by all tree models.

Each feature is discretized into at most 256 bins so that it fits in a byte: one bin per distinct
value if possible, otherwise split at exact quantiles. Neither depends on partitioning. Rows with
identical bins and target are aggregated into one *cell* with a row count. The cells are sorted,
serialized into blocks and cached across the cluster. Training time therefore scales with the number
of distinct cells, which levels off as a bus network is observed for longer, and duplicate rows add
no training cost.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Iterable, Iterator, Mapping, Sequence
from contextlib import contextmanager
from dataclasses import dataclass
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Row
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrow_udf,
    col,
    create_map,
    exists,
    expr,
    lit,
    rint,
    var_pop,
)

from stopcast.cluster import cached, map_concurrently, get_task_slots
from stopcast.functions.numbers import to_number
from stopcast.models.base import NO_TRAINING_ROWS_MESSAGE, Learner, Model
from stopcast.models.packing import pack_lines, unpack_arrays
from stopcast.models.trees import MAX_BINS
from stopcast.operators.coercion import to_numbers
from stopcast.operators.columns import (
    cells,
    keep_columns,
    other_columns,
    summarise_columns,
)
from stopcast.operators.labels import filter_labelled
from stopcast.operators.ordering import with_running_totals
from stopcast.operators.scaling import exact_mean
from stopcast.schema import TARGET
from stopcast.validation import InputError, require_columns

BLOCK_ROWS = 1 << 17
_MAX_ROWS_PER_TASK = 20_000_000

# Maximum number of distinct values, across all features, to rank on the driver.
MAX_COLLECTED_VALUES = 1_000_000


@dataclass(frozen=True)
class Binner:
    """Each feature's fill value and ascending cut points. A value at a cut is in the lower bin."""

    features: Sequence[str]
    fills: Sequence[float]
    cuts: Sequence[Sequence[float]]

    def inputs(self, rows: DataFrame) -> list[Column]:
        """Return the feature columns as finite doubles."""
        require_columns(rows, self.features)
        fields = (rows.schema[name] for name in self.features)
        return [to_number(field).alias(f"input_{i}") for i, field in enumerate(fields)]

    def to_bins(self, columns: Sequence[pa.Array]) -> np.ndarray:
        """Impute nulls in a batch of ``inputs`` and map the values to bin indices."""
        return np.stack(
            [
                np.searchsorted(cuts, column.fill_null(fill_value).to_numpy()).astype(
                    np.uint8
                )
                for column, fill_value, cuts in zip(
                    columns, self.fills, self.cuts, strict=True
                )
            ]
        )

    def apply(self, rows: DataFrame, function: Callable, result_type: str) -> Column:
        """Return a column that applies ``function`` to each batch's bins in an Arrow UDF."""

        @arrow_udf(result_type)
        def apply_to_bins(*columns: pa.Array) -> pa.Array:
            return pa.array(function(self.to_bins(columns)))

        return apply_to_bins(*self.inputs(rows))

    def pattern(self, rows: DataFrame) -> Column:
        """Encode each row's bins as a binary pattern. Trees treat equal patterns identically."""
        return self.apply(rows, to_patterns, "binary")


def to_patterns(bins: np.ndarray) -> pa.Array:
    """Encode each row's bins as one binary value."""
    buffers = [None, pa.py_buffer(bins.T.tobytes())]
    return pa.Array.from_buffers(pa.binary(len(bins)), bins.shape[1], buffers).cast(
        pa.binary()
    )


def patterns_to_bins(patterns: pa.Array) -> np.ndarray:
    """Decode the output of ``to_patterns``. Requires at least one row."""
    joined = b"".join(patterns.to_numpy(zero_copy_only=False))
    return np.frombuffer(joined, np.uint8).reshape(len(patterns), -1).T.copy()


class BinnedBlock(NamedTuple):
    """A block of cells: their bins, and three arrays with each cell's target, weight and row count.

    In a tree's training sample, the arrays hold the histogram statistics from ``summed`` instead.
    """

    bins: np.ndarray
    figures: np.ndarray

    def take(self, indices: np.ndarray) -> BinnedBlock:
        """Return the cells at the given indices."""
        return BinnedBlock(
            self.bins.take(indices, axis=1), self.figures.take(indices, axis=1)
        )

    @classmethod
    def concatenate(cls, blocks: Iterable[BinnedBlock]) -> BinnedBlock:
        """Concatenate several blocks into one."""
        return cls(*map(np.hstack, zip(*blocks, strict=True)))

    def summed(self, max_rows: int) -> BinnedBlock:
        """Return the cells with histogram statistics: weight, weighted target, capped row count."""
        target, weight, row_counts = self.figures
        return BinnedBlock(
            self.bins,
            np.stack([weight, weight * target, np.minimum(row_counts, max_rows)]),
        )

    def to_bytes(self) -> bytes:
        """Serialize the block to bytes."""
        return pack_lines(*self.bins, *self.figures)

    @classmethod
    def from_bytes(cls, packed: bytes, n_features: int) -> BinnedBlock:
        """Deserialize a block written by ``to_bytes``."""
        arrays = unpack_arrays(packed)
        return cls(np.array(arrays[:n_features]), np.array(arrays[n_features:], float))


def unpack(batches: Iterable[pa.RecordBatch], n_features: int) -> Iterator[BinnedBlock]:
    """Deserialize the blocks in the ``data`` column of a task's batches."""
    for batch in batches:
        for packed in batch["data"]:
            yield BinnedBlock.from_bytes(packed.as_py(), n_features)


def coalesce_batches(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Coalesce a task's batches into batches of about ``BLOCK_ROWS`` rows."""
    pending = []
    for batch in batches:
        pending.append(batch)
        if sum(map(len, pending)) >= BLOCK_ROWS:
            yield pa.concat_batches(pending)
            pending = []
    if sum(map(len, pending)):
        yield pa.concat_batches(pending)


def _serialize_blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in coalesce_batches(batches):
        target = batch["target"].to_numpy()
        count = batch["count"].to_numpy()
        block = BinnedBlock(
            patterns_to_bins(batch["pattern"]), np.stack([target, count, count])
        )
        yield pa.record_batch({"data": [block.to_bytes()], "n_cells": [len(batch)]})


@dataclass(frozen=True)
class BinnedTable:
    """A training table stored as cached ``blocks``, with its binner and summary statistics."""

    blocks: DataFrame
    binner: Binner
    n_rows: int
    n_cells: int
    target_mean: float
    target_variance: float


def _compute_cut_ranks(n_values: int, n_cuts: int) -> list[int]:
    """Compute cut point ranks, spaced more densely in the tails where skewed values are sparse."""
    quantiles = (1 - np.cos(np.linspace(0, math.pi, n_cuts, endpoint=False))) / 2
    return np.ceil(quantiles * n_values).clip(1).astype(np.int64).tolist()


def _compute_cut_points(
    numeric_df: DataFrame, n_values: Mapping[str, int], n_cuts: Mapping[str, int]
) -> Iterator[set[float]]:
    """Yield the cut points for each feature in ``n_cuts``.

    Uses every distinct value except the largest if they fit within the feature's limit, and
    otherwise the values at the ranks from ``_compute_cut_ranks``.
    """
    ranks = {
        name: _compute_cut_ranks(n_values[name], max_cuts)
        for name, max_cuts in n_cuts.items()
    }
    value_counts = (
        cells(numeric_df, list(n_cuts)).dropna().groupBy("column_name", "value").count()
    )
    candidates = value_counts.limit(MAX_COLLECTED_VALUES + 1).toArrow()
    if len(candidates) > MAX_COLLECTED_VALUES:
        totals = {"place": lit(1), "reached": col("count")}
        ranked = with_running_totals(
            value_counts, ["value"], totals, per=["column_name"]
        )
        cut_ranks = create_map(*map(lit, sum(ranks.items(), ())))[col("column_name")]
        first_rank = expr("reached - count + 1")
        last_rank = col("reached")
        is_cut_point = exists(
            cut_ranks, lambda rank: rank.between(first_rank, last_rank)
        )
        candidates = ranked.filter(
            is_cut_point | (col("place") <= MAX_BINS + 1)
        ).toArrow()

    for name, max_cuts in n_cuts.items():
        counts = candidates.filter(pc.equal(candidates["column_name"], name)).sort_by(
            "value"
        )
        values = counts["value"].to_numpy()
        cumulative_counts = (
            counts["reached"]
            if "reached" in counts.schema.names
            else np.cumsum(counts["count"])
        )
        is_low_cardinality = len(values) <= max_cuts + 1
        yield set(
            (
                values[:-1]
                if is_low_cardinality
                else values[np.searchsorted(cumulative_counts, ranks[name])]
            ).tolist()
        )


def _fit_binner(
    numeric_df: DataFrame, target: str, max_bins: int
) -> tuple[Binner, Row]:
    """Fit a binner on the non-target columns and return it with the target's summary statistics."""
    if not 4 <= max_bins <= MAX_BINS:
        raise ValueError(f"max_bins must lie between 4 and {MAX_BINS}")
    summary = summarise_columns(
        numeric_df,
        numeric_df.columns,
        F.count("value").alias("n_values"),
        exact_mean("value").alias("mean"),
        var_pop("value").alias("variance"),
        F.max(F.abs("value")).alias("largest"),
    )
    column_stats = {row.column_name: row for row in summary.collect()}
    n_values = {name: row.n_values for name, row in column_stats.items()}
    if not n_values[target]:
        raise InputError(NO_TRAINING_ROWS_MESSAGE)

    # Reserve two cut points so that imputed values get their own bin.
    features = other_columns(numeric_df, [target])
    has_nulls = {name: n_values[name] < n_values[target] for name in features}
    cut_points = _compute_cut_points(
        numeric_df, n_values, {f: max_bins - 1 - 2 * has_nulls[f] for f in features}
    )
    fill_values = [column_stats[name].mean or 0.0 for name in features]
    cuts = []
    for name, fill_value, feature_cuts in zip(
        features, fill_values, cut_points, strict=True
    ):
        fill_cuts = (
            {math.nextafter(fill_value, -math.inf), fill_value}
            if has_nulls[name]
            else set()
        )
        cuts.append(sorted(feature_cuts | fill_cuts))
    return Binner(features, fill_values, cuts), column_stats[target]


def _quantize_target(target: Column, target_stats: Row) -> Column:
    """Round the target to the finest power-of-two step that keeps sums exact in any order.

    Integer values are unchanged.
    """
    n_bits = (
        math.frexp(target_stats.largest)[1] + target_stats.n_values.bit_length() + 3
    )
    scale = 2.0 ** min(max(53 - n_bits, 0), 1000)
    return rint(target * scale) / scale


@contextmanager
def binned(
    rows: DataFrame,
    features: Sequence[str],
    target: str = TARGET,
    max_bins: int = MAX_BINS,
) -> Iterator[BinnedTable]:
    """Bin the labelled rows and cache them for the duration of a ``with`` block."""
    input_cols = [*features, target]
    numeric_df = to_numbers(
        keep_columns(filter_labelled(rows, target), input_cols), input_cols
    )
    binner, target_stats = _fit_binner(numeric_df, target, max_bins)
    n_rows = target_stats.n_values
    n_partitions = max(get_task_slots(rows.sparkSession), n_rows // _MAX_ROWS_PER_TASK)
    # Sorted cells compress well, and each block then touches only part of each tree.
    blocks = (
        numeric_df.select(
            binner.pattern(numeric_df).alias("pattern"),
            _quantize_target(numeric_df[len(features)], target_stats).alias("target"),
        )
        .groupBy("pattern", "target")
        .count()
        .repartitionByRange(n_partitions, "pattern", "target")
        .sortWithinPartitions("pattern", "target")
        .mapInArrow(_serialize_blocks, "data binary, n_cells long")
    )
    with cached(blocks):
        (n_cells,) = blocks.agg(F.sum("n_cells")).first()
        yield BinnedTable(
            blocks, binner, n_rows, n_cells, target_stats.mean, target_stats.variance
        )


class TreeLearner:
    """A learner that trains on a binned table."""

    def fit_binned(self, table: BinnedTable):
        """Fit a model on a table that is already binned."""
        raise NotImplementedError

    def fit(
        self,
        rows: DataFrame,
        features: Sequence[str],
        target: str = TARGET,
        max_bins: int = MAX_BINS,
    ):
        """Fit a model on the labelled rows, with up to ``max_bins`` bins per feature."""
        with binned(rows, features, target, max_bins) as table:
            return self.fit_binned(table)


def fit_learners(
    learners: Mapping[str, Learner], rows: DataFrame, features: Sequence[str]
) -> dict[str, Model]:
    """Fit several learners concurrently. If all are tree learners, the rows are binned only once."""
    spark = rows.sparkSession
    all_learners = learners.values()
    if all(isinstance(learner, TreeLearner) for learner in all_learners):
        with binned(rows, features) as table:
            models = map_concurrently(
                spark, lambda learner: learner.fit_binned(table), all_learners
            )
    else:
        models = map_concurrently(
            spark, lambda learner: learner.fit(rows, features), all_learners
        )
    return dict(zip(learners, models, strict=True))
