"""Fitted random forest models: scoring, feature importances, saving and loading.

A forest known to be small is broadcast and scores rows without a shuffle. Otherwise it stays in a
DataFrame of subtrees: distinct bin patterns are grouped into chunks (keyed by the ``sheet`` column)
and shuffled to their subtrees. Per-tree predictions (votes) are shuffled back in bulk, summed per
pattern within each chunk, and joined to the input rows. Both approaches give the same predictions.
"""

from __future__ import annotations

import json
from abc import ABC, abstractmethod
from collections.abc import Iterator, Mapping, Sequence
from dataclasses import asdict, dataclass
from functools import partial, reduce
from itertools import chain, groupby
from operator import itemgetter

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr, unhex

from stopcast.cluster import get_task_slots
from stopcast.models import trees
from stopcast.models.binning import (
    Binner,
    patterns_to_bins,
    coalesce_batches,
    to_patterns,
)
from stopcast.models.limbs import PATTERN_PAYLOAD_SCHEMA, NODE_KEYS, route_to_subtrees
from stopcast.models.packing import pack_lines, unpack_branch, unpack_arrays
from stopcast.operators.joins import join_lookup
from stopcast.schema import RAW_PREDICTION
from stopcast.sources import storage
from stopcast.sources.tables import create_local_table
from stopcast.validation import InputError

# Node 0 holds a tree's trunk (top levels). Any other row holds a split (fork) or local subtree
# (branch) below that trunk node.
_SUBTREE_SCHEMA = "tree long, node long, path string, nodes binary, is_fork boolean"
# The summary is written last, inside the trees folder, so it doubles as a success marker.
_TREES_FOLDER = "trees"
_SUMMARY_FILE = f"{_TREES_FOLDER}/_forest.json"
_PATTERN_COLUMN = "_pattern"
_VOTE_SCHEMA = f"{_PATTERN_COLUMN} binary, vote double"
_VOTE_PRECISION = 2.0**-30
# A pattern's address encodes its chunk ID and offset. Its bytes are extra rows of the bin matrix.
_SHEET_BITS = 16
_SHEET_SIZE = 1 << _SHEET_BITS
_ADDRESS_DTYPE = np.dtype("<i8")
_CHUNKS_PER_TASK = 16


@dataclass(frozen=True)
class ForestLimits:
    """Driver and task memory limits. They affect execution, not the fitted model.

    ``branch_cells``: maximum number of cells from which a single task grows a subtree.
    ``histogram_bytes``: maximum histogram memory per task in one pass.
    ``trunk_nodes``: maximum number of trunk nodes collected or broadcast at once.
    ``compact_nodes``: maximum node count for broadcasting the entire forest.
    """

    branch_cells: int = 250_000
    histogram_bytes: int = 256 << 20
    trunk_nodes: int = 4_000_000
    compact_nodes: int = 4_000_000

    def __post_init__(self):
        if self.trunk_nodes < 3:
            raise ValueError(
                "trunk_nodes must leave room for a root and its two children"
            )

    def waves(self, n_trees: int, nodes_per_trunk: int) -> list[range]:
        """Split the tree IDs into batches whose trunks fit in one broadcast."""
        size = max(1, self.trunk_nodes // nodes_per_trunk)
        return [
            range(start, min(start + size, n_trees))
            for start in range(0, n_trees, size)
        ]


@dataclass(frozen=True)
class ForestSummary:
    """Metadata for a fitted forest, excluding the trees."""

    binner: Binner
    n_trees: int
    n_train: int
    shares: Sequence[float]

    @property
    def importances(self) -> list[tuple[str, float]]:
        """Return (feature, share of error reduction) pairs, by descending share, then by name."""
        pairs = zip(self.binner.features, self.shares, strict=True)
        return sorted(pairs, key=lambda pair: (-pair[1], pair[0]))


def build_subtree_table(
    spark: SparkSession, trunks: Mapping[int, np.ndarray]
) -> DataFrame:
    """Build a subtree DataFrame with one row per trunk or complete tree."""
    rows = [(tree, 0, "", nodes.tobytes(), False) for tree, nodes in trunks.items()]
    return create_local_table(spark, rows, _SUBTREE_SCHEMA)


def _predict_quantized(tree: np.ndarray, bins: np.ndarray) -> np.ndarray:
    # Multiples of _VOTE_PRECISION sum exactly, so the result is independent of aggregation order.
    return np.rint(trees.predict(tree, bins) / _VOTE_PRECISION) * _VOTE_PRECISION


class ForestModel(ABC):
    """Base class for fitted forests, which average their trees' predictions."""

    def __init__(self, summary: ForestSummary):
        self.summary = summary

    @abstractmethod
    def transform(self, rows: DataFrame, output: str = RAW_PREDICTION) -> DataFrame:
        """Add a column with the unrounded prediction."""

    @abstractmethod
    def save(self, spark: SparkSession, path: str) -> None:
        """Save the trees, fill values and cut points to the directory ``path``."""

    def _write(
        self, subtrees: DataFrame, path: str, waves: Sequence[range] | None
    ) -> None:
        subtrees.write.parquet(storage.join(path, _TREES_FOLDER), mode="overwrite")
        metadata = {
            **asdict(self.summary),
            "waves": waves and [[w.start, w.stop] for w in waves],
        }
        marker_path = storage.join(path, _SUMMARY_FILE)
        storage.write_marker(subtrees.sparkSession, marker_path, json.dumps(metadata))


def is_saved(spark: SparkSession, path: str) -> bool:
    """Return whether a completely written forest exists at ``path``."""
    return storage.exists(spark, storage.join(path, _SUMMARY_FILE))


def load_forest(spark: SparkSession, path: str) -> ForestModel:
    """Load a forest written by ``save``."""
    if not is_saved(spark, path):
        raise InputError(f"there is no saved forest at {path}")
    metadata = storage.read_json(spark, storage.join(path, _SUMMARY_FILE))
    tree_batches = metadata.pop("waves")
    summary = ForestSummary(**{**metadata, "binner": Binner(**metadata["binner"])})
    subtrees = spark.read.schema(_SUBTREE_SCHEMA).parquet(
        storage.join(path, _TREES_FOLDER)
    )
    if tree_batches:
        # A forest saved without these two columns has no distributed subtrees (limbs).
        subtrees = subtrees.fillna({"path": "", "is_fork": False})
        return StoredForest(
            summary, subtrees, [range(*bounds) for bounds in tree_batches]
        )
    fitted_trees = [
        np.frombuffer(row.nodes, trees.NODE_DTYPE) for row in sorted(subtrees.collect())
    ]
    return CompactForest(summary, fitted_trees)


class CompactForest(ForestModel):
    """A forest within ``ForestLimits.compact_nodes``, broadcast to score rows without a shuffle."""

    def __init__(self, summary: ForestSummary, fitted_trees: Sequence[np.ndarray]):
        super().__init__(summary)
        self.trees = fitted_trees

    def transform(self, rows: DataFrame, output: str = RAW_PREDICTION) -> DataFrame:
        broadcast_trees = rows.sparkSession.sparkContext.broadcast(self.trees)

        def predict_batch(bins: np.ndarray) -> np.ndarray:
            votes = (_predict_quantized(tree, bins) for tree in broadcast_trees.value)
            return sum(votes, np.zeros(bins.shape[1])) / len(broadcast_trees.value)

        return rows.withColumn(
            output, self.summary.binner.apply(rows, predict_batch, "double")
        )

    def save(self, spark: SparkSession, path: str) -> None:
        self._write(
            build_subtree_table(spark, dict(enumerate(self.trees))), path, waves=None
        )


class StoredForest(ForestModel):
    """A forest of any size, stored as a DataFrame of subtrees."""

    def __init__(
        self, summary: ForestSummary, subtrees: DataFrame, waves: Sequence[range]
    ):
        super().__init__(summary)
        self.subtrees, self.waves = subtrees, waves

    def transform(self, rows: DataFrame, output: str = RAW_PREDICTION) -> DataFrame:
        # Deduplicate by bin pattern so that frequently repeated rows do not cause partition skew.
        join_key = F.hex(self.summary.binner.pattern(rows))
        keyed_df = storage.materialize(rows.withColumn(_PATTERN_COLUMN, join_key))
        patterns = keyed_df.select(
            unhex(_PATTERN_COLUMN).alias(_PATTERN_COLUMN)
        ).distinct()
        with storage.Scratch(rows.sparkSession) as scratch:
            chunks = _write_pattern_chunks(patterns, scratch)
            partial_sums = [
                self._votes_of(tree_ids, chunks, scratch) for tree_ids in self.waves
            ]
            mean = (F.sum("vote") / self.summary.n_trees).alias(output)
            means = (
                reduce(DataFrame.union, partial_sums).groupBy(_PATTERN_COLUMN).agg(mean)
            )
            predictions = storage.materialize(
                means.withColumn(_PATTERN_COLUMN, F.hex(_PATTERN_COLUMN))
            )
        return join_lookup(keyed_df, predictions, _PATTERN_COLUMN).drop(_PATTERN_COLUMN)

    def _votes_of(
        self, tree_ids: range, chunks: DataFrame, scratch: storage.Scratch
    ) -> DataFrame:
        """Score the patterns with one batch of trees and materialise the summed votes.

        The trunk broadcast is destroyed before the next batch's trunks are collected.
        """
        subtrees = self.subtrees.filter(
            col("tree").between(tree_ids.start, tree_ids.stop - 1)
        )
        trunks = {row.tree: row.nodes for row in subtrees.filter("node = 0").collect()}
        broadcast_trunks = chunks.sparkSession.sparkContext.broadcast(trunks)
        payloads = chunks.mapInArrow(
            partial(_route_through_trunks, broadcast_trunks), PATTERN_PAYLOAD_SCHEMA
        )
        splits = subtrees.filter("is_fork")
        branches = subtrees.filter("node > 0 AND NOT is_fork")
        (n_levels,) = splits.selectExpr("ifnull(max(length(path)) + 1, 0)").first()
        with storage.Scratch(chunks.sparkSession) as routing_scratch:
            votes = (
                route_to_subtrees(payloads, splits, n_levels, routing_scratch)
                .unionByName(branches.drop("is_fork"), allowMissingColumns=True)
                .repartition(*NODE_KEYS)
                .sortWithinPartitions(*NODE_KEYS, col("nodes").isNull())
                .mapInArrow(_predict_branches, "sheet long, votes binary")
            )
            by_chunk = votes.unionByName(chunks, allowMissingColumns=True).groupBy(
                "sheet"
            )
            sums = scratch.keep(by_chunk.applyInArrow(_sum_votes, _VOTE_SCHEMA))
        broadcast_trunks.destroy()
        return sums

    def save(self, spark: SparkSession, path: str) -> None:
        self._write(self.subtrees, path, self.waves)


def _write_pattern_chunks(patterns: DataFrame, scratch: storage.Scratch) -> DataFrame:
    """Materialise ``(data, sheet)`` chunks so pattern addresses are stable across task retries."""

    def pack_chunks(batches) -> Iterator[pa.RecordBatch]:
        for batch in coalesce_batches(batches):
            bins = patterns_to_bins(batch[_PATTERN_COLUMN])
            for chunk in np.array_split(bins, -(-len(batch) // _SHEET_SIZE), axis=1):
                yield pa.record_batch({"data": [pack_lines(*chunk)]})

    packed_df = patterns.orderBy(_PATTERN_COLUMN).mapInArrow(pack_chunks, "data binary")
    # An address leaves 47 bits for the chunk ID: 24 for the partition, 23 for the index within it.
    id_expr = "shiftleft(bigint(spark_partition_id()), 23) + monotonically_increasing_id() % 8388608"
    chunks = scratch.keep(packed_df.withColumn("sheet", expr(id_expr)))
    slots = get_task_slots(patterns.sparkSession)
    return chunks.repartition(max(slots, chunks.count() // _CHUNKS_PER_TASK))


def _route_through_trunks(trunks: Broadcast, batches) -> Iterator[pa.RecordBatch]:
    """Route patterns through the trunks, emitting one payload per chunk, tree and leaf reached."""
    for chunk in (row for batch in batches for row in batch.to_pylist()):
        bins = np.array(unpack_arrays(chunk["data"]))
        offsets = np.arange(bins.shape[1])
        addresses = (offsets + (chunk["sheet"] << _SHEET_BITS)).astype(_ADDRESS_DTYPE)
        matrix = np.vstack(
            [bins, *addresses.view(np.uint8).reshape(len(offsets), -1).T]
        )
        for tree, trunk_bytes in trunks.value.items():
            trunk = np.frombuffer(trunk_bytes, trees.NODE_DTYPE)
            payloads = [
                {
                    "tree": tree,
                    "node": node,
                    "path": "",
                    "value": trunk["value"][node],
                    "data": pack_lines(*matrix.take(positions, axis=1)),
                }
                for node, positions in trees.iter_reached_leaves(trunk, bins, offsets)
            ]
            yield pa.RecordBatch.from_pylist(payloads)


def _concat_payloads(payloads: Iterator[dict]) -> Iterator[np.ndarray]:
    """Unpack and concatenate payloads into matrices of roughly one chunk each."""
    pending, n_patterns = [], 0
    for data in filter(None, map(itemgetter("data"), payloads)):
        pending.append(unpack_arrays(data))
        n_patterns += len(pending[-1][0])
        if n_patterns >= _SHEET_SIZE:
            yield np.hstack(pending)
            pending, n_patterns = [], 0
    if pending:
        yield np.hstack(pending)


def _predict_branches(batches) -> Iterator[pa.RecordBatch]:
    """Score each payload with its subtree, falling back to the trunk's leaf value if it has none.

    The input must be sorted so that each subtree immediately precedes its payloads.
    """
    rows = (row for batch in batches for row in batch.to_pylist())
    for _, group in groupby(rows, itemgetter(*NODE_KEYS)):
        first = next(group)
        branch = (
            unpack_branch(first["nodes"])
            if first["nodes"]
            else trees.make_leaves([first["value"]])
        )
        for matrix in _concat_payloads(chain([first], group)):
            addresses = np.frombuffer(
                matrix[-_ADDRESS_DTYPE.itemsize :].T.tobytes(), _ADDRESS_DTYPE
            )
            chunk_ids, offsets = addresses >> _SHEET_BITS, addresses % _SHEET_SIZE
            starts = np.flatnonzero(np.diff(chunk_ids, prepend=-1))
            by_chunk = (
                np.split(array, starts[1:])
                for array in (offsets, _predict_quantized(branch, matrix))
            )
            votes = list(map(pack_lines, *by_chunk))
            yield pa.record_batch({"sheet": chunk_ids[starts], "votes": votes})


def _sum_votes(pieces: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Sum the votes per pattern for one chunk. ``pieces`` holds both the chunk and its votes."""
    sums = np.zeros(_SHEET_SIZE)
    for row in (row for batch in pieces for row in batch.to_pylist()):
        if row["data"]:
            bins = np.array(unpack_arrays(row["data"]))
        else:
            offsets, votes = unpack_arrays(row["votes"])
            sums[offsets] += votes
    yield pa.record_batch(
        {_PATTERN_COLUMN: to_patterns(bins), "vote": sums[: bins.shape[1]]}
    )
