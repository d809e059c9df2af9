"""Middle levels of very large trees, which are too wide to broadcast and too large for one task.

Cells are stored in a table of payloads (``parcels``), each holding some of one node's cells, and
splits are stored in a second table. Each level joins the two and splits every payload in two. A
cell is read twice per level regardless of the node count, and nothing is collected or broadcast.

A node is keyed by its ``tree``, its ancestor ``node`` in the broadcast top tree, and its ``path``
from there, such as ``LRR``. A split node is stored as a three-node subtree with ``is_fork`` set.
"""

from __future__ import annotations

from collections.abc import Iterator
from contextlib import ExitStack
from functools import partial, reduce
from itertools import groupby
from operator import itemgetter

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import col, length

from stopcast.models import trees
from stopcast.models.binning import BinnedBlock
from stopcast.models.forest_tasks import (
    GROWN_SCHEMA,
    Batches,
    ForestTasks,
    add_to_histograms,
    pack_histogram,
)
from stopcast.models.packing import pack_lines, unpack_arrays
from stopcast.sources.storage import Scratch, materialize

NODE_KEYS = ["tree", "node", "path"]
PATTERN_PAYLOAD_SCHEMA = "tree long, node long, path string, value double, data binary"

_HISTOGRAM_SCHEMA = "tree long, node long, path string, data binary"
_CELL_PAYLOAD_SCHEMA = (
    "tree long, node long, path string, levels_left long, rows double, data binary"
)
_PAYLOAD_BYTES = 1 << 19
_get_node_key = itemgetter(*NODE_KEYS)


def _coalesce_payloads(parcels: Batches) -> Iterator[tuple[dict, list[bytes]]]:
    """Group a node's adjacent payloads so that repeated splitting does not fragment them."""
    rows = (row for batch in parcels for row in batch.to_pylist())
    for _, node_rows in groupby(rows, _get_node_key):
        payloads, n_bytes = [], 0
        for row in node_rows:
            if n_bytes >= _PAYLOAD_BYTES:
                yield row, payloads
                payloads, n_bytes = [], 0
            payloads.append(row["data"])
            n_bytes += len(row["data"])
        yield row, payloads


def _build_node_row(parent: dict, direction: str = "", **fields) -> pa.RecordBatch:
    node_key = {
        "tree": parent["tree"],
        "node": parent["node"],
        "path": parent["path"] + direction,
    }
    return pa.RecordBatch.from_pylist([node_key | fields])


def _split_indices(
    bins: np.ndarray, feature: int, split_bin: int
) -> tuple[np.ndarray, np.ndarray]:
    goes_right = bins[feature] > split_bin
    return np.flatnonzero(~goes_right), np.flatnonzero(goes_right)


def _deserialize_cells(payloads: list[bytes], n_features: int) -> BinnedBlock:
    return BinnedBlock.concatenate(
        BinnedBlock.from_bytes(data, n_features) for data in payloads
    )


def _build_histograms(tasks: ForestTasks, parcels: Batches) -> Batches:
    for _, chunks in groupby(
        _coalesce_payloads(parcels), lambda chunk: _get_node_key(chunk[0])
    ):
        histogram = tasks.empty_histograms(1)
        for row, payloads in chunks:
            cells = _deserialize_cells(payloads, tasks.n_features)
            add_to_histograms(histogram, cells, np.zeros(cells.bins.shape[1], np.intp))
        yield _build_node_row(row, data=pack_histogram(histogram))


def _build_split_nodes(n_features: int, splits: Batches) -> Batches:
    for split in (row for batch in splits for row in batch.to_pylist()):
        nodes = trees.make_leaves([split["value"], *split["child_values"]])
        nodes[0] = (1, split["feature"], split["cut"], split["value"])
        gains = np.bincount([split["feature"]], [split["gain"]], n_features)
        yield _build_node_row(split, nodes=nodes.tobytes(), is_fork=True, gains=gains)


def _split_cell_payloads(tasks: ForestTasks, parcels: Batches) -> Batches:
    """Yield payloads for the child nodes that are eligible for further splitting."""
    for row, payloads in _coalesce_payloads(parcels):
        cells = _deserialize_cells(payloads, tasks.n_features)
        levels_left = row["levels_left"] - 1
        child_indices = _split_indices(cells.bins, row["feature"], row["cut"])
        for direction, n_rows, indices in zip(
            "LR", row["child_rows"], child_indices, strict=True
        ):
            if len(indices) and n_rows >= tasks.rule.min_split:
                data = cells.take(indices).to_bytes()
                yield _build_node_row(
                    row, direction, levels_left=levels_left, rows=n_rows, data=data
                )


def grow_subtrees(
    tasks: ForestTasks, blocks: DataFrame, max_subtree_cells: int
) -> DataFrame:
    """Return the split nodes and subtrees below the leaves planned in ``tasks``, with their gains.

    Cells for only two levels are kept on disk at a time.
    """
    spark, level_dfs = blocks.sparkSession, []
    with ExitStack() as stack:
        sorted_payloads = (
            tasks.parcels(blocks).drop("partition").sortWithinPartitions(NODE_KEYS)
        )
        payloads = stack.enter_context(Scratch(spark)).keep(sorted_payloads)
        while not level_dfs or not payloads.isEmpty():
            with stack.pop_all():
                scratch = stack.enter_context(Scratch(spark))
                histograms = payloads.mapInArrow(
                    partial(_build_histograms, tasks), _HISTOGRAM_SCHEMA
                )
                splits = scratch.keep(
                    tasks.splits_of(histograms.groupBy(NODE_KEYS)).filter("gain > 0")
                )
                # A sort-merge join makes a node's payloads adjacent; AQE handles skewed nodes.
                joined = payloads.filter("levels_left > 1").join(
                    splits.hint("merge"), NODE_KEYS
                )
                child_payloads = joined.mapInArrow(
                    partial(_split_cell_payloads, tasks), _CELL_PAYLOAD_SCHEMA
                )
                children = scratch.keep(child_payloads)
            is_large = col("rows") > max_subtree_cells
            split_nodes = splits.mapInArrow(
                partial(_build_split_nodes, tasks.n_features), GROWN_SCHEMA
            )
            subtrees = tasks.branches_of(children.filter(~is_large).groupBy(NODE_KEYS))
            level_dfs.append(materialize(split_nodes.union(subtrees)))
            payloads = children.filter(is_large)
    return reduce(DataFrame.union, level_dfs)


def _split_pattern_payloads(parcels: Batches) -> Batches:
    for row, payloads in _coalesce_payloads(parcels):
        bins = np.hstack([unpack_arrays(data) for data in payloads])
        if row["nodes"] is None:
            yield _build_node_row(row, value=row["value"], data=pack_lines(*bins))
            continue
        split_node, *children = np.frombuffer(row["nodes"], trees.NODE_DTYPE)
        child_indices = _split_indices(bins, split_node["feature"], split_node["cut"])
        for direction, child, indices in zip(
            "LR", children, child_indices, strict=True
        ):
            if len(indices):
                yield _build_node_row(
                    row,
                    direction,
                    value=child["value"],
                    data=pack_lines(*bins[:, indices]),
                )


def route_to_subtrees(
    parcels: DataFrame, split_nodes: DataFrame, n_levels: int, scratch: Scratch
) -> DataFrame:
    """Route bin pattern payloads from the top trees' leaves down through all the split nodes."""
    finished_dfs = []
    for level in range(n_levels):
        on_level = length("path") == level
        level_splits = split_nodes.filter(on_level).select(*NODE_KEYS, "nodes")
        joined = parcels.join(level_splits.hint("merge"), NODE_KEYS, "left")
        split_payloads = joined.mapInArrow(
            _split_pattern_payloads, PATTERN_PAYLOAD_SCHEMA
        )
        routed = scratch.keep(split_payloads)
        finished_dfs.append(routed.filter(on_level))
        parcels = routed.filter(~on_level)
    return reduce(DataFrame.union, finished_dfs, parcels)
