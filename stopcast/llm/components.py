"""Connected components by iterative graph contraction, checkpointed to shared storage each step."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    greatest,
    least,
    lit,
    min_by,
    when,
    xxhash64,
)

from stopcast.models.binning import BLOCK_ROWS, coalesce_batches
from stopcast.sources.storage import Scratch

# Ordering by id contracts a star centred on its smallest node in one step, but shrinks a long
# chain by only one node per step. Later steps use a random order to remove a fraction of its nodes.
_ID_ORDERED_STEPS = 4


def _normalize_edges(edges: DataFrame) -> DataFrame:
    ordered = edges.select(least("a", "b").alias("a"), greatest("a", "b").alias("b"))
    return ordered.filter("a < b").distinct()


def _as_stars(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Rewrite each block's edges to connect every node to the smallest in its local component."""
    for block in coalesce_batches(batches):
        nodes, endpoints = np.unique(
            [block["a"].to_numpy(), block["b"].to_numpy()], return_inverse=True
        )
        roots = np.arange(len(nodes))
        while (roots[endpoints[0]] != roots[endpoints[1]]).any():
            np.minimum.at(
                roots, roots[endpoints].max(axis=0), roots[endpoints].min(axis=0)
            )
            while (roots[roots] != roots).any():
                roots = roots[roots]
        is_non_root = nodes[roots] != nodes
        yield pa.record_batch({"a": nodes[roots][is_non_root], "b": nodes[is_non_root]})


def _find_min_neighbours(edges: DataFrame, step: int) -> DataFrame:
    """Map each node to the minimum of itself and its neighbours under this step's ordering."""

    def sort_key(name: str) -> Column:
        return col(name) if step < _ID_ORDERED_STEPS else xxhash64(lit(step), name)

    symmetric_edges = edges.toDF("node", "other").union(edges.select("b", "a"))
    min_neighbours = symmetric_edges.groupBy("node").agg(
        min_by("other", sort_key("other")).alias("other")
    )
    parent = when(sort_key("other") < sort_key("node"), col("other")).otherwise(
        col("node")
    )
    return min_neighbours.select("node", parent.alias("component"))


def _relabel_nodes(table: DataFrame, column: str, names: DataFrame) -> DataFrame:
    joined = table.join(names.toDF("old", "new"), col(column) == col("old"), "left")
    return joined.withColumn(column, coalesce("new", column)).drop("old", "new")


def connected_components(edges: DataFrame, scratch: Scratch) -> DataFrame:
    """Compute ``(node, component)`` from edges ``(a, b)``, labelled by the smallest reachable node.

    Nodes with only self-loops are omitted. Each step applies path compression within bounded
    blocks of edges, then contracts every node into a neighbour; the expected number of steps is
    logarithmic. Partial aggregation reduces high-degree nodes before the shuffle, and all joins
    are between materialized tables, so adaptive query execution can split skewed keys.
    """
    edges = scratch.keep(_normalize_edges(edges))
    parents_by_step = []
    while n_edges := edges.count():
        blocks = edges.coalesce(n_edges // BLOCK_ROWS + 1)
        edges = scratch.keep(blocks.mapInArrow(_as_stars, "a long, b long"))
        parents = scratch.keep(_find_min_neighbours(edges, len(parents_by_step)))
        edges = scratch.keep(
            _normalize_edges(
                _relabel_nodes(_relabel_nodes(edges, "a", parents), "b", parents)
            )
        )
        parents_by_step.append(parents)

    labels = parents_by_step[-1] if parents_by_step else edges.toDF("node", "component")
    for parents in reversed(parents_by_step[:-1]):
        labels = _relabel_nodes(parents, "component", labels)
    if len(parents_by_step) > _ID_ORDERED_STEPS:
        labels = scratch.keep(labels)
        min_nodes = scratch.keep(
            labels.groupBy("component").agg(F.min("node").alias("smallest"))
        )
        labels = _relabel_nodes(labels, "component", min_nodes)
    return labels
