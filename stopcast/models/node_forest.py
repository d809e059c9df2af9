"""Predictions and feature contributions for a forest stored as a table with one row per node.

Each visit traverses every tree, moving to ``left_id`` if its value for the node's ``feature`` (or
``fill_value``, if missing) is at most ``threshold``, and to ``right_id`` otherwise. Each step
attributes the change in ``node_value`` to that feature. In a malformed tree, traversal stops at
the last valid node.
"""

from __future__ import annotations

from dataclasses import dataclass
from functools import reduce

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import arrow_udf, explode, expr, lit, struct

from stopcast.functions.sql_text import column_array, string_literal_array
from stopcast.operators.coercion import to_numbers
from stopcast.schema import MODEL_FEATURES, RAW_PREDICTION, ROW_ID
from stopcast.sources.storage import Scratch, materialize
from stopcast.validation import require_columns

EXPLANATION_COLUMNS = ("base_value", *MODEL_FEATURES, RAW_PREDICTION)
MAX_BROADCAST_NODES = 2_000_000

_NODE_STRUCTURE_COLUMNS = (
    "node_id",
    "forest_id",
    "tree_no",
    "depth",
    "feature",
    "left_id",
    "right_id",
)
_MAX_TRAVERSALS_PER_BATCH = 1 << 18


class _ForestTraverser:
    """Traverses nodes stored as arrays. Children are array indices, or -1 where traversal stops."""

    def __init__(self, nodes: pa.Table):
        child_indices = (
            pc.index_in(nodes[col], nodes["node_id"]) for col in ("left_id", "right_id")
        )
        self.children = np.stack(
            [indices.fill_null(-1).to_numpy() for indices in child_indices]
        )
        self.roots = np.flatnonzero(nodes["depth"].to_numpy() == 0)
        self.tested, self.fills, self.thresholds, self.values = (
            nodes[name].fill_null(0).to_numpy()
            for name in ("tested", "fill_value", "threshold", "node_value")
        )

    def explain(self, inputs: np.ndarray) -> np.ndarray:
        """Return one row per ``EXPLANATION_COLUMNS`` entry, given one input row per feature."""
        n_rows = inputs.shape[1]
        contributions = np.zeros(inputs.size)
        leaf_sums = np.zeros(n_rows)
        for roots in np.array_split(
            self.roots, len(self.roots) * n_rows // _MAX_TRAVERSALS_PER_BATCH + 1
        ):
            nodes = roots.repeat(n_rows)
            rows = np.tile(np.arange(n_rows), len(roots))
            while len(nodes):
                flat_indices = self.tested[nodes] * n_rows + rows
                observed = inputs.ravel()[flat_indices]
                goes_right = (
                    np.where(np.isnan(observed), self.fills[nodes], observed)
                    > self.thresholds[nodes]
                )
                children = self.children[goes_right.astype(int), nodes]
                values = self.values[nodes]
                has_child = children >= 0
                leaf_sums += np.bincount(rows[~has_child], values[~has_child], n_rows)
                nodes, rows = children[has_child], rows[has_child]
                deltas = self.values[nodes] - values[has_child]
                contributions += np.bincount(
                    flat_indices[has_child], deltas, inputs.size
                )
        root_sums = np.full(n_rows, self.values[self.roots].sum())
        return np.vstack(
            [root_sums, contributions.reshape(inputs.shape), leaf_sums]
        ) / len(self.roots)


@dataclass(frozen=True)
class NodeForest:
    """The valid nodes of one forest, with null child ids wherever traversal must stop.

    Forests of up to ``max_broadcast_nodes`` are broadcast, so visits are scored without a shuffle.
    Larger forests are traversed with one join per level, which gives the same result.
    """

    forest_id: int | None
    nodes: DataFrame
    max_broadcast_nodes: int = MAX_BROADCAST_NODES

    @classmethod
    def latest(cls, df: DataFrame) -> NodeForest:
        """Load the forest with the highest ``forest_id``, dropping nodes that have no value.

        Traversal stops at a node that lacks a known feature, a threshold or a fill value, or whose
        selected child is not on the next level of the same tree.
        """
        require_columns(df, _NODE_STRUCTURE_COLUMNS)
        (forest_id,) = df.agg(F.max("forest_id")).first()
        nodes = to_numbers(df, ["fill_value", "threshold", "node_value"])
        nodes = nodes.filter(F.col("forest_id") == lit(forest_id)).dropna(
            subset="node_value"
        )
        feature_position = (
            f"array_position({string_literal_array(MODEL_FEATURES)}, feature)"
        )
        linked = nodes.withColumn("tested", expr(f"nullif({feature_position}, 0) - 1"))
        has_split = (
            "tested IS NOT NULL AND threshold IS NOT NULL AND fill_value IS NOT NULL"
        )
        for child_col in ("left_id", "right_id"):
            children = nodes.selectExpr(
                f"node_id AS {child_col}", "tree_no", "depth - 1 AS depth"
            )
            linked = linked.join(
                children.withColumn("found", lit(True)), children.columns, "left"
            )
            linked = linked.withColumn(
                child_col, expr(f"if(found AND {has_split}, {child_col}, NULL)")
            )
            linked = linked.drop("found")
        return cls(forest_id, linked.drop("forest_id", "tree_no", "feature"))

    def explain(self, visits: DataFrame) -> DataFrame:
        """Add an ``explanation`` struct averaged over all trees, or null if there are no roots."""
        n_nodes, n_roots = self.nodes.selectExpr(
            "count(*)", "count_if(depth = 0)"
        ).first()
        numeric_df = to_numbers(visits, MODEL_FEATURES)
        result_type = (
            f"struct<{', '.join(f'{name}: double' for name in EXPLANATION_COLUMNS)}>"
        )
        if not n_roots:
            return numeric_df.withColumn("explanation", lit(None).cast(result_type))
        if n_nodes > self.max_broadcast_nodes:
            return numeric_df.join(self._walk_by_joins(numeric_df), ROW_ID)
        traverser = _ForestTraverser(self.nodes.toArrow().sort_by("node_id"))
        traverser_bc = visits.sparkSession.sparkContext.broadcast(traverser)

        @arrow_udf(result_type)
        def explain_batch(*columns: pa.Array) -> pa.Array:
            inputs = np.stack(
                [column.fill_null(np.nan).to_numpy() for column in columns]
            )
            return pa.StructArray.from_arrays(
                list(traverser_bc.value.explain(inputs)), EXPLANATION_COLUMNS
            )

        return numeric_df.withColumn("explanation", explain_batch(*MODEL_FEATURES))

    def _walk_by_joins(self, numeric_df: DataFrame) -> DataFrame:
        """Traverse with one join per level, collecting only root ids. AQE handles skewed nodes."""
        roots = [
            root
            for (root,) in self.nodes.filter("depth = 0").select("node_id").collect()
        ]
        frontier = numeric_df.select(
            ROW_ID,
            expr(f"{column_array(MODEL_FEATURES)} AS inputs"),
            explode(lit(roots)).alias("node_id"),
            expr("-1L AS credited"),
            expr("0D AS before"),
        )
        child_expr = (
            "if(coalesce(inputs[tested], fill_value) <= threshold, left_id, right_id)"
        )
        deltas = (
            f"if(credited = {i}, change, 0)" for i in range(-1, len(MODEL_FEATURES))
        )
        terms = zip(
            [*deltas, "if(child IS NULL, node_value, 0)"],
            EXPLANATION_COLUMNS,
            strict=True,
        )
        means = (expr(f"sum({term}) / {len(roots)} AS {name}") for term, name in terms)
        with Scratch(numeric_df.sparkSession) as scratch:
            nodes, level_dfs = scratch.keep(self.nodes), []
            while not level_dfs or not frontier.isEmpty():
                joined = frontier.join(
                    nodes.filter(F.col("depth") == len(level_dfs)), "node_id"
                )
                step_exprs = "node_value - before AS change", f"{child_expr} AS child"
                select_exprs = (
                    ROW_ID,
                    "inputs",
                    "credited",
                    "tested",
                    "node_value",
                    *step_exprs,
                )
                level_dfs.append(scratch.keep(joined.selectExpr(*select_exprs)))
                frontier = level_dfs[-1].dropna(subset="child")
                frontier = frontier.select(
                    ROW_ID, "inputs", "child", "tested", "node_value"
                )
                frontier = frontier.toDF(
                    ROW_ID, "inputs", "node_id", "credited", "before"
                )
            by_visit = reduce(DataFrame.union, level_dfs).groupBy(ROW_ID)
            return materialize(by_visit.agg(struct(*means).alias("explanation")))

    def transform(self, df: DataFrame, output_col: str = RAW_PREDICTION) -> DataFrame:
        """Add the unrounded prediction. Feature columns are cast to double."""
        prediction = F.col("explanation")[RAW_PREDICTION]
        return self.explain(df).withColumn(output_col, prediction).drop("explanation")
