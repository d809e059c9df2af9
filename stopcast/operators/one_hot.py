"""One-hot encoding that stores the vocabulary as a DataFrame to support any cardinality.

No level is dropped. Null and unseen values set no indicator. Rows stay sparse, as arrays of
indicator names or indices, until a flat export expands them to dense text.
"""

from __future__ import annotations

from collections.abc import Iterable, Mapping, Sequence
from dataclasses import dataclass
from functools import cached_property
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_remove,
    broadcast,
    coalesce,
    col,
    concat,
    count,
    expr,
    lit,
    row_number,
    when,
)
from pyspark.sql.types import IntegralType

from stopcast.functions.sql_text import quoted, text, string_literal_array
from stopcast.operators.columns import levels, numeric_columns
from stopcast.operators.joins import join_lookup
from stopcast.operators.ordering import with_row_numbers
from stopcast.sources.outputs import OutputFolder
from stopcast.sources.storage import materialize
from stopcast.validation import require_columns

# A column's levels are broadcast up to this size; larger ones use a shuffle join.
BROADCAST_BYTES = 32 << 20
_BYTES_PER_ENTRY = 64


class IndicatorBlock(NamedTuple):
    """The contiguous feature index range and estimated memory size of one column's levels."""

    start: int
    width: int
    n_bytes: int


def indicator_name(source_column: Column | str, level: Column | str) -> Column:
    """Return ``<column>_<value>``, or null if the value is null."""
    return concat(source_column, lit("_"), level)


def _column_indicator_name(name: str) -> Column:
    return indicator_name(lit(name), expr(f"string({quoted(name)})"))


def _array_without_nulls(values: Iterable[Column], sentinel: int | str) -> Column:
    # Unlike array_compact, this does not disable whole-stage codegen for the projection.
    marker = lit(sentinel)
    return array_remove(
        array(marker, *(coalesce(value, marker) for value in values)), marker
    )


def indicator_names(names: Sequence[str]) -> Column:
    """Return an array of each row's indicator names, treating every non-null value as a level."""
    return _array_without_nulls(map(_column_indicator_name, names), "")


def position_column(name: str) -> str:
    """Return the name of the feature index column that ``Vocabulary.locate`` adds for ``name``."""
    return f"_position_of_{name}"


def _compute_blocks(levels_df: DataFrame, order_col: str) -> dict[str, IndicatorBlock]:
    """Compute the indicator block of each column that has levels, in feature matrix order."""
    sizes_df = levels_df.groupBy("source_column").agg(
        F.min(order_col).alias("order"),
        count("*").alias("width"),
        expr(f"sum(octet_length(level) + {_BYTES_PER_ENTRY}) AS n_bytes"),
    )
    blocks, start = {}, 0
    for name, _, width, n_bytes in sorted(
        sizes_df.collect(), key=lambda row: row.order
    ):
        blocks[name] = IndicatorBlock(start, width, n_bytes)
        start += width
    return blocks


def _number_levels(
    counts_df: DataFrame, blocks: Mapping[str, IndicatorBlock]
) -> DataFrame:
    """Add a 1-based ``level_no``. Only low-cardinality columns are sorted in a single task."""
    order_by = ["column_no", "number", "whole_number", "level"]
    if any(block.n_bytes > BROADCAST_BYTES for block in blocks.values()):
        return with_row_numbers(counts_df, order_by, "level_no")
    starts = (
        when(col("source_column") == name, block.start)
        for name, block in blocks.items()
    )
    level_rank = row_number().over(
        Window.partitionBy("source_column").orderBy(*order_by)
    )
    return counts_df.withColumn("level_no", coalesce(*starts, lit(0)) + level_rank)


@dataclass(frozen=True)
class Vocabulary:
    """Categorical levels, indexed from 0 by column and then by ascending value.

    ``table`` has the columns ``source_column``, ``level``, ``feature``, ``feature_index`` and
    ``n_rows``. Numbers are sorted numerically and strings by code point.
    """

    table: DataFrame
    blocks: Mapping[str, IndicatorBlock]

    @classmethod
    def fit(
        cls,
        rows: DataFrame,
        names: Sequence[str],
        output: OutputFolder | None = None,
        numeric_string_cols: Sequence[str] = (),
    ) -> Vocabulary:
        """Fit a vocabulary on the named columns, writing ``vocabulary`` to ``output`` if given.

        Levels of ``numeric_string_cols`` keep their original strings but are sorted numerically.
        """
        numeric_cols_sql = string_literal_array(
            [*numeric_columns(rows), *numeric_string_cols]
        )
        is_numeric = f"array_contains({numeric_cols_sql}, source_column)"
        counts_df = materialize(
            levels(rows, names)
            .groupBy("source_column", "level")
            .count()
            .selectExpr(
                "*",
                f"array_position({string_literal_array(names)}, source_column) AS column_no",
                f"if({is_numeric}, double(level), NULL) AS number",
                f"if({is_numeric}, try_cast(level AS decimal(38, 0)), NULL) AS whole_number",
            )
        )
        blocks = _compute_blocks(counts_df, "column_no")
        vocab_df = _number_levels(counts_df, blocks).select(
            "source_column",
            "level",
            indicator_name("source_column", "level").alias("feature"),
            expr("int(level_no - 1) AS feature_index"),
            col("count").alias("n_rows"),
        )
        stored_df = (
            output.write_table("vocabulary", vocab_df)
            if output
            else materialize(vocab_df)
        )
        return cls(stored_df, blocks)

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> Vocabulary:
        """Load a ``vocabulary`` table written by ``fit``."""
        vocab_df = spark.read.parquet(path)
        return cls(vocab_df, _compute_blocks(vocab_df, "feature_index"))

    @property
    def width(self) -> int:
        """The total number of levels."""
        return sum(block.width for block in self.blocks.values())

    def locate(self, rows: DataFrame) -> DataFrame:
        """Add each column's feature index as its ``position_column``, null for unseen levels."""
        require_columns(rows, self.blocks)
        types = {field.name: field.dataType for field in rows.schema}
        for name, block in self.blocks.items():
            # Join integral columns as bigint to avoid casting every row's value to a string.
            key_type = "bigint" if isinstance(types[name], IntegralType) else "string"
            level = f"try_cast(level AS {key_type})"
            lookup_df = self.table.filter(
                f"source_column = {text(name)} AND string({level}) = level"
            ).selectExpr(
                f"{level} AS _level",
                f"feature_index AS {quoted(position_column(name))}",
            )
            keyed_df = rows.selectExpr("*", f"{key_type}({quoted(name)}) AS _level")
            if block.n_bytes <= BROADCAST_BYTES:
                rows = keyed_df.join(broadcast(lookup_df), "_level", "left").drop(
                    "_level"
                )
            else:
                rows = join_lookup(keyed_df, lookup_df, "_level", "left").drop("_level")
        return rows

    def encode(self, rows: DataFrame) -> DataFrame:
        """Add each row's known levels as feature names (``indicators``) and indices (``active``)."""
        indices = {name: col(quoted(position_column(name))) for name in self.blocks}
        names = [
            when(idx.isNotNull(), _column_indicator_name(name))
            for name, idx in indices.items()
        ]
        encoded_cols = {
            "indicators": _array_without_nulls(names, ""),
            "active": _array_without_nulls(indices.values(), -1),
        }
        return (
            self.locate(rows)
            .withColumns(encoded_cols)
            .drop(*map(position_column, self.blocks))
        )

    @cached_property
    def feature_names(self) -> list[str]:
        """The indicator names in feature matrix order, which form one line of a flat export."""
        return [
            name
            for _, name in sorted(
                self.table.select("feature_index", "feature").collect()
            )
        ]
