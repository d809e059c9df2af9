"""Running totals and ranking that avoid moving the whole DataFrame into a single partition."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    lit,
    row_number,
    spark_partition_id,
    struct,
    when,
)

from stopcast.sources.storage import materialize
from stopcast.sources.tables import create_local_table


def with_running_totals(
    df: DataFrame,
    order_by: Sequence[str],
    totals: Mapping[str, Column],
    per: Sequence[str] = (),
) -> DataFrame:
    """Add a running sum for each expression in ``totals``, including the current row.

    The data is range-partitioned. Each partition is summed independently and offset by the totals
    of the preceding partitions, so only one row per partition and group is collected to the driver.
    The sums reset for each ``per`` group. The number of groups must be small.
    """
    ranged_df = materialize(
        df.repartitionByRange(*per, *order_by).withColumn(
            "_slice", spark_partition_id()
        )
    )
    keys = [*per, "_slice"]
    offset_cols = [f"_before_{name}" for name in totals]
    subtotals_df = (
        ranged_df.groupBy(*keys)
        .agg(*map(F.sum, totals.values()))
        .toDF(*keys, *offset_cols)
    )

    group_totals, offsets = {}, []
    for row in sorted(subtotals_df.collect(), key=lambda row: row["_slice"]):
        group = row[: len(per)]
        previous = group_totals.get(group, [0] * len(offset_cols))
        offsets.append([*row[: len(keys)], *previous])
        group_totals[group] = [
            acc + row[col] for acc, col in zip(previous, offset_cols, strict=True)
        ]

    window = (
        Window.partitionBy(*keys)
        .orderBy(*order_by)
        .rowsBetween(Window.unboundedPreceding, 0)
    )
    running_sums = {
        name: F.col(offset_col) + F.sum(value).over(window)
        for offset_col, (name, value) in zip(offset_cols, totals.items(), strict=True)
    }
    offsets = create_local_table(df.sparkSession, offsets, subtotals_df.schema)
    return (
        ranged_df.join(broadcast(offsets), keys)
        .withColumns(running_sums)
        .drop("_slice", *offset_cols)
    )


def with_row_numbers(
    df: DataFrame, order_by: Sequence[str], output_col: str
) -> DataFrame:
    """Add 1-based row numbers ordered by ``order_by``, which must not produce ties."""
    return with_running_totals(df, order_by, {output_col: lit(1)})


def exact_percentiles(
    df: DataFrame, column: str, by: Sequence[str], percents: Sequence[int]
) -> DataFrame:
    """Return ``n_rows`` and the nearest-rank percentiles, as ``p<percent>``, for each group.

    The column must have low cardinality, as passenger counts do. Rows are counted per value before
    the shuffle, so only those counts are sorted, regardless of group size.
    """
    window = Window.partitionBy(*by)
    cum_percent = (
        100 * F.sum("count").over(window.orderBy(column)) / F.sum("count").over(window)
    )
    counts_df = df.groupBy(*by, column).count().withColumn("_reached", cum_percent)
    aggs = (
        F.min(when(F.col("_reached") >= p, F.col(column))).alias(f"p{p}")
        for p in percents
    )
    return counts_df.groupBy(*by).agg(F.sum("count").alias("n_rows"), *aggs)


def top_rows(df: DataFrame, n: int, *order_by: Column | str) -> DataFrame:
    """Return the first ``n`` rows in the given order, with a 1-based ``rank``."""
    top_df = df.orderBy(*order_by).limit(n)
    return top_df.withColumn("rank", row_number().over(Window.orderBy(*order_by)))


def latest_per_key(
    df: DataFrame, key: str, order_by: Sequence[str], *aggs: Column
) -> DataFrame:
    """Return the last row per key by ``order_by`` (nulls first), plus any extra aggregates.

    Using an aggregate instead of a window reduces hot keys before the shuffle.
    """
    value_cols = [name for name in df.columns if name != key and name not in order_by]
    latest_df = df.groupBy(key).agg(
        F.max(struct(*order_by, *value_cols)).alias("_latest"), *aggs
    )
    return latest_df.select(key, "_latest.*", *latest_df.columns[2:])
