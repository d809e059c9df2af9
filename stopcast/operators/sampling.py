"""Exact-size samples and splits that do not depend on row order or partitioning.

Each row's sort key (``ticket``) is the seeded hash of its ``row_id``, and a sample of size k is the
k rows with the lowest keys. The hash is one-to-one on 64-bit ids, so distinct ids never collide.
Only the k-th key has to be found, by counting; the rows themselves are neither sorted nor shuffled.
"""

from __future__ import annotations

import math
import random
from collections.abc import Sequence
from fractions import Fraction
from functools import reduce
from operator import or_
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import coalesce, col, lit, shiftright, when, xxhash64

from stopcast.schema import HELD_OUT, ROW_ID
from stopcast.validation import require_columns

DEFAULT_SEED = 42
SEED_RANGE = range(10_000)

# Each scan splits a sort key range into 2 ** _BITS_PER_SCAN buckets. A range with at most
# _LISTED_TICKETS rows is enumerated instead. Three scans of the id column cover a trillion rows.
_BITS_PER_SCAN = 12
_LISTED_TICKETS = 1 << 16


class _SortKeyRange(NamedTuple):
    """A range of ``2 ** bits`` keys from ``low``, with ``rows`` rows in it and ``below`` before it."""

    low: int
    bits: int
    below: int
    rows: int

    @property
    def high(self) -> int:
        return self.low + (1 << self.bits) - 1


class RandomOrder:
    """A reproducible random ordering of rows. Different salts give independent orderings."""

    def __init__(
        self, table: DataFrame, seed: int, salt: str, ids: Sequence[str] = (ROW_ID,)
    ):
        require_columns(table, ids)
        self._ticket = xxhash64(lit(f"{salt}:{seed}"), *ids)
        self._tickets = table.select(self._ticket.alias("ticket"))
        self._ranges = self._divide(
            [_SortKeyRange(-(1 << 63), 64, 0, 0)], 64 - _BITS_PER_SCAN
        )
        self.n_rows = sum(bucket.rows for bucket in self._ranges)

    def _divide(
        self, ranges: Sequence[_SortKeyRange], bits: int
    ) -> list[_SortKeyRange]:
        """Split the ranges into buckets of ``2 ** bits`` sort keys and count the rows in each."""
        in_ranges = reduce(or_, (col("ticket").between(r.low, r.high) for r in ranges))
        grouped = self._tickets.filter(in_ranges).groupBy(shiftright("ticket", bits))
        counts = sorted(grouped.count().collect())
        buckets = []
        for key_range in ranges:
            rows_below = key_range.below
            for prefix, n_rows in counts:
                if key_range.low <= prefix << bits <= key_range.high:
                    buckets.append(
                        _SortKeyRange(prefix << bits, bits, rows_below, n_rows)
                    )
                    rows_below += n_rows
        return buckets

    def first(self, *sizes: int) -> list[Column]:
        """Return a predicate per size that selects exactly that many rows. Samples are nested."""
        if not all(0 <= size <= self.n_rows for size in sizes):
            raise ValueError(f"cannot draw {sizes} of {self.n_rows} rows")
        buckets = self._ranges
        while True:
            cutoff_buckets = {
                k: b for k in sizes for b in buckets if b.below < k <= b.below + b.rows
            }
            ranges = sorted(set(cutoff_buckets.values()))
            if all(
                k == b.below + b.rows or not b.bits for k, b in cutoff_buckets.items()
            ):
                return [
                    self._ticket <= cutoff_buckets[k].high if k else lit(False)
                    for k in sizes
                ]
            enumerable = all(bucket.rows <= _LISTED_TICKETS for bucket in ranges)
            buckets = self._divide(
                ranges, 0 if enumerable else max(ranges[0].bits - _BITS_PER_SCAN, 0)
            )


def generate_seeds(count: int) -> list[int]:
    """Generate ``count`` distinct random seeds. The result is not reproducible across calls."""
    return random.SystemRandom().sample(SEED_RANGE, count)


def _share(n_rows: int, percent: float) -> Fraction:
    return n_rows * Fraction(str(percent)) / 100


def with_holdout(
    table: DataFrame,
    seed: int = DEFAULT_SEED,
    percent: float = 20,
    ids: Sequence[str] = (ROW_ID,),
) -> DataFrame:
    """Add ``held_out``, true for exactly ``percent`` percent of the rows, rounded up.

    ``ids`` are the columns that together uniquely identify a row.
    """
    ordering = RandomOrder(table, seed, "holdout", ids)
    (is_held_out,) = ordering.first(math.ceil(_share(ordering.n_rows, percent)))
    return table.withColumn(HELD_OUT, is_held_out)


def holdout_side() -> Column:
    """Map ``held_out`` to a ``side`` label of ``test`` or ``train``."""
    return when(col(HELD_OUT), "test").otherwise("train").alias("side")


def with_nested_samples(
    table: DataFrame, percents: Sequence[int], seed: int = DEFAULT_SEED
) -> DataFrame:
    """Add ``smallest_percent``, the smallest nested sample that contains the row, if any.

    Each sample has exactly its percentage of the rows, rounded half to even.
    """
    percents = sorted(percents)
    ordering = RandomOrder(table, seed, "sample")
    predicates = ordering.first(
        *(round(_share(ordering.n_rows, percent)) for percent in percents)
    )
    smallest_percent = coalesce(*map(when, predicates, percents))
    return table.withColumn("smallest_percent", smallest_percent)


def with_sampled_split(
    table: DataFrame, seed: int, sample_percent: float, train_percent: float
) -> DataFrame:
    """Sample the rows, then split the sample into train and test sets. Both sizes are rounded down.

    Adds a ``side`` column with the value ``train``, ``test`` or ``unsampled``.
    """
    ordering = RandomOrder(table, seed, "sample")
    n_sampled = math.floor(_share(ordering.n_rows, sample_percent))
    is_train, is_sampled = ordering.first(
        math.floor(_share(n_sampled, train_percent)), n_sampled
    )
    split_label = (
        when(is_train, "train").when(is_sampled, "test").otherwise("unsampled")
    )
    return table.withColumn("side", split_label)
