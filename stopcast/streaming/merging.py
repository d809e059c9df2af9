"""Fault-tolerant merging of micro-batches into a Parquet table partitioned by segment.

A merge writes one new copy of each affected segment alongside the current data, then commits a
manifest with the batch id. A replayed batch finds either the unchanged table or its own manifest,
so it is applied exactly once regardless of where it was interrupted.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable
from dataclasses import dataclass, replace

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, col, expr, pmod, xxhash64
from pyspark.sql.types import StructType

from stopcast.schema import ROW_ID
from stopcast.sources import storage
from stopcast.sources.outputs import OutputFolder
from stopcast.sources.segmented import ROWS_FOLDER, SEGMENT, SIDE, Manifest, side_path

MergeFunction = Callable[[DataFrame, DataFrame], DataFrame]

# Up to this many segments are written without repartitioning. Above that, each segment is first
# rebalanced across _SALT_BUCKETS tasks.
_FEW_SEGMENTS = 4
_SALT_BUCKETS = 16


@dataclass(frozen=True)
class SegmentPartitioner:
    """Partitions a table into segments of ``span`` consecutive row ids, numbered modulo ``count``.

    Row ids follow arrival order and corrections target recent visits, so a batch affects few
    segments. The default ``count`` is too large to wrap around, so new rows never reuse an old
    segment and no segment exceeds ``span`` rows. Use a small ``count`` for sparse ids. Both values
    must stay fixed for the lifetime of a table.
    """

    span: int = 10_000_000
    count: int = 2**31 - 1

    def of_row(self) -> Column:
        """Return an expression that maps ``row_id`` to its segment."""
        return expr(f"int(pmod({ROW_ID} DIV {self.span}, {self.count}))")


def overwrite_segments(df: DataFrame, path: str, *subpartition_cols: str) -> None:
    """Overwrite only the partitions present in ``df``, by segment and ``subpartition_cols``."""
    writer = df.write.option("partitionOverwriteMode", "dynamic")
    writer.parquet(path, mode="overwrite", partitionBy=[SEGMENT, *subpartition_cols])


def _repartition_by_segment(df: DataFrame) -> DataFrame:
    """Rebalance by segment and salt to avoid every task writing a file for every segment."""
    salted_df = df.withColumn("_lane", pmod(xxhash64(ROW_ID), _SALT_BUCKETS))
    return salted_df.hint("rebalance", SEGMENT, "_lane").drop("_lane")


class MergedTable:
    """A named output table that supports merges. ``schema`` excludes the ``segment`` column.

    The manifest tracks each segment's min and max ``key``, a non-null string or numeric column.
    """

    def __init__(
        self, output: OutputFolder, name: str, schema: StructType, key: str = ROW_ID
    ):
        self._spark = output.spark
        self._path = output.path(name)
        self._key = key
        self._schema = StructType(list(schema)).add(SEGMENT, "integer")
        latest_manifest = Manifest.latest(self._spark, self._path)
        self._manifest = latest_manifest or Manifest(self._schema.jsonValue())

    def create_once(self, df: DataFrame) -> None:
        """Write the initial rows, unless an earlier run has already committed them."""
        if not self._manifest.version:
            self._apply(None, df, lambda _, initial_df: initial_df)

    def read(self, segments: Iterable[int] | None = None) -> DataFrame:
        """Read the given segments (all by default), including the ``segment`` column."""
        selected_segments = self._manifest.sides if segments is None else segments
        return self._manifest.read(self._spark, self._path, selected_segments)

    def segments_for(self, df: DataFrame) -> list[int]:
        """Return the segments whose key range overlaps the key range of ``df``."""
        min_key, max_key = df.agg(F.min(self._key), F.max(self._key)).first()
        if min_key is None:
            return []
        ranges = self._manifest.key_ranges.items()
        return [
            segment
            for segment, (low, high) in ranges
            if low <= max_key and min_key <= high
        ]

    def merge(
        self, batch_id: int, updates_df: DataFrame, merge_fn: MergeFunction
    ) -> DataFrame:
        """Replace the segments in ``updates_df`` with ``merge_fn(existing_df, updates_df)``.

        ``merge_fn`` may insert and update rows but not delete them. Returns the rewritten rows.
        """
        if self._manifest.batch_id != batch_id:
            self._apply(batch_id, updates_df, merge_fn)
        return self.read(self._manifest.changed)

    def _apply(
        self, batch_id: int | None, updates_df: DataFrame, merge_fn: MergeFunction
    ) -> None:
        old = self._manifest
        ranges_df = updates_df.groupBy(SEGMENT).agg(
            array(F.min(self._key), F.max(self._key))
        )
        ranges = dict(ranges_df.collect())
        inactive_sides = {segment: 1 - old.sides.get(segment, 1) for segment in ranges}
        written = self._write(merge_fn(self.read(ranges), updates_df), inactive_sides)
        bounds = {
            segment: ranges[segment] + old.key_ranges.get(segment, [])
            for segment in written
        }
        new = replace(
            old,
            version=old.version + 1,
            batch_id=batch_id,
            changed=written,
            sides=old.sides | {segment: inactive_sides[segment] for segment in written},
            key_ranges=old.key_ranges
            | {segment: [min(keys), max(keys)] for segment, keys in bounds.items()},
        )
        new.publish(self._spark, self._path)
        self._manifest = new

    def _write(self, df: DataFrame, sides: dict[int, int]) -> list[int]:
        """Write each segment to its given side (0 or 1) and return the non-empty segments."""
        df = df.select(self._schema.names)
        if len(sides) > _FEW_SEGMENTS:
            df = _repartition_by_segment(df)
        is_side_one = col(SEGMENT).isin(
            [segment for segment, side in sides.items() if side]
        )
        df = df.withColumn(SIDE, is_side_one.cast("int"))
        overwrite_segments(df, storage.join(self._path, ROWS_FOLDER), SIDE)
        paths = {
            segment: side_path(self._path, segment, side)
            for segment, side in sides.items()
        }
        return [
            segment
            for segment, path in paths.items()
            if storage.exists(self._spark, path)
        ]
