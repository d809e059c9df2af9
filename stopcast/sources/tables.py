"""Access to Parquet tables stored as ``<name>.parquet`` in a single directory."""

from __future__ import annotations

from collections.abc import Iterable, Sequence

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from stopcast.cluster import get_task_slots
from stopcast.schema import ROW_ID
from stopcast.sources import storage

PAST_VISITS = "stop_visits"
RAW_VISITS = "raw_visits"
PENDING_VISITS = "pending_visits"
COUNTS = "boarding_counts"
DELIVERIES = "schedule_files"
FOREST_NODES = "forest_nodes"

_ROW_GROUP_BYTES = 128 << 20


def table_path(folder: str, name: str) -> str:
    """Return the path of the named table, which may be a single file or a directory."""
    return storage.join(folder, f"{name}.parquet")


def has_table(spark: SparkSession, folder: str, name: str) -> bool:
    """Return whether the named table exists in ``folder``."""
    return storage.exists(spark, table_path(folder, name))


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Read the named table from ``folder``."""
    return spark.read.parquet(table_path(folder, name))


def needs_repartition(table: DataFrame) -> bool:
    """Return whether the input files are too few and too small to use over half the task slots."""
    task_slots = get_task_slots(table.sparkSession)
    n_files, n_bytes = storage.input_size(table)
    return 2 * n_files <= task_slots and 2 * n_bytes < task_slots * _ROW_GROUP_BYTES


def spread(table: DataFrame, *ids: str) -> DataFrame:
    """Repartition a small input across all task slots by ``ids``, defaulting to the row id.

    A Parquet row group is read by a single task, so expensive work on a few small files would use
    only a few cores. Inputs with enough files or bytes are returned unchanged, without a shuffle.
    """
    if not needs_repartition(table):
        return table
    return table.repartition(get_task_slots(table.sparkSession), *(ids or [ROW_ID]))


def create_local_table(
    spark: SparkSession, rows: Iterable[Sequence], schema: str | StructType
) -> DataFrame:
    """Create a small local relation, e.g. of coefficients, that is read without running tasks."""
    struct = StructType.fromDDL(schema) if isinstance(schema, str) else schema
    records = [dict(zip(struct.names, row, strict=True)) for row in rows]
    return spark.createDataFrame(
        pa.Table.from_pylist(records, to_arrow_schema(struct)), struct
    )
