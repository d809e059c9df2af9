"""Helpers to read a table as a stream and process all available input in micro-batches."""

from __future__ import annotations

from collections.abc import Callable, Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from stopcast.cluster import get_task_slots
from stopcast.sources import storage
from stopcast.sources.outputs import OutputFolder
from stopcast.sources.tables import (
    needs_repartition,
    read_table,
    create_local_table,
    table_path,
)

# Input bytes per task slot in each micro-batch when processing a backlog.
_BATCH_BYTES_PER_SLOT = 1 << 30
# By default, Spark skips late files that are over a week older than the newest file it has seen.
_MAX_FILE_AGE = "36500d"
# Unbounded state outgrows the heap, so use RocksDB unless the session configures a provider.
_STATE_STORE_SETTING = "spark.sql.streaming.stateStore.providerClass"
_ROCKSDB_PROVIDER = (
    "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
)


def stream_table(
    spark: SparkSession, tables: str, name: str, spread_by: str | None = None
) -> DataFrame:
    """Read a table's existing and future files as a stream.

    For expensive work, set ``spread_by`` to a unique key on which to repartition small inputs.
    """
    static_df = read_table(spark, tables, name)
    path = table_path(tables, name)
    if storage.is_file(spark, path):
        # The file source accepts a directory or a glob, but not the path of a single file.
        path = f"{path[:-1]}[{path[-1]}]"
    task_slots = get_task_slots(spark)
    reader = spark.readStream.schema(static_df.schema).option(
        "maxFileAge", _MAX_FILE_AGE
    )
    stream = reader.option(
        "maxBytesPerTrigger", task_slots * _BATCH_BYTES_PER_SLOT
    ).parquet(path)
    if spread_by and needs_repartition(static_df):
        return stream.repartition(task_slots, spread_by)
    return stream


@contextmanager
def _temporary_conf_default(
    spark: SparkSession, name: str, value: str
) -> Iterator[None]:
    was_unset = spark.conf.get(name, None) is None
    if was_unset:
        spark.conf.set(name, value)
    try:
        yield
    finally:
        if was_unset:
            spark.conf.unset(name)


def run_foreach_batch(
    stream: DataFrame,
    output: OutputFolder,
    batch_handler: Callable[[DataFrame, int], None],
    mode: str = "append",
) -> None:
    """Call ``batch_handler`` with each new batch and its id. The last batch may be replayed.

    Tables materialized by ``batch_handler`` are deleted when the batch ends.
    """

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        with storage.passing_tables(output.spark):
            batch_handler(batch_df, batch_id)

    writer = (
        stream.writeStream.outputMode(mode)
        .foreachBatch(process_batch)
        .trigger(availableNow=True)
    )
    with _temporary_conf_default(output.spark, _STATE_STORE_SETTING, _ROCKSDB_PROVIDER):
        query = writer.start(checkpointLocation=output.path("checkpoint"))
    try:
        query.awaitTermination()
    finally:
        query.stop()


def append_batch(
    rows: DataFrame, output: OutputFolder, name: str, batch_id: int
) -> None:
    """Append a batch to the named table as its own partition, which is overwritten on replay."""
    rows.write.parquet(
        storage.join(output.path(name), f"batch={batch_id}"), mode="overwrite"
    )


def quarantine_batch(rows: DataFrame, output: OutputFolder, batch_id: int) -> None:
    """Append a batch's invalid rows to ``quarantine``, rebalancing to avoid small files."""
    append_batch(rows.hint("rebalance"), output, "quarantine", batch_id)


def read_output_table(output: OutputFolder, name: str, schema: StructType) -> DataFrame:
    """Read the ``schema`` columns of an output table, which is empty before the first batch."""
    if not output.has(name):
        return create_local_table(output.spark, [], schema)
    return (
        output.spark.read.schema(schema).parquet(output.path(name)).select(schema.names)
    )
