"""Cluster utilities for partition sizing, caching and concurrent job submission."""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager
from typing import TypeVar

from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame, SparkSession

from stopcast.sources.storage import input_size

Item = TypeVar("Item")
Result = TypeVar("Result")

CONCURRENT_JOBS = 4
MAX_TASK_BYTES = 4 << 30


def get_task_slots(spark: SparkSession) -> int:
    """Return the number of tasks the cluster can run concurrently."""
    return spark.sparkContext.defaultParallelism


def limit_partitions(table: DataFrame) -> DataFrame:
    """Coalesce to a partition count based on cluster size rather than data size.

    Intended for aggregations with large partial results, such as sketches and histograms: each
    task combines many input splits into one partial result, without a shuffle. File inputs are
    capped at roughly ``MAX_TASK_BYTES`` per task to limit the cost of retrying a failed task.
    """
    spark = table.sparkSession
    shuffle_partitions = int(spark.conf.get("spark.sql.shuffle.partitions"))
    n_files, n_bytes = input_size(table)
    partitions_by_size = min(n_bytes // MAX_TASK_BYTES + 1, 2**31 - 1) if n_files else 1
    return table.coalesce(
        max(2 * get_task_slots(spark), shuffle_partitions, partitions_by_size)
    )


@contextmanager
def cached(table: DataFrame) -> Iterator[DataFrame]:
    """Persist a DataFrame in executor memory or on disk for the duration of a ``with`` block."""
    table.persist()
    try:
        yield table
    finally:
        table.unpersist()


def map_concurrently(
    spark: SparkSession, func: Callable[[Item], Result], items: Iterable[Item]
) -> list[Result]:
    """Apply ``func``, which submits Spark jobs, to items concurrently, preserving result order.

    One item's tasks keep the executors busy while another item is between stages.
    """
    with ThreadPoolExecutor(CONCURRENT_JOBS) as pool:
        futures = [
            pool.submit(inheritable_thread_target(spark)(func), item) for item in items
        ]
        return [future.result() for future in futures]
