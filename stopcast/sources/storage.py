"""Utilities for Hadoop-compatible file systems and the cluster's shared scratch directory."""

from __future__ import annotations

import json
import tempfile
import threading
import uuid
from collections import Counter
from collections.abc import Iterator
from contextlib import contextmanager
from contextvars import ContextVar

from pyspark.sql import DataFrame, SparkSession

from stopcast.validation import InputError

CHECKPOINT_SETTING = "spark.checkpoint.dir"

_SHUFFLE_CLEANUP_SETTING = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"
_active_writes: Counter[SparkSession] = Counter()
_writes_lock = threading.Lock()
_temporary_scratch: ContextVar[Scratch | None] = ContextVar(
    "passing_scratch", default=None
)


def join(folder: str, *names: str) -> str:
    """Join path components onto ``folder``, which may be a URI."""
    return "/".join([str(folder).rstrip("/"), *names])


def _resolve_hadoop_path(spark: SparkSession, path: str):
    hadoop_path = spark._jvm.org.apache.hadoop.fs.Path(str(path))
    return hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()), hadoop_path


def exists(spark: SparkSession, path: str) -> bool:
    """Return whether a file or directory exists at ``path``."""
    fs, hadoop_path = _resolve_hadoop_path(spark, path)
    return fs.exists(hadoop_path)


def is_file(spark: SparkSession, path: str) -> bool:
    """Return whether ``path`` exists and is a file."""
    fs, hadoop_path = _resolve_hadoop_path(spark, path)
    return fs.exists(hadoop_path) and fs.getFileStatus(hadoop_path).isFile()


def matches_any(spark: SparkSession, pattern: str) -> bool:
    """Return whether any file or directory matches the glob ``pattern``."""
    fs, hadoop_path = _resolve_hadoop_path(spark, pattern)
    return bool(fs.globStatus(hadoop_path))


def list_names(spark: SparkSession, folder: str) -> list[str]:
    """Return the entry names in a small directory, or an empty list if it does not exist."""
    fs, hadoop_path = _resolve_hadoop_path(spark, folder)
    if not fs.exists(hadoop_path):
        return []
    return [status.getPath().getName() for status in fs.listStatus(hadoop_path)]


def input_size(table: DataFrame) -> tuple[int, int]:
    """Return a table's input file count and total size in bytes.

    Both come from Spark's existing file listing, which is too large to copy to Python.
    """
    scans = table._jdf.queryExecution().analyzed().collectLeaves()
    sizes = (scans.apply(i).stats().sizeInBytes() for i in range(scans.size()))
    return len(table._jdf.inputFiles()), sum(int(str(size)) for size in sizes)


def write_text(spark: SparkSession, path: str, text: str) -> None:
    """Write a small UTF-8 file, overwriting any existing file."""
    fs, hadoop_path = _resolve_hadoop_path(spark, path)
    stream = fs.create(hadoop_path, True)
    try:
        stream.write(text.encode())
    finally:
        stream.close()


def write_marker(spark: SparkSession, path: str, text: str) -> None:
    """Atomically create a small file that marks its directory as complete."""
    temp_path = f"{path}.{uuid.uuid4().hex}"
    write_text(spark, temp_path, text)
    fs, hadoop_path = _resolve_hadoop_path(spark, path)
    if not fs.rename(_resolve_hadoop_path(spark, temp_path)[1], hadoop_path):
        raise OSError(f"could not create {path}")


def change_extension(spark: SparkSession, folder: str, old: str, new: str) -> None:
    """Change the extension of a directory's newly written part files from ``old`` to ``new``."""
    fs, hadoop_path = _resolve_hadoop_path(spark, folder)
    for status in fs.listStatus(hadoop_path):
        if (path := status.getPath().toString()).endswith(old):
            _, target_path = _resolve_hadoop_path(spark, path.removesuffix(old) + new)
            if not fs.rename(status.getPath(), target_path):
                raise OSError(f"could not rename {path}")


def read_json(spark: SparkSession, path: str) -> dict:
    """Read and parse a small JSON file."""
    fs, hadoop_path = _resolve_hadoop_path(spark, path)
    if not fs.exists(hadoop_path):
        raise InputError(f"there is nothing at {path}")
    stream = fs.open(hadoop_path)
    try:
        return json.loads(stream.readAllBytes())
    finally:
        stream.close()


def shared_folder(spark: SparkSession) -> str:
    """Return the configured checkpoint directory, which all executors can access.

    Local sessions fall back to a temporary directory. On a cluster it must be set explicitly.
    """
    sc = spark.sparkContext
    checkpoint_dir = spark.conf.get(CHECKPOINT_SETTING, None) or sc.getCheckpointDir()
    if checkpoint_dir:
        return checkpoint_dir
    if sc.master != "local" and not sc.master.startswith("local["):
        raise RuntimeError(
            f"set {CHECKPOINT_SETTING} to a folder that all executors share"
        )
    sc.setCheckpointDir(tempfile.mkdtemp(prefix="stopcast-"))
    return sc.getCheckpointDir()


def new_folder(spark: SparkSession, purpose: str) -> str:
    """Return a unique path under the shared directory."""
    return join(shared_folder(spark), "stopcast", f"{purpose}-{uuid.uuid4().hex}")


@contextmanager
def _enable_shuffle_cleanup(spark: SparkSession) -> Iterator[None]:
    """Have Spark delete shuffle files when a query ends instead of at garbage collection.

    The session's original setting is restored when the last concurrent block exits.
    """
    with _writes_lock:
        owns_conf = (
            _active_writes[spark]
            or spark.conf.get(_SHUFFLE_CLEANUP_SETTING, None) is None
        )
        if owns_conf:
            _active_writes[spark] += 1
            spark.conf.set(_SHUFFLE_CLEANUP_SETTING, "true")
    try:
        yield
    finally:
        with _writes_lock:
            _active_writes[spark] -= bool(owns_conf)
            if not _active_writes[spark]:
                del _active_writes[spark]
                if owns_conf:
                    spark.conf.unset(_SHUFFLE_CLEANUP_SETTING)


def _materialize(
    table: DataFrame, path: str, compression: str | None = None
) -> DataFrame:
    spark = table.sparkSession
    with _enable_shuffle_cleanup(spark):
        table.write.parquet(path, compression=compression)
    return spark.read.schema(table.schema).parquet(path)


def materialize(table: DataFrame) -> DataFrame:
    """Write a table to the shared directory and read it back, so it is computed only once.

    This truncates the lineage in a way that survives executor loss. The files are deleted when
    the application exits, or at the end of an enclosing :func:`passing_tables` block.
    """
    if scratch := _temporary_scratch.get():
        return scratch.keep(table)
    path = new_folder(table.sparkSession, "scratch")
    materialized_df = _materialize(table, path)
    fs, hadoop_path = _resolve_hadoop_path(table.sparkSession, path)
    fs.deleteOnExit(hadoop_path)
    return materialized_df


class Scratch:
    """A temporary directory for intermediate tables, deleted when the ``with`` block exits.

    Set ``max_files`` to cap the file count of narrow tables, for which a high shuffle partition
    count would produce many small files. Use a stronger ``compression`` codec for large tables.
    """

    def __init__(
        self,
        spark: SparkSession,
        max_files: int | None = None,
        compression: str | None = None,
    ):
        self._spark = spark
        self._max_files = max_files
        self._compression = compression
        self._folder = new_folder(spark, "scratch")

    def keep(self, table: DataFrame) -> DataFrame:
        """Materialize a table until the ``with`` block exits. See :func:`materialize`."""
        if self._max_files:
            # Avoid coalesce: each task would hold all its partitions' sort buffers until it ends.
            table = table.repartition(self._max_files)
        return _materialize(
            table, join(self._folder, uuid.uuid4().hex), self._compression
        )

    def __enter__(self) -> Scratch:
        return self

    def __exit__(self, *error) -> None:
        fs, hadoop_path = _resolve_hadoop_path(self._spark, self._folder)
        fs.delete(hadoop_path, True)


class BucketedScratch(Scratch):
    """Intermediate tables bucketed by the same key, so they can be joined without a shuffle.

    There is one bucket per shuffle partition. Spark stores bucketing metadata only in its catalog,
    so the tables are registered under unique names until the ``with`` block exits.
    """

    def __init__(self, spark: SparkSession, key: str, compression: str):
        super().__init__(spark, compression=compression)
        limit_confs = (
            "spark.sql.shuffle.partitions",
            "spark.sql.sources.bucketing.maxBuckets",
        )
        self.n_buckets = min(int(spark.conf.get(conf_key)) for conf_key in limit_confs)
        self._key, self._tables = key, {}

    def append(self, name: str, rows: DataFrame) -> DataFrame:
        """Append rows and return the full table. Each task writes one file per bucket."""
        table = self._tables.setdefault(name, f"stopcast_{name}_{uuid.uuid4().hex}")
        fs, hadoop_path = _resolve_hadoop_path(self._spark, join(self._folder, name))
        # The catalog would resolve a relative path against the warehouse directory.
        path = fs.makeQualified(hadoop_path).toString()
        writer = rows.write.bucketBy(self.n_buckets, self._key)
        with _enable_shuffle_cleanup(self._spark):
            writer.saveAsTable(
                table, "parquet", "append", path=path, compression=self._compression
            )
        return self._spark.table(table)

    def __exit__(self, *error) -> None:
        try:
            for table in self._tables.values():
                self._spark.sql(f"DROP TABLE IF EXISTS {table}")
        finally:
            super().__exit__(*error)


@contextmanager
def passing_tables(spark: SparkSession) -> Iterator[None]:
    """On exit, delete the tables that the current thread materialized inside the block."""
    with Scratch(spark) as scratch:
        token = _temporary_scratch.set(scratch)
        try:
            yield
        finally:
            _temporary_scratch.reset(token)
