"""Load the input of an end-to-end job from any supported source format."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from stopcast.operators.coercion import apply_types, conform_types
from stopcast.operators.columns import keep_columns
from stopcast.schema import ROW_ID, VISIT_COLUMNS, VISIT_TYPES
from stopcast.sources import storage
from stopcast.sources.csv_folder import read_csv_files
from stopcast.sources.deliveries import (
    OVERFLOW_COLUMN,
    header_names,
    read_records,
    with_encoding,
)
from stopcast.sources.segmented import is_segmented, read_segmented
from stopcast.sources.tables import DELIVERIES, spread, table_path
from stopcast.validation import InputError

# Composite key that uniquely identifies a delivered record.
RECORD_ID = ("file_id", "record_no")

_RESERVED_NAMES = {*RECORD_ID, ROW_ID, OVERFLOW_COLUMN, ""}
# Separates a column name from the suffix added to resolve a name collision.
_UNIT_SEPARATOR = "\x1f"
_RECORDS_PER_FILE = 1 << 38


def resolve_parquet_path(
    spark: SparkSession, source: str, table_name: str
) -> str | None:
    """Return the table's path if ``source`` is a folder of tables or a Parquet table, else None."""
    if storage.exists(spark, table_path(source, table_name)):
        return table_path(source, table_name)
    if not storage.matches_any(spark, source):
        raise InputError(f"there is nothing at {source}")
    has_parquet_suffix = str(source).rstrip("/").endswith(".parquet")
    if has_parquet_suffix or storage.matches_any(
        spark, storage.join(source, "part-*.parquet")
    ):
        return str(source)
    return None


def load_files(
    spark: SparkSession, source: str, encoding: str | None = None
) -> DataFrame:
    """Load raw files with their ``encoding`` from a deliveries table or from CSV on disk."""
    path = resolve_parquet_path(spark, source, DELIVERIES)
    if path is None:
        return read_csv_files(spark, source, encoding)
    return with_encoding(spread(spark.read.parquet(path), "file_id"), encoding)


def read_all_records(files: DataFrame) -> DataFrame:
    """Read well-formed records with ``RECORD_ID`` and a string column for every header name.

    Missing-value tokens become null. Spark column names are case-insensitive, so names that are
    empty, reserved, or differ from another only by case get a suffix; see ``delivered_name``.
    """
    column_mapping = {}
    used_names = {*_RESERVED_NAMES, *VISIT_COLUMNS}
    for position, name in enumerate(header_names(files)):
        is_available = name in VISIT_COLUMNS or name.lower() not in used_names
        column_mapping[
            name if is_available else f"{name}{_UNIT_SEPARATOR}{position}"
        ] = name
        used_names.add(name.lower())
    return apply_types(
        read_records(files, column_mapping), dict.fromkeys(column_mapping, "string")
    )


def delivered_name(column: str) -> str:
    """Return the original header name of a column from ``read_all_records``."""
    return column.partition(_UNIT_SEPARATOR)[0]


def load_visits(
    spark: SparkSession, source: str, table_name: str, encoding: str | None = None
) -> DataFrame:
    """Load visits with a ``row_id``, for jobs that scan them multiple times.

    ``source`` is a folder containing the table ``table_name``, a Parquet table, a merged table, or
    a CSV file or folder with headers. CSV is parsed once, using ``encoding`` or the detected
    encoding, and its row IDs are ordered by file path and then by record number.
    """
    if is_segmented(spark, source):
        return read_segmented(spark, source)
    if path := resolve_parquet_path(spark, source, table_name):
        return spark.read.parquet(path)
    records = read_all_records(read_csv_files(spark, source, encoding))
    numbered = records.selectExpr(
        f"file_id * {_RECORDS_PER_FILE} + record_no AS {ROW_ID}", "*"
    )
    return storage.materialize(numbered.drop(*RECORD_ID))


def load_typed_visits(
    spark: SparkSession,
    source: str,
    table_name: str,
    columns: Sequence[str] = VISIT_COLUMNS,
    encoding: str | None = None,
) -> DataFrame:
    """Load the row ID and ``columns`` with ``load_visits`` and cast them to the visit schema."""
    visits = load_visits(spark, source, table_name, encoding)
    return conform_types(keep_columns(visits, [ROW_ID, *columns]), VISIT_TYPES)
