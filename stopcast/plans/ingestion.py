"""Jobs that validate and ingest delivered CSV files."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import (
    array_except,
    array_sort,
    col,
    length,
    lit,
    size,
    when,
    zeroifnull,
)

from stopcast.functions.encodings import CODE_PAGES, count_high_bytes
from stopcast.operators.coercion import apply_types
from stopcast.schema import VISIT_COLUMNS
from stopcast.sources import deliveries
from stopcast.sources.inputs import load_files
from stopcast.sources.outputs import OutputFolder
from stopcast.sources.storage import materialize
from stopcast.sources.tables import DELIVERIES, read_table, spread
from stopcast.validation import InputError


def _read_delivered_files(spark: SparkSession, tables: str) -> DataFrame:
    files_df = spread(read_table(spark, tables, DELIVERIES), "file_id")
    return deliveries.with_encoding(files_df)


def encoding_profile(spark: SparkSession, tables: str) -> DataFrame:
    """Detect each delivered file's encoding and flag mismatches with its declared encoding.

    Declared encodings are often missing or wrong, so detection uses only the file bytes. The result
    is ``empty``, ``ascii``, ``utf-8``, ``utf-16``, ``cp1255`` or ``cp1252``. ``high_bytes`` counts
    non-ASCII bytes, and ``claim_wrong`` is null if no encoding was declared.

    Empty and ASCII files are treated as compatible with any declared encoding.
    """
    content = col("file_bytes")
    declared = col("stated_encoding")
    detected = col("encoding")
    is_mismatch = ~detected.isin("empty", "ascii") & (declared != detected)
    return _read_delivered_files(spark, tables).select(
        "file_id",
        zeroifnull(length(content)).cast("long").alias("n_bytes"),
        zeroifnull(count_high_bytes(content)).cast("long").alias("high_bytes"),
        "encoding",
        when(declared.isNotNull(), is_mismatch).alias("claim_wrong"),
    )


def csv_scan_codepage(
    spark: SparkSession, source: str, code_page: str | None = None
) -> DataFrame:
    """Read delivered files as strings using their declared legacy code page, without verifying it.

    Returns ``file_id``, ``record_no`` and the visit columns for each record that fits its header.
    Undecodable bytes are replaced with U+FFFD, which makes an incorrect code page easy to spot.

    Files that declare neither ``cp1255`` nor ``cp1252`` are skipped. If ``code_page`` is set, it
    overrides the encoding of every file, and ``source`` may also be a CSV file or directory.
    """
    files_df = load_files(spark, source, code_page)
    if code_page is None:
        if "stated_encoding" not in files_df.columns:
            raise InputError("these files state no code page, so one must be given")
        declared = col("stated_encoding")
        files_df = files_df.filter(declared.isin(*CODE_PAGES)).withColumn(
            "encoding", declared
        )
    records_df = deliveries.read_records(files_df, VISIT_COLUMNS)
    return apply_types(records_df, dict.fromkeys(VISIT_COLUMNS, "string"))


def csv_scan_detected(
    spark: SparkSession, source: str, output_dir: str | None = None
) -> DataFrame:
    """Load delivered files with mixed encodings and schemas into one typed ``visits`` table.

    Columns are matched by header name. Missing columns, missing trailing fields and values that
    cannot be cast to the column type become null. ``file_id`` and ``record_no`` provide lineage to
    the source file.

    Records with more fields than their header are written to the ``quarantine`` table. ``source``
    may also be a CSV file or directory.
    """
    files_df = load_files(spark, source)
    output = OutputFolder(spark, output_dir)
    with deliveries.visits_and_rejects(files_df, ["file_id", "file_name"]) as (
        visits_df,
        rejected_df,
    ):
        output.write_table("quarantine", rejected_df.hint("rebalance"))
        return output.write_table("visits", visits_df.drop("file_name"))


def validate_files(spark: SparkSession, tables: str) -> DataFrame:
    """Check deliveries for empty files, missing columns and field count mismatches before a run.

    Each file's ``status`` is the first match among ``empty``, ``missing_columns``, ``ragged`` and
    ``ok``. Record counts and lists of missing and extra columns tell the sender what to fix.

    Raises ``InputError`` if no file contains a data record.
    """
    expected_cols = lit(list(VISIT_COLUMNS))
    missing_cols = array_sort(array_except(expected_cols, "header"))
    status = (
        when(col("n_records") == 0, "empty")
        .when(size(missing_cols) > 0, "missing_columns")
        .when(col("n_short") + col("n_long") > 0, "ragged")
        .otherwise("ok")
    )
    validation_df = materialize(
        deliveries.profile_file_structure(_read_delivered_files(spark, tables)).select(
            "file_id",
            status.alias("status"),
            "n_records",
            "n_short",
            "n_long",
            missing_cols.alias("missing_columns"),
            array_sort(array_except("header", expected_cols)).alias("extra_columns"),
        )
    )
    if validation_df.filter("n_records > 0").isEmpty():
        raise InputError("the input is empty: no delivered file holds a data record")
    return validation_df
