"""Parse delivered CSV files from a table with one row of ``file_bytes`` per file.

Spark's CSV reader does not support the legacy code pages, per-file headers or record numbering.
Each task therefore decodes its files and parses them into columns with Arrow. Only ragged files
fall back to row-by-row parsing with the ``csv`` module. All other processing is done in Spark.
"""

from __future__ import annotations

import csv
import io
import re
from collections import Counter
from collections.abc import Callable, Iterable, Iterator, Mapping, Sequence
from contextlib import contextmanager
from functools import partial
from itertools import islice, tee

import numpy as np
import pyarrow as pa
import pyarrow.csv as arrow_csv
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, length, lit, zeroifnull
from pyspark.sql.pandas.types import from_arrow_schema
from pyspark.sql.types import StructType

from stopcast.cluster import cached, get_task_slots
from stopcast.functions.encodings import detect_encoding
from stopcast.operators.coercion import apply_types
from stopcast.schema import VISIT_TYPES
from stopcast.sources.storage import input_size
from stopcast.validation import InputError, require_columns

MAX_COLUMNS = 2_000
# Files above this size are divided into splits of RECORDS_PER_PIECE records for parallel parsing.
LARGE_FILE_BYTES = 4 << 20
RECORDS_PER_PIECE = 5_000
OVERFLOW_COLUMN = "cells"

_MAX_VALUE_BYTES = 2**31 - 1
_CODECS = {"empty": "ascii", "utf-8": "utf-8-sig"}
_ROWS_PER_BATCH = 5_000
# Larger files are streamed to avoid holding both the text and the parsed columns in memory.
_COLUMNAR_BYTES = 64 << 20
_FILE_COLUMNS = ("file_bytes", "encoding", "records_before")

# A bare carriage return is field content, but the csv module treats it as a line terminator.
# It is escaped during parsing as a lone surrogate, which cannot occur in decoded text.
_BARE_CR = re.compile("\r(?!\n)")
_CR_PLACEHOLDER = "\udc0d"

# Parses a file's lines into rows, given the number of preceding records.
_Reader = Callable[[Iterator[str], int], Iterable[tuple]]
# Parses a file's ``_FILE_COLUMNS`` into the same rows in columnar form; None if unsupported.
_FastPathReader = Callable[[bytes | None, str, int], list[pa.Array] | None]


def with_encoding(files: DataFrame, encoding: str | None = None) -> DataFrame:
    """Add an ``encoding`` column, detecting each file's encoding unless one is specified."""
    require_columns(files, ["file_bytes"])
    detected = detect_encoding(col("file_bytes"))
    return files.withColumn("encoding", lit(encoding) if encoding else detected)


def _restore_carriage_returns(value):
    if isinstance(value, list | tuple):
        return list(map(_restore_carriage_returns, value))
    return value.replace(_CR_PLACEHOLDER, "\r") if isinstance(value, str) else value


def _iter_file_rows(reader: _Reader, files: pa.RecordBatch) -> Iterator[tuple]:
    """Yield rows prefixed with their file's index in the batch. Undecodable bytes become U+FFFD."""
    csv.field_size_limit(_MAX_VALUE_BYTES)
    columns = (files[name].to_pylist() for name in _FILE_COLUMNS)
    for file_index, (data, encoding, records_before) in enumerate(
        zip(*columns, strict=True)
    ):
        codec = _CODECS.get(encoding, encoding)
        lines = io.TextIOWrapper(
            io.BytesIO(data or b""), codec, "replace", newline="\n"
        )
        if data and data.count(b"\r") > data.count(b"\r\n"):
            escaped_lines = (_BARE_CR.sub(_CR_PLACEHOLDER, line) for line in lines)
            rows = map(_restore_carriage_returns, reader(escaped_lines, records_before))
        else:
            rows = reader(lines, records_before)
        for row in rows:
            yield file_index, *row


def _read_files(
    files: DataFrame,
    keep: Sequence[str],
    reader: _Reader,
    fields: dict[str, pa.DataType],
    rows_per_batch: int = _ROWS_PER_BATCH,
    shortcut: _FastPathReader | None = None,
) -> DataFrame:
    """Parse each file with ``reader``, returning its ``keep`` columns and the parsed ``fields``."""
    require_columns(files, [*keep, "encoding", "file_bytes"])
    if "records_before" not in files.columns:
        files = files.withColumn("records_before", lit(0))
    schema = StructType(
        [*files.select(*keep).schema, *from_arrow_schema(pa.schema(fields))]
    )

    def build_output_batch(
        batch: pa.RecordBatch, file_indices, columns
    ) -> pa.RecordBatch:
        passthrough_columns = (
            batch[name].take(pa.array(file_indices)) for name in keep
        )
        return pa.record_batch([*passthrough_columns, *columns], names=schema.names)

    def parse_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if shortcut:
                needs_fallback = []
                for file_index in range(len(batch)):
                    columns = shortcut(
                        *(batch[name][file_index].as_py() for name in _FILE_COLUMNS)
                    )
                    needs_fallback.append(columns is None)
                    if columns and (n_records := len(columns[0])):
                        yield build_output_batch(
                            batch, np.full(n_records, file_index), columns
                        )
                batch = batch.filter(pa.array(needs_fallback, pa.bool_()))
            rows = _iter_file_rows(reader, batch)
            while batch_rows := list(islice(rows, rows_per_batch)):
                file_indices, *values = zip(*batch_rows, strict=True)
                yield build_output_batch(
                    batch, file_indices, map(pa.array, values, fields.values())
                )

    return files.select(*keep, *_FILE_COLUMNS).mapInArrow(parse_batches, schema)


def _tokenise(lines: Iterator[str]) -> tuple[list[str], Iterator[list[str]]]:
    """Return the header and an iterator over the records, skipping blank lines."""
    records = filter(None, csv.reader(lines))
    return next(records, []), records


def _profile_lines(lines: Iterator[str], _: int) -> Iterator[tuple]:
    header, records = _tokenise(lines)
    widths = Counter(map(len, records))
    n_short = sum(count for width, count in widths.items() if width < len(header))
    n_long = sum(count for width, count in widths.items() if width > len(header))
    yield header, widths.total(), n_short, n_long


def profile_file_structure(files: DataFrame) -> DataFrame:
    """Return each file's ``file_id``, ``header``, ``n_records``, ``n_short`` and ``n_long``."""
    count_fields = dict.fromkeys(["n_records", "n_short", "n_long"], pa.int64())
    return _read_files(
        files,
        ["file_id"],
        _profile_lines,
        {"header": pa.list_(pa.string()), **count_fields},
    )


def _header_cells(lines: Iterator[str], _: int) -> Iterator[tuple]:
    return enumerate(_tokenise(lines)[0])


def header_names(files: DataFrame) -> list[str]:
    """Return the distinct column names across all headers, ordered by earliest position."""
    name_rows = (
        _read_files(
            files, [], _header_cells, {"position": pa.int64(), "name": pa.string()}
        )
        .groupBy("name")
        .agg(F.min("position").alias("position"))
        .take(MAX_COLUMNS + 1)
    )
    if len(name_rows) > MAX_COLUMNS:
        raise InputError(
            f"the files name over {MAX_COLUMNS} columns; do they lack their headers?"
        )
    return [row.name for row in sorted(name_rows, key=lambda r: (r.position, r.name))]


def _pieces(records_per_piece: int, lines: Iterator[str], _: int) -> Iterator[tuple]:
    parser_lines, raw_lines = tee(lines)
    reader = csv.reader(parser_lines)

    def read_raw_records(n_records: int) -> str:
        start_line = reader.line_num
        next(islice(filter(None, reader), n_records - 1, None), None)
        return "".join(islice(raw_lines, reader.line_num - start_line))

    header, records_before = read_raw_records(1), 0
    while records := read_raw_records(records_per_piece):
        yield _restore_carriage_returns(header + records).encode(
            _CODECS["utf-8"]
        ), "utf-8", records_before
        records_before += records_per_piece


def _split_large_files(files: DataFrame, keep: Sequence[str]) -> DataFrame:
    """Split large files, repeating the header in each split, and repartition across the cluster.

    Only the splits are shuffled. The scan for large files is skipped if the input size per task
    slot exceeds the maximum size of a single file.
    """
    slots, (n_parts, n_bytes) = get_task_slots(files.sparkSession), input_size(files)
    is_large = zeroifnull(length("file_bytes")) > LARGE_FILE_BYTES
    if (n_parts and n_bytes > slots * _MAX_VALUE_BYTES) or files.where(
        is_large
    ).isEmpty():
        return files
    fields = dict(
        zip(_FILE_COLUMNS, [pa.binary(), pa.string(), pa.int64()], strict=True)
    )
    split_file = partial(_pieces, RECORDS_PER_PIECE)
    splits = _read_files(
        files.where(is_large), keep, split_file, fields, rows_per_batch=1
    )
    small_files = files.where(~is_large).withColumn("records_before", lit(0))
    return splits.repartition(slots).union(small_files.select(splits.columns))


def _parse_rows(
    columns: Sequence[str], lines: Iterator[str], records_before: int
) -> Iterator[tuple]:
    header, records = _tokenise(lines)
    column_indices = [
        header.index(name) if name in header else len(header) for name in columns
    ]
    for record_no, cells in enumerate(records, records_before + 1):
        if len(cells) <= len(header):
            cells += [None] * (len(header) + 1 - len(cells))
            yield record_no, *[cells[index] for index in column_indices], None
        else:
            yield record_no, *[None] * len(column_indices), cells


def regular_cells(text: str) -> list[pa.Array] | None:
    """Parse CSV text into Arrow string arrays, one per column, each starting with its header.

    Returns None if the text is blank or ragged, or contains something Arrow would misread: a bare
    carriage return, a NUL, or a leading byte-order mark that is part of the data.
    """
    if (
        text.count("\r") > text.count("\r\n")
        or "\0" in text
        or text.startswith("\ufeff")
    ):
        return None
    data = text.encode()
    header, _ = _tokenise(map(bytes.decode, io.BytesIO(data)))
    names = list(map(str, range(len(header))))
    try:
        table = arrow_csv.read_csv(
            pa.py_buffer(data),
            arrow_csv.ReadOptions(
                column_names=names, block_size=len(data) + 1, use_threads=False
            ),
            arrow_csv.ParseOptions(newlines_in_values=True),
            arrow_csv.ConvertOptions(column_types=dict.fromkeys(names, pa.string())),
        )
    except pa.ArrowInvalid:
        return None
    return [column.combine_chunks() for column in table.columns]


def _parse_columnar(
    columns: Sequence[str], data: bytes | None, encoding: str, records_before: int
) -> list[pa.Array] | None:
    if not data or len(data) > _COLUMNAR_BYTES:
        return None
    if not (
        arrays := regular_cells(data.decode(_CODECS.get(encoding, encoding), "replace"))
    ):
        return None
    arrays_by_name = {column[0].as_py(): column[1:] for column in reversed(arrays)}
    n_records = len(arrays[0]) - 1
    return [
        pa.array(np.arange(n_records) + records_before + 1),
        *(
            arrays_by_name.get(name, pa.nulls(n_records, pa.string()))
            for name in columns
        ),
        pa.nulls(n_records, pa.list_(pa.string())),
    ]


def _parse_records(
    files: DataFrame, columns: Mapping[str, str], keep: Sequence[str]
) -> DataFrame:
    """Parse all records. Those wider than the header get null columns and values in ``cells``."""
    require_columns(files, ["file_bytes"])
    if "records_before" not in files.columns:
        files = _split_large_files(files, keep)
    fields = {"record_no": pa.int64(), **dict.fromkeys(columns, pa.string())}
    fields[OVERFLOW_COLUMN] = pa.list_(pa.string())
    source_names = list(columns.values())
    fast_path = partial(_parse_columnar, source_names)
    return _read_files(
        files, keep, partial(_parse_rows, source_names), fields, shortcut=fast_path
    )


def read_records(
    files: DataFrame,
    columns: Sequence[str] | Mapping[str, str],
    keep: Sequence[str] = ("file_id",),
) -> DataFrame:
    """Return ``keep``, ``record_no`` and ``columns`` for each record no wider than its header.

    Columns are matched by exact header name and read as strings; they are null if missing from the
    header or from a short record. Non-blank records are numbered from 1 within each file, offset by
    ``records_before`` (if present) for later splits of a file. If ``columns`` is a mapping, it maps
    output column names to source header names.
    """
    column_mapping = (
        columns if isinstance(columns, Mapping) else {name: name for name in columns}
    )
    return (
        _parse_records(files, column_mapping, keep)
        .where(col(OVERFLOW_COLUMN).isNull())
        .drop(OVERFLOW_COLUMN)
    )


@contextmanager
def visits_and_rejects(
    files: DataFrame, keep: Sequence[str]
) -> Iterator[tuple[DataFrame, DataFrame]]:
    """Yield typed visits and records rejected for extra ``cells``, parsing the files only once.

    The parsed records are cached during the ``with`` block. Values that fail to cast become null.
    """
    with cached(
        _parse_records(files, {name: name for name in VISIT_TYPES}, keep)
    ) as records:
        is_valid = col(OVERFLOW_COLUMN).isNull()
        visits = apply_types(records.where(is_valid).drop(OVERFLOW_COLUMN), VISIT_TYPES)
        yield visits, records.where(~is_valid).select(
            *keep, "record_no", OVERFLOW_COLUMN
        )
