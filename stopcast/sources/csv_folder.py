"""Read CSV files into a deliveries table, splitting large files for parallel parsing.

Quoted fields may contain line breaks, so a reader that starts in the middle of a file cannot find
record boundaries. Large files are therefore read as chunks of whole lines, and each chunk is
scanned twice: assuming it starts outside a quoted field, and assuming it starts inside one. A
window over these small summaries then resolves each chunk's quote state and record offset.

In UTF-16 the line feed byte also occurs inside other characters. These chunks are first realigned
to actual line boundaries, using their byte offsets in the file, and transcoded to UTF-8.
"""

from __future__ import annotations

import codecs
import logging
import re
from collections.abc import Iterator
from itertools import count, groupby, product

import pyarrow as pa
from pyspark.sql import Column, DataFrame, DataFrameReader, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_position,
    coalesce,
    col,
    count_if,
    expr,
    first,
    last,
    lead,
    length,
    lit,
    max_by,
    when,
    zeroifnull,
)

from stopcast.functions.encodings import ENCODINGS, detect_encoding
from stopcast.operators.ordering import with_row_numbers
from stopcast.sources import storage
from stopcast.validation import InputError

log = logging.getLogger(__name__)

# Files up to this size are read whole by one task.
WHOLE_FILE_BYTES = 32 << 20
# Maximum size of a split. Chunks spanned by a quoted field must be merged in a single task.
MAX_PIECE_BYTES = 256 << 20
# Broadcast the file ID lookup if the total size of the paths is within this limit.
_MAX_BROADCAST_PATH_BYTES = 64 << 20

# Matches from a field's opening quote to its closing quote or the end of the data.
_QUOTED_CELL = re.compile(rb'"(?<![^,\n]")(?:[^"]++|"")*+(?:"|\Z)')
_FIRST_RECORD = re.compile(rb"(?:%s|[^\r\n]|\r(?!\n))++" % _QUOTED_CELL.pattern)
_CHUNK_KEY = ("file_name", "block_start", "chunk_no")
_CHUNK_SCHEMA = (
    "file_name string, block_start long, chunk_no long, data binary, first_record binary, "
    "from_outside struct<ends_inside: boolean, records: long>, "
    "from_inside struct<ends_inside: boolean, records: long>"
)
_RAW_CHUNK_SCHEMA = f"{_CHUNK_SCHEMA}, file_size long, wide_line_ends array<long>"
_UTF16_CODECS = ("utf-16-le", "utf-16-be")


def read_csv_files(
    spark: SparkSession,
    path: str,
    encoding: str | None = None,
    whole_file_bytes: int = WHOLE_FILE_BYTES,
) -> DataFrame:
    """Load a CSV file, or all ``.csv`` files under a folder, as input for ``read_records``.

    The columns are ``file_id`` (1-based, ordered by path), ``file_name``, ``encoding``,
    ``file_bytes`` and ``records_before``. Each split of a large file starts with the file's header.
    The encoding is detected per file unless specified. UTF-16 splits are transcoded to UTF-8.
    Raises ``InputError`` naming the file if a quote stays open for over ``MAX_PIECE_BYTES``.
    """
    _report_non_csv_files(spark, path)
    listing = _create_file_reader(spark, path).load(str(path), "binaryFile")
    listing = listing.select(
        col("_metadata.file_path").alias("file_name"), "length", "content"
    )
    path_bytes, max_file_bytes = listing.selectExpr(
        "sum(length(file_name))", "max(length)"
    ).first()
    if not max_file_bytes:
        raise InputError(f"the input is empty: there are no CSV records at {path}")

    files = _read_whole_files(spark, path, whole_file_bytes, encoding)
    if max_file_bytes > whole_file_bytes:
        files = files.unionByName(_pieces(spark, path, whole_file_bytes, encoding))
    file_ids = with_row_numbers(listing.select("file_name"), ["file_name"], "file_id")
    strategy = (
        "broadcast" if path_bytes <= _MAX_BROADCAST_PATH_BYTES else "shuffle_hash"
    )
    return files.join(file_ids.hint(strategy), "file_name")


def _report_non_csv_files(spark: SparkSession, path: str) -> None:
    if not storage.is_file(spark, path):
        listing = spark.read.load(str(path), "binaryFile", recursiveFileLookup=True)
        non_csv_files = listing.filter("NOT endswith(lower(path), '.csv')")
        n_skipped, example_path = non_csv_files.selectExpr(
            "count(*)", "min(path)"
        ).first()
        if n_skipped:
            log.warning(
                "Skipping %d files not named .csv, such as %s", n_skipped, example_path
            )


def _create_file_reader(spark: SparkSession, path: str) -> DataFrameReader:
    if storage.is_file(spark, path):
        return spark.read
    return spark.read.options(recursiveFileLookup=True, pathGlobFilter="*.[cC][sS][vV]")


def _resolve_encoding(data: Column, encoding: str | None) -> Column:
    return lit(encoding) if encoding else detect_encoding(data)


def _read_whole_files(
    spark: SparkSession, path: str, up_to: int, encoding: str | None
) -> DataFrame:
    """Read files of at most ``up_to`` bytes. Metadata filter pushdown avoids opening the rest."""
    return (
        _create_file_reader(spark, path)
        .load(str(path), "binaryFile")
        .selectExpr(
            "_metadata.file_path AS file_name",
            "_metadata.file_size AS length",
            "content",
        )
        .filter(col("length") <= up_to)
        .select(
            "file_name",
            _resolve_encoding(col("content"), encoding).alias("encoding"),
            col("content").alias("file_bytes"),
            lit(0).cast("long").alias("records_before"),
        )
    )


def _scan_record_boundaries(data: bytes) -> dict:
    """Count completed records in a chunk of whole lines and check if it ends inside quotes."""
    unquoted = _QUOTED_CELL.sub(b"x", data)
    ends_inside = not unquoted.endswith(b"\n")
    n_records = (
        sum(map(bool, unquoted.replace(b"\r\n", b"\n").split(b"\n"))) - ends_inside
    )
    return {"ends_inside": ends_inside, "records": n_records}


def _build_chunk(file_name: str, block_start: int, chunk_no: int, data: bytes) -> dict:
    first_record = block_start == 0 and _FIRST_RECORD.search(data)
    return {
        "file_name": [file_name],
        "block_start": [block_start],
        "chunk_no": [chunk_no],
        "data": [data],
        "first_record": pa.array(
            [first_record[0] if first_record else None], pa.binary()
        ),
        "from_outside": [_scan_record_boundaries(data)],
        "from_inside": [_scan_record_boundaries(b'"' + data)],
    }


def _find_utf16_line_ends(data: bytes) -> Iterator[int | None]:
    """Yield the first line's end offset for each of ``_UTF16_CODECS`` at even and odd alignment."""
    may_be_utf16 = b"\0" in data
    for codec, parity in product(_UTF16_CODECS, (0, 1)):
        line_feed = "\n".encode(codec)
        offset = data.find(line_feed) if may_be_utf16 else -1
        while offset >= 0 and offset % 2 != parity:
            offset = data.find(line_feed, offset + 1)
        yield offset + 2 if offset >= 0 else None


def _group_lines_into_chunks(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    chunk_counters = {}
    for batch in batches:
        rows = zip(
            *(
                column.to_numpy(zero_copy_only=False).tolist()
                for column in batch.columns
            )
        )
        for (file_name, file_size, block_start), lines in groupby(
            rows, key=lambda row: row[:3]
        ):
            chunk_no = next(
                chunk_counters.setdefault((file_name, block_start), count())
            )
            data = b"".join(line + b"\n" for *_, line in lines)
            chunk = _build_chunk(file_name, block_start, chunk_no, data)
            line_ends = pa.array(
                [list(_find_utf16_line_ends(data))], pa.list_(pa.int64())
            )
            yield pa.record_batch(
                {**chunk, "file_size": [file_size], "wide_line_ends": line_ends}
            )


def _read_chunks(
    spark: SparkSession, path: str, larger_than: int, encoding: str | None
) -> DataFrame:
    chunks = (
        _create_file_reader(spark, path)
        .text(str(path), lineSep="\n")
        .filter(col("_metadata.file_size") > larger_than)
        .selectExpr(
            "_metadata.file_path",
            "_metadata.file_size",
            "_metadata.file_block_start",
            "binary(value)",
        )
        .mapInArrow(_group_lines_into_chunks, _RAW_CHUNK_SCHEMA)
    )
    # A byte-order mark (BOM) is only valid at the start of a file, so ignore it in later chunks.
    data = expr("if(block_start = 0 AND chunk_no = 0, data, concat(binary(' '), data))")
    codec = col("encoding")
    bom_sql = "if(startswith(data, X'FEFF'), 'utf-16-be', 'utf-16-le')"
    utf16_codec = when(codec == "utf-16", expr(bom_sql)).when(
        codec.isin(*_UTF16_CODECS), codec
    )
    canonical_encoding = encoding and codecs.lookup(encoding).name
    chunks = chunks.withColumn("encoding", _resolve_encoding(data, canonical_encoding))
    return chunks.withColumns({"n_bytes": length("data"), "wide_codec": utf16_codec})


def _find_utf16_split_points(chunks: DataFrame) -> DataFrame:
    """Compute each chunk's file-level ``wide_codec``, byte ``offset`` and first line boundary.

    Bytes up to the boundary, ``cut``, complete line group ``run_no``; the rest start the next
    group. ``cut`` is null if the chunk has no line boundary.
    """
    ordered_window = Window.partitionBy("file_name").orderBy("block_start", "chunk_no")
    preceding_window = ordered_window.rowsBetween(Window.unboundedPreceding, -1)
    codec_index = array_position(lit(list(_UTF16_CODECS)), col("wide_codec")) - 1
    return (
        chunks.withColumn("wide_codec", first("wide_codec").over(ordered_window))
        .withColumn("offset", zeroifnull(F.sum("n_bytes").over(preceding_window)))
        .withColumn("cut", col("wide_line_ends")[2 * codec_index + col("offset") % 2])
        .withColumn("run_no", F.count("cut").over(preceding_window))
        .select(*_CHUNK_KEY, "n_bytes", "wide_codec", "offset", "cut", "run_no")
    )


def _transcode_fragments(fragments: pa.Table) -> pa.Table:
    (group,) = (
        fragments.select(["file_name", "run_no", "wide_codec"]).slice(0, 1).to_pylist()
    )
    data = b"".join(fragments.sort_by("offset")["data"].to_pylist())
    text = data.decode(group["wide_codec"], "replace")
    if group["run_no"] == 0:
        text = text.removeprefix("\ufeff")
    utf8_data = (text.removesuffix("\n") + "\n").encode()
    return pa.table(_build_chunk(group["file_name"], 0, group["run_no"], utf8_data))


def _transcode_to_utf8(chunks: DataFrame) -> DataFrame:
    """Realign UTF-16 chunks to line boundaries and transcode them; pass other chunks through."""
    split_points = storage.materialize(
        _find_utf16_split_points(chunks).filter("wide_codec IS NOT NULL")
    )
    long_line_sizes = (
        split_points.filter("cut IS NULL").groupBy("file_name", "run_no").sum("n_bytes")
    )
    if oversized := long_line_sizes.filter(
        col("sum(n_bytes)") > MAX_PIECE_BYTES
    ).first():
        raise InputError(
            f"a line of {oversized.file_name} has over {MAX_PIECE_BYTES} bytes"
        )

    utf16_chunks = chunks.select(*_CHUNK_KEY, "file_size", "data").join(
        split_points, list(_CHUNK_KEY)
    )
    # Trim to the file size: the last chunk ends with an appended line feed that the file may lack.
    trimmed_data = expr("substring(data, 1, int(least(n_bytes, file_size - offset)))")
    fragments = utf16_chunks.withColumn("data", trimmed_data).selectExpr(
        "file_name",
        "wide_codec",
        "offset",
        "stack(2, run_no, substring(data, 1, int(ifnull(cut, n_bytes))),"
        " run_no + 1, substring(data, int(cut) + 1)) AS (run_no, data)",
    )
    line_groups = fragments.filter("length(data) > 0").groupBy("file_name", "run_no")
    transcoded = line_groups.applyInArrow(_transcode_fragments, _CHUNK_SCHEMA)
    transcoded = transcoded.withColumns(
        {"encoding": lit("utf-8"), "n_bytes": length("data")}
    )
    non_utf16_chunks = chunks.join(
        split_points.filter("offset = 0"), "file_name", "anti"
    )
    return storage.materialize(transcoded).union(
        non_utf16_chunks.select(transcoded.columns)
    )


def _pieces(
    spark: SparkSession, path: str, larger_than: int, encoding: str | None
) -> DataFrame:
    chunks = storage.materialize(_read_chunks(spark, path, larger_than, encoding))
    has_utf16 = not chunks.filter("wide_codec IS NOT NULL").isEmpty()
    return _merge_chunks(_transcode_to_utf8(chunks) if has_utf16 else chunks)


def _assign_chunks_to_splits(chunks: DataFrame) -> DataFrame:
    """Compute each chunk's split number and record offset, and its file's header and encoding."""
    file_window = Window.partitionBy("file_name")
    ordered_window = file_window.orderBy("block_start", "chunk_no")
    running_window = ordered_window.rowsBetween(Window.unboundedPreceding, 0)
    preceding_window = ordered_window.rowsBetween(Window.unboundedPreceding, -1)

    # Each chunk resets the quote state to a fixed value, preserves it, or toggles it. A chunk's
    # initial state is therefore the state after the last reset, with all later toggles applied.
    from_outside = col("from_outside.ends_inside")
    from_inside = col("from_inside.ends_inside")
    toggle_parity = (
        count_if(from_outside & ~from_inside).over(preceding_window) % 2 == 1
    )
    reset_state = when(from_outside == from_inside, from_outside != col("flipped"))
    last_reset = coalesce(
        last(reset_state, ignorenulls=True).over(preceding_window), lit(False)
    )
    n_records = expr("if(begins_inside, from_inside.records, from_outside.records)")
    precedence = array_position(lit(list(ENCODINGS)), col("encoding"))
    return (
        chunks.withColumn("flipped", toggle_parity)
        .withColumn("begins_inside", last_reset != col("flipped"))
        .select(
            *_CHUNK_KEY,
            "n_bytes",
            count_if(~col("begins_inside")).over(running_window).alias("piece_no"),
            (col("begins_inside") | lead("begins_inside").over(ordered_window)).alias(
                "is_part"
            ),
            (coalesce(F.sum(n_records).over(preceding_window), lit(0)) - 1).alias(
                "records_before"
            ),
            first("first_record", ignorenulls=True)
            .over(running_window)
            .alias("header"),
            max_by("encoding", precedence).over(file_window).alias("encoding"),
        )
    )


def _require_closed_quotes(assignments: DataFrame) -> None:
    """Reject oversized splits based on their chunk sizes, before any chunk data is merged."""
    splits = assignments.filter("is_part").groupBy("file_name", "piece_no")
    sizes = splits.agg(
        F.sum("n_bytes").alias("n_bytes"), F.min("records_before").alias("after")
    )
    if oversized := sizes.filter(col("n_bytes") > MAX_PIECE_BYTES).first():
        raise InputError(
            f"quoted text runs on for {oversized.n_bytes} bytes in {oversized.file_name}, somewhere "
            f"after record {max(oversized.after, 0)}; is a closing quote missing?"
        )


def _merge_chunks(chunks: DataFrame) -> DataFrame:
    """Build record-aligned splits, merging chunks that start inside quotes into the previous one.

    Almost every chunk is already a complete split, so only the remaining chunks are grouped.
    """
    assignments = storage.materialize(_assign_chunks_to_splits(chunks))
    _require_closed_quotes(assignments)
    assigned_chunks = chunks.select(*_CHUNK_KEY, "data").join(
        assignments, list(_CHUNK_KEY)
    )
    sorted_sql = "sort_array(collect_list(struct(block_start, chunk_no, data)))"
    merged = (
        assigned_chunks.filter("is_part")
        .groupBy("file_name", "piece_no", "encoding")
        .agg(
            expr(
                f"reduce({sorted_sql}, binary(''), (head, next) -> head || next.data) AS data"
            ),
            F.min("records_before").alias("records_before"),
            F.max("header").alias("header"),
        )
    )
    return merged.union(
        assigned_chunks.filter("is_part IS NOT TRUE").select(merged.columns)
    ).selectExpr(
        "file_name",
        "encoding",
        "if(records_before < 0, data, header || X'0A' || data) AS file_bytes",
        "greatest(records_before, 0) AS records_before",
    )
