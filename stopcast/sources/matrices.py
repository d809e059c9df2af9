"""Write one-hot encoded rows as dense CSV, with a 0/1 column per level, at any cardinality.

Levels are never expanded into Spark columns. Each row stays sparse until it is serialized.
"""

from __future__ import annotations

import csv
import io
from collections.abc import Iterator, Sequence
from itertools import chain, islice

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import lit, struct, substr, to_csv

from stopcast.functions.sql_text import quoted
from stopcast.operators.columns import other_columns
from stopcast.sources import storage

_PART_BYTES = 1 << 30
_BATCH_BYTES = 8 << 20
_OTHER_CELLS_BYTES = 200
_CSV_OPTIONS = {
    "escape": '"',
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
}


def _format_csv_cells(names: Sequence[str]) -> Column:
    """Format the columns as CSV fields, each prefixed with a comma."""
    return substr(to_csv(struct(lit(0), *map(quoted, names)), _CSV_OPTIONS), lit(2))


def write_matrix(encoded: DataFrame, level_names: Sequence[str], path: str) -> int:
    """Overwrite ``path`` with UTF-8 CSV part files with headers, and return the column count.

    ``indicators`` is replaced by one column per level, set to 1 for the indices in ``active``.
    """
    columns = other_columns(encoded, ["active"])
    leading = columns[: columns.index("indicators")]
    trailing = columns[columns.index("indicators") + 1 :]
    names, n_levels, header = (
        [*leading, *level_names, *trailing],
        len(level_names),
        io.StringIO(),
    )
    csv.writer(header).writerow(names)
    header = header.getvalue().removesuffix("\r\n")
    line_bytes = 2 * n_levels + _OTHER_CELLS_BYTES
    rows_per_part = _PART_BYTES // line_bytes + 1

    def iter_csv_lines(batches: Iterator[pa.RecordBatch]) -> Iterator[str]:
        yield header
        rows = chain.from_iterable(
            zip(*batch.to_pydict().values()) for batch in batches
        )
        for row_index, (left, active, right) in enumerate(rows):
            if row_index and row_index % rows_per_part == 0:
                yield header
            indicators = bytearray(b",0") * n_levels
            for level_index in active:
                indicators[2 * level_index + 1] = ord("1")
            yield f"{left}{indicators.decode()}{right}"[1:]

    def serialize_batches(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        lines = iter_csv_lines(batches)
        while batch_lines := list(islice(lines, _BATCH_BYTES // line_bytes + 1)):
            yield pa.record_batch({"line": batch_lines})

    sparse = encoded.select(
        _format_csv_cells(leading).alias("left"),
        "active",
        _format_csv_cells(trailing).alias("right"),
    )
    writer = sparse.mapInArrow(serialize_batches, "line string").write.mode("overwrite")
    writer.option("maxRecordsPerFile", rows_per_part + 1).text(path)
    storage.change_extension(encoded.sparkSession, path, ".txt", ".csv")
    return len(names)
