"""DataFrame helpers for applying Arrow functions in size-bounded slices and for sampling."""

from __future__ import annotations

import uuid
from collections.abc import Callable, Iterable, Iterator, Sequence

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, GroupedData
from pyspark.sql.functions import arrow_udf, col, greatest, lit, pmod, xxhash64
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from stopcast.llm.arrays import lengths_to_offsets

DOC_ID = "doc_id"
TEXT = "text"

SLICE_BYTES = 1 << 19
SLICE_ROWS = 2048

_RELEASE_THRESHOLD_BYTES = 1 << 20


def iter_slices(
    texts: pa.Array, max_bytes: int = SLICE_BYTES, max_rows: int = SLICE_ROWS
) -> Iterator[slice]:
    """Yield row slices within the byte and row limits. An oversized text gets its own slice."""
    bounds = lengths_to_offsets(pc.binary_length(texts).fill_null(0).to_numpy())
    start = 0
    while start < len(texts):
        byte_limit_stop = (
            int(np.searchsorted(bounds, bounds[start] + max_bytes, side="right")) - 1
        )
        stop = min(max(byte_limit_stop, start + 1), start + max_rows)
        yield slice(start, stop)
        start = stop


def _release_memory(n_bytes_read: int) -> None:
    """Release unused Arrow memory after a large batch so that idle workers do not retain it."""
    if n_bytes_read > _RELEASE_THRESHOLD_BYTES:
        for pool in (pa.default_memory_pool(), pa.system_memory_pool()):
            pool.release_unused()


def make_text_udf(
    func: Callable[..., pa.Array], return_type: str, **limits: int
) -> Callable[..., Column]:
    """Create an Arrow UDF that applies ``func`` to slices of a text column and any extra columns."""

    def process_batch(*columns: pa.Array) -> pa.Array:
        slices = iter_slices(columns[0], **limits)
        results = [
            func(*(column[row_slice] for column in columns)) for row_slice in slices
        ]
        _release_memory(columns[0].nbytes)
        return pa.concat_arrays(results)

    return arrow_udf(process_batch, return_type)


def map_slices(
    df: DataFrame,
    func: Callable[[pa.RecordBatch], Iterable[Sequence]],
    schema: str,
    **limits: int,
) -> DataFrame:
    """Apply ``func``, which yields lists of output columns, to each slice of a text DataFrame."""
    arrow_schema = to_arrow_schema(StructType.fromDDL(schema))

    def process_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row_slice in iter_slices(batch[TEXT], **limits):
                for columns in func(batch[row_slice]):
                    yield pa.record_batch(list(columns), schema=arrow_schema)
            _release_memory(batch.nbytes)

    return df.mapInArrow(process_partition, schema)


def map_groups(
    groups: GroupedData, func: Callable[[pa.Table], Sequence], schema: str
) -> DataFrame:
    """Apply ``func``, which returns output columns, to each group. Group size must be bounded."""
    arrow_schema = to_arrow_schema(StructType.fromDDL(schema))

    def process_group(group: pa.Table) -> pa.Table:
        result = pa.table(list(func(group)), schema=arrow_schema)
        _release_memory(group.nbytes)
        return result

    return groups.applyInArrow(process_group, schema)


def temp_column_name() -> str:
    """Return a unique temporary column name that will not collide with input columns."""
    return f"_{uuid.uuid4().hex}"


def expand_struct(df: DataFrame, struct: Column) -> DataFrame:
    """Expand a struct into top-level columns, overwriting existing columns with the same names."""
    temp_col = temp_column_name()
    df = df.withColumn(temp_col, struct)
    fields = df.schema[temp_col].dataType.names
    return df.withColumns({field: col(temp_col)[field] for field in fields}).drop(
        temp_col
    )


def in_sample(content: Column, sample_size: int, n_rows: Column | int) -> Column:
    """Return a predicate that samples about ``sample_size`` of ``n_rows`` rows by content hash.

    Duplicates are sampled together, so the sample size is only bounded after deduplication.
    """
    return pmod(xxhash64(content), greatest(lit(n_rows), lit(1))) < sample_size
