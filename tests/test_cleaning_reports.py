"""Tests for duplicate visit reports: row equality semantics and shuffle size."""

import math
import random

import pyarrow as pa
import pytest
from pyspark.sql.functions import spark_partition_id

from stopcast.plans import cleaning
from stopcast.schema import KEY, ROW_ID, TARGET, VISIT_TYPES
from stopcast.sources.tables import PAST_VISITS, read_table
from tests import awkward
from tests.support import append_part_file, assert_rows_equal, settings, with_column

DEFAULTS_BY_TYPE = {"bigint": 1, "string": "x", "boolean": True, "double": 0.0}
BASE_VISIT = {name: DEFAULTS_BY_TYPE[dtype] for name, dtype in VISIT_TYPES.items()} | {
    "arrival_time": "07:15"
}

# Overrides applied to BASE_VISIT. The invalid UTF-8 bytes are synthetic test data.
DISTINCT_ROWS = [
    {"alternative": "a,b", "cluster": "c"},
    {"alternative": "a", "cluster": "b,c"},
    {"alternative": "a,1:b", "cluster": "c"},
    {"alternative": "a", "cluster": "b,1:c"},
    {"station_index": 1, "station_id": 23},
    {"station_index": 12, "station_id": 3},
    {"cluster": ""},
    {"cluster": "x "},
    {"cluster": b"\xfe"},
    {"cluster": b"\xff"},
    {"latitude": 5e-324},
]
DUPLICATE_ROWS = [{ROW_ID: -1}, {ROW_ID: -1}, {ROW_ID: None}, {"latitude": -0.0}]
INCOMPLETE_DUPLICATE_ROWS = [
    {"latitude": value} for value in (None, math.nan, math.inf, -math.inf)
]
INCOMPLETE_ROWS = [{"longitude": None}, {"cluster": None}, {TARGET: None}]
NULL_KEY_AND_LINE_ROWS = [{KEY: None, "line_id": None, TARGET: None}] * 2
INVALID_TIME_ROWS = [
    {KEY: "", "line_id": 2, "arrival_time": "24:10", TARGET: n} for n in (3, 3, 9)
]


def write(folder, row_overrides):
    rows = [
        {ROW_ID: row_id, **BASE_VISIT, **overrides}
        for row_id, overrides in enumerate(row_overrides)
    ]
    clusters = pa.array([row.pop("cluster") for row in rows], pa.binary()).view(
        pa.string()
    )
    visits = pa.Table.from_pylist(rows, awkward.PAST_SCHEMA)
    append_part_file(folder, PAST_VISITS, with_column(visits, "cluster", clusters))
    return str(folder)


@pytest.fixture
def look_alikes(tmp_path):
    write(
        tmp_path,
        DISTINCT_ROWS
        + DUPLICATE_ROWS[:2]
        + INCOMPLETE_DUPLICATE_ROWS
        + NULL_KEY_AND_LINE_ROWS,
    )
    return write(tmp_path, DUPLICATE_ROWS[2:] + INCOMPLETE_ROWS + INVALID_TIME_ROWS)


def get_shuffle_write_bytes(plan):
    """Return the total shuffle bytes written by all exchanges in an executed plan."""
    metric = plan.metrics().get("shuffleBytesWritten")
    children = plan.children()
    bytes_written = metric.get().value() if metric.isDefined() else 0
    return bytes_written + sum(
        get_shuffle_write_bytes(children.apply(i)) for i in range(children.size())
    )


@pytest.mark.parametrize(
    "job", [cleaning.repeated_keys, cleaning.cleaning_losses_by_line]
)
def test_compared_columns_are_not_shuffled(spark, tmp_path, job):
    rng, n_rows = random.Random(0), 400
    wide_rows = [
        {KEY: str(n // 2), "station_name": rng.randbytes(1000).hex()}
        for n in range(n_rows)
    ]
    with settings(spark, {"spark.sql.adaptive.enabled": "false"}):
        result = job(spark, write(tmp_path, wide_rows))
        assert result.collect()
    assert (
        0
        < get_shuffle_write_bytes(result._jdf.queryExecution().executedPlan())
        < 200 * n_rows
    )


def test_key_versions_are_compared_column_by_column(spark, look_alikes):
    expected = [("x", 22, 16, -1, 1, 1), ("", 3, 2, 5, 3, 9)]
    assert_rows_equal(cleaning.repeated_keys(spark, look_alikes), expected)


def test_only_exact_duplicates_count_as_deduplication_losses(spark, look_alikes):
    expected = [
        (1, 22, 7, 3, 0, 12, 1.0, 1.0),
        (2, 3, 0, 1, 2, 0, 5.0, None),
        (None, 2, 2, 0, 0, 0, None, None),
    ]
    assert_rows_equal(cleaning.cleaning_losses_by_line(spark, look_alikes), expected)


def test_hot_key_is_spread_across_partitions_and_fully_counted(spark, tmp_path):
    hot_key_rows = [{TARGET: n % 3} for n in range(2000)]
    folder = write(
        tmp_path, [*hot_key_rows, {KEY: "lone"}, {KEY: "pair"}, {KEY: "pair"}]
    )
    expected = [("x", 2000, 3, 0, 0, 2), ("pair", 2, 1, 2001, 1, 1)]
    assert_rows_equal(cleaning.repeated_keys(spark, folder), expected)

    with settings(spark, {"spark.sql.adaptive.enabled": "false"}):
        duplicates_df = cleaning._filter_duplicate_keys(
            read_table(spark, folder, PAST_VISITS)
        )
        partition_sizes = [
            n for _, n in duplicates_df.groupBy(spark_partition_id()).count().collect()
        ]
    assert sum(partition_sizes) == 2002 and max(partition_sizes) < 500
