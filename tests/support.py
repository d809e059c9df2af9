"""Helpers for writing small test tables and comparing results with non-Spark references."""

import csv
import math
from contextlib import contextmanager
from datetime import UTC, datetime
from pathlib import Path

import duckdb
import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.parquet as pq

from stopcast.schema import KEY, MODEL_FEATURES, PREDICTION, ROW_ID, TARGET


def append_part_file(folder, name, table: pa.Table):
    """Append a Parquet part file to the named table in ``folder``."""
    table_dir = Path(folder) / f"{name}.parquet"
    table_dir.mkdir(parents=True, exist_ok=True)
    pq.write_table(
        table, table_dir / f"part-{len(list(table_dir.iterdir())):05}.parquet"
    )


def with_column(table: pa.Table, name, values) -> pa.Table:
    return table.set_column(table.column_names.index(name), name, values)


def read_arrow(folder, name) -> pa.Table:
    return pq.read_table(Path(folder) / f"{name}.parquet")


def read_pandas(folder, name) -> pd.DataFrame:
    return read_arrow(folder, name).to_pandas()


def to_pandas_by_row_id(result) -> pd.DataFrame:
    """Convert a Spark DataFrame to pandas, indexed by row ID. Row IDs must be unique."""
    return (
        result.toArrow()
        .to_pandas()
        .set_index(ROW_ID, verify_integrity=True)
        .sort_index()
    )


def run_sql(folder, sql) -> pa.Table:
    """Run a DuckDB query against the Parquet tables in ``folder``."""
    with duckdb.connect() as connection:
        for path in Path(folder).glob("*.parquet"):
            if path.stem in sql:
                connection.register(path.stem, read_arrow(folder, path.stem))
        return pa.table(connection.sql(sql))


def _normalize_value(value):
    if isinstance(value, datetime) and value.tzinfo:
        return value.astimezone(UTC).replace(tzinfo=None)
    return value


def _sort_rows(rows):
    rows = [tuple(map(_normalize_value, row)) for row in rows]
    return sorted(
        rows,
        key=lambda row: [f"{v:.6f}" if isinstance(v, float) else repr(v) for v in row],
    )


def _approx_equal(actual, expected):
    if isinstance(actual, float) and expected is not None:
        return math.isclose(actual, expected, rel_tol=1e-9, abs_tol=1e-9)
    return actual == expected


def collect_rows(table):
    """Return the rows of a Spark DataFrame or Arrow table as tuples."""
    arrow = table if isinstance(table, pa.Table) else table.toArrow()
    return list(zip(*(column.to_pylist() for column in arrow.columns), strict=True))


def assert_rows_equal(result, expected):
    """Assert that the rows match, ignoring order and allowing for floating-point rounding."""
    actual = _sort_rows(collect_rows(result))
    expected = _sort_rows(expected)
    for actual_row, expected_row in zip(actual, expected, strict=False):
        assert len(actual_row) == len(expected_row) and all(
            map(_approx_equal, actual_row, expected_row)
        ), f"{actual_row} != {expected_row}"
    assert len(actual) == len(
        expected
    ), f"{len(actual)} rows instead of {len(expected)}"


def assert_matches_sql(result, folder, sql):
    """Assert that the column names, types and rows match the DuckDB query's output."""
    actual = result.toArrow()
    expected = run_sql(folder, sql)
    assert (
        actual.column_names == expected.column_names
    ), f"{actual.schema} != {expected.schema}"
    for actual_field, expected_field in zip(
        actual.schema, expected.schema, strict=True
    ):
        assert (
            actual_field.type.id == expected_field.type.id
        ), f"{actual_field} != {expected_field}"
    assert_rows_equal(actual, collect_rows(expected))


def read_csv_output(path):
    """Return the header and records of a UTF-8 CSV file or folder of part files with headers."""
    path = Path(path)
    headers, records = set(), []
    for part in [path] if path.is_file() else sorted(path.glob("*.csv")):
        with part.open(newline="", encoding="utf-8") as csv_file:
            header, *part_records = csv.reader(csv_file, strict=True)
        headers.add(tuple(header))
        records += part_records
    (header,) = headers
    return list(header), records


def assert_predictions_written(path, result: pd.DataFrame, column=PREDICTION):
    """Assert that the CSV output has the key and prediction of each row with a prediction."""
    predicted = result.dropna(subset=column)
    pairs = zip(
        predicted[KEY].fillna(""),
        predicted[column].astype(int).astype(str),
        strict=True,
    )
    header, records = read_csv_output(path)
    assert header == [KEY, TARGET], header
    assert sorted(records) == sorted(map(list, pairs)), "the written predictions differ"


def impute_mean(visits: pd.DataFrame, columns=MODEL_FEATURES) -> pd.DataFrame:
    values = visits[list(columns)].astype(float).replace([np.inf, -np.inf], np.nan)
    return values.fillna(values.mean())


def latest_counts(folder) -> pd.Series:
    counts = read_pandas(folder, "boarding_counts").dropna(subset=[ROW_ID, TARGET])
    counts = counts.astype({ROW_ID: int}).sort_values(
        ["counted_at", "count_id"], na_position="first"
    )
    return counts.groupby(ROW_ID)[TARGET].last()


def mean_absolute_error(y_pred: pd.Series, y_true: pd.Series) -> float:
    return (y_pred - y_true).abs().mean()


def assert_beats_median_baseline(y_pred: pd.Series, y_true: pd.Series, factor=0.75):
    """Assert that MAE on non-null pairs is at most ``factor`` times the median baseline's MAE."""
    y_true = y_true.reindex(y_pred.dropna().index).dropna()
    mae = mean_absolute_error(y_pred, y_true)
    baseline_mae = (y_true - y_true.median()).abs().mean()
    assert (
        mae <= factor * baseline_mae
    ), f"error {mae} against {baseline_mae} for a constant"


@contextmanager
def settings(spark, values):
    """Override Spark session configuration for the duration of a ``with`` block."""
    original_conf = {name: spark.conf.get(name, None) for name in values}
    try:
        for name, value in values.items():
            spark.conf.set(name, value)
        yield
    finally:
        for name, value in original_conf.items():
            if value is None:
                spark.conf.unset(name)
            else:
                spark.conf.set(name, value)
