"""Scalar expressions checked against hand-computed values. Malformed inputs are synthetic."""

import math
from datetime import UTC, date, datetime

import pytest
from pyspark.sql.functions import col

from stopcast.functions import encodings, numbers, times
from stopcast.sources.tables import create_local_table
from tests.support import settings

SPECIAL_COLUMN_NAME = "a `strange.name^2"


@pytest.fixture(params=["true", "false"], ids=["ansi", "lenient"])
def check(spark, request):
    """Assert that a column function maps each input to its expected output."""

    def assert_cases(func, input_type, cases):
        df = create_local_table(
            spark, [(value,) for value, _ in cases], f"value {input_type}"
        ).toDF(SPECIAL_COLUMN_NAME)
        results = [row[0] for row in df.select(func(df.schema[0])).collect()]
        assert results == [expected for _, expected in cases]

    with settings(spark, {"spark.sql.ansi.enabled": request.param}):
        yield assert_cases


def by_name(func):
    return lambda field: func(field.name)


def test_to_number_parses_only_finite_decimals_and_booleans(check):
    valid = {
        " 1.5 ": 1.5,
        "+2": 2,
        "2.": 2,
        "-.5": -0.5,
        "12e3": 12000,
        " TRUE": 1,
        "fAlse": 0,
    }
    invalid = [
        "1d",
        "2f",
        "1_000",
        "1,5",
        "0x2",
        "#",
        "NaN",
        "inf",
        "1e999",
        "07:15",
        "",
        "3\n",
        "٣",
        None,
    ]
    check(
        numbers.to_number,
        "string",
        [*valid.items(), *((text, None) for text in invalid)],
    )


def test_to_number_casts_typed_columns_to_finite_doubles(check):
    check(
        numbers.to_number,
        "double",
        [(math.nan, None), (-math.inf, None), (1.7e308, 1.7e308)],
    )
    check(numbers.to_number, "boolean", [(True, 1.0), (False, 0.0), (None, None)])
    check(numbers.to_number, "date", [(date(2025, 3, 3), None)])


def test_parse_integer_accepts_only_int64_literals(check):
    cases = [
        (" +7 ", 7),
        ("-007", -7),
        (str(2**63 - 1), 2**63 - 1),
        (str(2**63), None),
        ("3.0", None),
    ]
    check(by_name(numbers.parse_integer), "string", cases)


def test_cell_kind_returns_first_matching_type(check):
    cells_by_kind = {
        "missing": [None, "", "NA", "#N/A", "None"],
        "integer": ["1", " -2 "],
        "decimal": ["2.", "1E+01", str(2**63)],
        "boolean": ["true", " FALSE "],
        "text": [" NA", " ", "1e999", "inf", "yes"],
    }
    cases = [(cell, kind) for kind, cells in cells_by_kind.items() for cell in cells]
    check(by_name(numbers.cell_kind), "string", cases)


def test_to_float32_loses_precision_and_returns_null_on_overflow(check):
    cases = [(16777217.0, 16777216.0), (1e39, None), (None, None)]
    check(numbers.to_float32, "double", cases)
    check(
        numbers.to_float32,
        "string",
        [("16777217", 16777216.0), ("1e39", None), ("1e999", None)],
    )


def test_safe_multiply_returns_null_on_overflow(check):
    cases = [(3.0, 9.0), (1e200, None), (None, None)]
    check(lambda field: numbers.safe_multiply(field.name, field.name), "double", cases)


def test_flag_bit_is_one_only_for_true(check):
    check(numbers.flag_bit, "boolean", [(True, 1), (False, 0), (None, 0)])
    check(
        numbers.flag_bit,
        "string",
        [(" True ", 1), ("FALSE", 0), ("yes", 0), ("1", 0), (None, 0)],
    )


def test_predictions_round_half_to_even_and_clip_at_zero(check):
    cases = [
        (-1.7, 0),
        (0.5, 0),
        (1.5, 2),
        (2.5, 2),
        (3.5, 4),
        (None, None),
        (math.nan, None),
    ]
    check(
        by_name(numbers.to_passengers),
        "double",
        [*cases, (1e300, 2**63 - 1), (-math.inf, 0)],
    )


def test_parses_clock_times(check):
    valid = {
        "7:15:00": "07:15:00",
        " 07:15 ": "07:15:00",
        "0:00": "00:00:00",
        "23:59:59": "23:59:59",
    }
    invalid = [
        (text, None)
        for text in ["24:10:00", "12:30:75", "8h15", "7:5", "7:15\n", "", None]
    ]
    check(by_name(times.clock_text), "string", [*valid.items(), *invalid])
    hours = [(text, int(normalized[:2])) for text, normalized in valid.items()]
    check(by_name(times.clock_hour), "string", [*hours, *invalid])


def test_dates_are_extracted_in_utc(check):
    timestamps = [
        datetime(year, 12, 31, 23, 59, 59, 999_999, UTC) for year in (1969, 2025)
    ]
    check(
        by_name(times.utc_date),
        "timestamp",
        [*((ts, ts.date()) for ts in timestamps), (None, None)],
    )


def test_encoding_detection_scans_every_byte(spark):
    padding = b"plain," * 100_000
    cases = [
        (None, "empty"),
        (b"", "empty"),
        (b"\xfe\xff\xd8", "utf-16"),
        (padding + b"\x00\x7f", "ascii"),
        (b"\xef\xbb\xbf", "utf-8"),
        (padding + "שלום".encode(), "utf-8"),
        ("é".encode() + padding + "שלום".encode("cp1255"), "cp1255"),
        ("crêpée".encode("cp1252"), "cp1252"),
        (b"\xed\xa0\x80", "cp1252"),
        (b"\xc0\xaf", "cp1252"),
    ]
    files_df = create_local_table(spark, [(data,) for data, _ in cases], "data binary")
    result = files_df.select(
        encodings.detect_encoding(col("data")), encodings.count_high_bytes(col("data"))
    )
    high_bytes = [
        None if data is None else sum(byte >= 0x80 for byte in data)
        for data, _ in cases
    ]
    assert result.collect() == list(
        zip((label for _, label in cases), high_bytes, strict=True)
    )


def test_timestamp_ntz_is_treated_as_utc(spark):
    df = spark.sql("SELECT timestamp_ntz '2025-03-03 00:30' AS moment")
    assert df.select(times.utc_date("moment")).collect() == [(date(2025, 3, 3),)]
