"""Tests for column selection, type coercion, cleaning and scaling."""

import math

import pytest

from stopcast.models.curves import fit_lines
from stopcast.operators.cleaning import drop_incomplete
from stopcast.operators.coercion import conform_types, with_inferred_types
from stopcast.operators.columns import (
    as_text,
    drop_columns,
    keep_columns,
    numeric_columns,
)
from stopcast.operators.correlation import (
    correlate_all,
    correlate_with_target,
    target_correlations,
)
from stopcast.operators.metrics import ErrorMetrics, best_model, compute_error_metrics
from stopcast.operators.scaling import Scaler
from stopcast.sources.outputs import OutputFolder
from stopcast.sources.storage import read_json
from stopcast.sources.tables import create_local_table
from stopcast.validation import InputError
from tests.support import assert_rows_equal


@pytest.mark.parametrize(
    "operator", [keep_columns, drop_columns, as_text, drop_incomplete, Scaler.fit]
)
def test_error_lists_missing_columns(spark, operator):
    with pytest.raises(InputError, match="lacks these columns: b, c"):
        operator(create_local_table(spark, [(1,)], "a int"), ["a", "b", "c"])


def test_numeric_columns_includes_booleans_only_when_requested(spark):
    df = create_local_table(spark, [], "a int, b boolean, c string, d float")
    assert numeric_columns(df) == ["a", "d"]
    assert numeric_columns(df, excluded=["a"], flags=True) == ["b", "d"]


def test_drop_incomplete_checks_only_selected_columns(spark):
    df = create_local_table(
        spark, [(1.0, None), (math.inf, "x"), (2.0, "")], "a double, b string"
    )
    assert_rows_equal(drop_incomplete(df), [(2.0, "")])
    assert_rows_equal(drop_incomplete(df, ["a"]), [(1.0, None), (2.0, "")])


def test_single_nonconforming_value_widens_inferred_type(spark):
    rows = [
        ("1", "1", "true", "1", "NA", "07:15"),
        (" 2", "2.", "FALSE", "true", "", "N/A"),
    ]
    df = create_local_table(
        spark, rows, "a string, b string, c string, d string, e string, f string"
    )
    typed_df = with_inferred_types(df, df.columns)
    assert [
        dtype for _, dtype in typed_df.dtypes
    ] == "bigint double boolean string double string".split()
    assert_rows_equal(
        typed_df,
        [(1, 1.0, True, "1", None, "07:15"), (2, 2.0, False, "true", None, None)],
    )


def test_conform_types_accepts_integers_with_decimal_point(spark):
    df = create_local_table(
        spark, [("30.0", 1), ("3.5", 2), ("30", 3)], "a string, b long"
    )
    assert_rows_equal(
        conform_types(df, {"a": "bigint", "b": "bigint"}), [(30, 1), (None, 2), (30, 3)]
    )


@pytest.fixture
def gappy(spark):
    """Return nullable columns: integers, a constant with an inexact naive mean, and one all-missing."""
    rows = [
        (1, 0.1, None),
        (2, 0.1, math.nan),
        (None, 0.1, None),
        (None, None, math.inf),
    ]
    return create_local_table(spark, rows, "whole long, constant double, empty double")


def test_imputed_means_are_not_rounded_and_all_missing_column_stays_null(gappy):
    imputed_df = Scaler.fit(gappy, gappy.columns).fill(gappy)
    assert imputed_df.collect() == [
        (1, 0.1, None),
        (2, 0.1, None),
        (1.5, 0.1, None),
        (1.5, 0.1, None),
    ]


def test_z_scores_use_population_stddev_after_imputation(gappy):
    scores = Scaler.fit(gappy, gappy.columns).standardize(gappy)
    assert_rows_equal(
        scores, [(z, 0.0, 0.0) for z in (-math.sqrt(2), math.sqrt(2), 0.0, 0.0)]
    )


def test_scaler_round_trips_through_json(spark, gappy, tmp_path):
    scaler = Scaler.fit(gappy, gappy.columns)
    path = OutputFolder(spark, tmp_path).write_json("scaler", scaler.to_dict())
    loaded = Scaler.from_dict(read_json(spark, path))
    assert list(loaded.stats.items()) == list(scaler.stats.items())


def test_correlations_use_pairwise_complete_rows(spark):
    rows = [(1e12 + 1, 0.1, 5.0, 2), (1e12 + 2, 0.1, None, 4), (1e12 + 3, 0.1, None, 6)]
    rows += [(None, 0.1, None, 9), (7.0, 8.0, 1.0, None)]
    df = create_local_table(
        spark, rows * 7, "x double, flat double, lone double, y long"
    )
    correlations = target_correlations(df, ["x", "flat", "lone"], "y")
    assert correlations == {
        "x": (21, pytest.approx(1, abs=1e-4)),
        "flat": (28, None),
        "lone": (7, None),
    }
    assert [name for name in correlations if correlations[name].exceeds(0.1)] == ["x"]


def test_error_metrics_exclude_rows_with_null_target(spark):
    scored = create_local_table(
        spark, [(0, 1), (2, 2), (4, 2), (None, 9)], "passengers_up long, guess long"
    )
    assert compute_error_metrics(scored, ["guess"])["guess"] == pytest.approx(
        (3, 1, 5 / 3, math.sqrt(5 / 3))
    )


def test_best_model_returns_first_listed_on_tie():
    maes = {"unmeasured": None, "worse": 0.9, "first": 0.8, "second": 0.8}
    assert (
        best_model({name: ErrorMetrics(mae=mae) for name, mae in maes.items()})
        == "first"
    )


def test_scaler_supports_special_characters_in_column_names(spark):
    names = ["it's", "back\\slash", "a.b `c`", "two\nlines", "מרכז", "$5"]
    df = spark.range(2).select(*["id"] * len(names)).toDF(*names)
    stats = Scaler.fit(df, names).stats
    assert [stats[name].mean for name in names] == [0.5] * len(names)


def test_z_scores_do_not_overflow_on_extreme_values(spark):
    df = create_local_table(spark, [(1e308,), (1e308,), (3.0,), (3.0,)], "x double")
    assert_rows_equal(
        Scaler.fit(df, ["x"]).standardize(df), [(1.0,), (1.0,), (-1.0,), (-1.0,)]
    )


def test_correlations_and_linear_fits_do_not_overflow_on_extreme_outlier(spark):
    rows = [
        (1, 1.0, 1),
        (1, 2.0, 2),
        (1, 3.0, 3),
        (1, 1e200, 100),
        (2, 1.0, 5),
        (2, 2.0, 3),
    ]
    df = create_local_table(spark, rows, "line int, x double, y long")
    # The other values are negligible next to the outlier, so x acts as an indicator for its row.
    expected = 73.5 / math.sqrt(0.75 * 7205)
    by_line = correlate_with_target(df, ["x"], "y", by=["line"])
    assert_rows_equal(by_line, [(1, "x", 4, expected), (2, "x", 2, -1.0)])
    matrix = correlate_all(df.filter("line = 1"), ["x", "y"]).filter("col_a = 'x'")
    assert_rows_equal(matrix, [("x", "x", 4, 1.0), ("x", "y", 4, expected)])
    predictions_at_two = fit_lines(df, "x", "y", ["line"]).selectExpr(
        "mean_y + slope * (2 - mean_x)"
    )
    assert_rows_equal(predictions_at_two, [(2.0,), (3.0,)])
