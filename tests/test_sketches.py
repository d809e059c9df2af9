"""Tests that sketch estimates stay within their documented error bounds."""

import numpy as np
import pytest

from stopcast.operators.sketches import count_levels, frequent_levels
from stopcast.plans import evaluation, evaluation_sql, features_sql, sizing
from tests.support import read_arrow, collect_rows, run_sql


def assert_near_quantile(estimate, values, probability):
    assert estimate in values
    assert (values < estimate).sum() <= (probability + 0.005) * len(values) + 1
    assert (values <= estimate).sum() >= (probability - 0.005) * len(values) - 1


def test_approx_level_counts(spark, any_tables):
    visits = read_arrow(any_tables, "stop_visits")
    rows = sizing.approx_level_counts(spark, any_tables).collect()
    assert len(rows) == 10
    for column, n_values, estimate in rows:
        values = visits[column].drop_null()
        assert n_values == len(values)
        assert estimate == pytest.approx(len(values.unique()), rel=0.05, abs=2)


def test_high_cardinality_estimate_is_accurate_and_ignores_duplicates(spark):
    df = spark.range(300_000, numPartitions=1).selectExpr("id", "string(NULL) AS empty")
    counts, counts_with_duplicates = (
        {
            row.column_name: row.approx_levels
            for row in count_levels(input_df, df.columns).collect()
        }
        for input_df in (df, df.union(df).repartition(7))
    )
    assert (
        counts
        == counts_with_duplicates
        == {"id": pytest.approx(300_000, rel=0.05), "empty": 0}
    )


def test_approx_frequent_levels(spark, any_tables):
    n_rows = len(read_arrow(any_tables, "stop_visits"))
    exact = {
        row[:2]: row[-1]
        for row in collect_rows(run_sql(any_tables, features_sql.VOCABULARY))
    }
    approx = {
        row[:2]: row[2]
        for row in sizing.approx_frequent_levels(spark, any_tables).collect()
    }
    assert {level for level in exact if exact[level] >= 0.01 * n_rows} <= approx.keys()
    for level, estimate in approx.items():
        assert exact[level] >= 0.005 * n_rows
        assert abs(estimate - exact[level]) <= 0.005 * n_rows


def test_finds_frequent_levels_when_cardinality_exceeds_sketch_capacity(spark):
    value_expr = "CASE WHEN id % 100 = 0 THEN -1 WHEN id % 250 = 1 THEN -2 WHEN id % 3 > 0 THEN id END"
    df = spark.range(400_000).selectExpr(f"{value_expr} AS stop")
    assert frequent_levels(df, ["stop"], 0.0075).collect() == [
        ("stop", "-1", pytest.approx(4_000, abs=600))
    ]


def test_approx_split_points(spark, any_tables):
    visits = read_arrow(any_tables, "stop_visits")
    cuts = (
        sizing.approx_split_points(spark, any_tables)
        .toArrow()
        .to_pandas()
        .sort_values("cut_no")
    )
    assert len(cuts) == 5 * 31
    for feature, rows in cuts.groupby("feature"):
        values = visits[feature].to_numpy()
        values = values[np.isfinite(values)]
        assert set(rows.n_values) == {len(values)}
        assert rows.cut_value.is_monotonic_increasing
        for cut_no, cut in zip(range(1, 32), rows.cut_value, strict=True):
            assert_near_quantile(cut, values, cut_no / 32)


def test_approx_error_quantiles(spark, any_tables):
    errors_by_line = {}
    for line_id, _, error in collect_rows(
        run_sql(any_tables, evaluation_sql.PAST_ERRORS)
    ):
        errors_by_line.setdefault(line_id, []).append(abs(error))
    rows = evaluation.approx_error_quantiles(spark, any_tables).collect()
    assert {row.line_id: row.n_visits for row in rows} == {
        line: len(errors_by_line[line]) for line in errors_by_line
    }
    for line_id, _, *estimates in rows:
        for estimate, probability in zip(estimates, (0.5, 0.9, 0.99), strict=True):
            assert_near_quantile(
                estimate, np.array(errors_by_line[line_id]), probability
            )
