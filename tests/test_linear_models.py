"""Compare linear model fits against NumPy reference solutions."""

import numpy as np
import pandas as pd
import pytest

from stopcast.models.curves import fit_polynomials
from stopcast.models.linear import LeastSquares
from stopcast.models.ridge import fit_one_hot_ridge
from stopcast.plans.features_sql import TRAINING_TABLE
from stopcast.plans.linear import one_hot_regression
from stopcast.schema import MODEL_FEATURES, TARGET
from stopcast.sources.tables import create_local_table
from tests.support import assert_rows_equal, run_sql


def test_least_squares_handles_constant_null_and_collinear_features(spark):
    rows = [(x, 1e6 + 2 * x, 0.1, None, 3 * x + 1) for x in map(float, range(9))]
    schema = f"x double, twice double, constant double, empty double, {TARGET} double"
    df = create_local_table(spark, rows, schema)
    model = LeastSquares().fit(df, df.columns[:-1])
    assert model.slopes == {
        "x": pytest.approx(1.5),
        "twice": pytest.approx(0.75),
        "constant": 0,
        "empty": 0,
    }
    assert_rows_equal(model.transform(df), [(*row, row[-1]) for row in rows])


def test_polynomials_are_fitted_per_group_with_equal_row_weights(spark):
    rng = np.random.default_rng(0)
    hours_by_group = {
        "day": range(24),
        "late": range(19, 24),
        "few": [3, 9, 22],
        None: [7],
    }
    rows, expected = [], []
    for group, hours in hours_by_group.items():
        x = np.repeat(hours, rng.integers(1, 60, len(hours)))
        y = rng.integers(0, 30, len(x))
        rows += [(group, *pair) for pair in zip(x.tolist(), y.tolist(), strict=True)]
        curve = np.polynomial.Polynomial.fit(
            x, y, min(3, len(hours) - 1), domain=[0, 23]
        )
        expected += [
            (group, h, int((x == h).sum()), y[x == h].mean(), curve(h)) for h in hours
        ]
    df = create_local_table(spark, rows, "name string, x int, y int")
    assert_rows_equal(fit_polynomials(df, "x", "y", ["name"], degree=3), expected)


def solve_ridge(numeric: pd.DataFrame, indicators: pd.DataFrame, y: pd.Series, penalty):
    terms = pd.concat(
        [(numeric - numeric.mean()) / numeric.std(ddof=0), indicators], axis=1
    )
    centred = (terms - terms.mean()).to_numpy(float)
    normal_matrix = centred.T @ centred / len(y) + penalty * np.eye(terms.shape[1])
    coefficients = pd.Series(
        np.linalg.solve(normal_matrix, centred.T @ y / len(y)), terms.columns
    )
    return {**coefficients, "intercept": y.mean() - terms.mean() @ coefficients}


def test_one_hot_regression_matches_closed_form_ridge(spark, any_tables):
    train_pdf = run_sql(any_tables, TRAINING_TABLE).to_pandas()
    numeric = train_pdf[
        [*MODEL_FEATURES, "arrival_hour", "arrival_hour_2", "arrival_hour_3"]
    ]
    indicators = pd.get_dummies(train_pdf.indicators.explode()).groupby(level=0).sum()
    expected = solve_ridge(numeric, indicators, train_pdf[TARGET], penalty=0.0001)
    assert dict(one_hot_regression(spark, any_tables).collect()) == pytest.approx(
        expected, abs=1e-4
    )


def test_distributed_solver_matches_closed_form_ridge(spark):
    rng = np.random.default_rng(1)
    pdf = pd.DataFrame({"x": rng.normal(size=60), "kind": rng.choice(list("abc"), 60)})
    pdf[TARGET] = 2 * pdf.x + (pdf.kind == "a") + rng.normal(size=60)
    result = fit_one_hot_ridge(
        spark.createDataFrame(pdf), ["x"], ["kind"], 0.01, collected_entries=0
    )
    expected = solve_ridge(
        pdf[["x"]], pd.get_dummies(pdf[["kind"]], dtype=float), pdf[TARGET], 0.01
    )
    assert dict(result.collect()) == pytest.approx(expected, abs=1e-4)
