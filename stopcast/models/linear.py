"""Ordinary least squares via the normal equations: two scans, then one equation per feature."""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from dataclasses import dataclass

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from stopcast.functions.sql_text import column_array, double, quoted
from stopcast.models.base import NO_TRAINING_ROWS_MESSAGE
from stopcast.operators.columns import keep_columns
from stopcast.operators.labels import filter_labelled
from stopcast.operators.scaling import Scaler
from stopcast.schema import RAW_PREDICTION, TARGET
from stopcast.validation import InputError

# Directions whose relative variance is below this threshold are treated as exactly collinear.
_SINGULARITY_TOLERANCE = 1e-12


@dataclass(frozen=True)
class LinearModel:
    """A linear model on z-scored features, with the target mean as its intercept."""

    scaler: Scaler
    coefficients: Mapping[str, float]
    intercept: float

    @property
    def slopes(self) -> dict[str, float]:
        """The coefficients in each feature's original units."""
        stats = self.scaler.stats
        return {
            name: coef / stats[name].deviation
            for name, coef in self.coefficients.items()
        }

    def transform(self, df: DataFrame, output_col: str = RAW_PREDICTION) -> DataFrame:
        """Add the unrounded prediction."""
        z_scores = self.scaler.z_scores(df)
        terms = (
            z_scores[name] * coef for name, coef in self.coefficients.items() if coef
        )
        return df.withColumn(output_col, sum(terms, expr(double(self.intercept))))

    def to_dict(self) -> dict:
        """Return the model as a JSON-serializable dict."""
        return {**vars(self), "scaler": self.scaler.to_dict()}

    @classmethod
    def from_dict(cls, data: Mapping) -> LinearModel:
        """Rebuild a model from the output of ``to_dict``."""
        return cls(**{**data, "scaler": Scaler.from_dict(data["scaler"])})


class LeastSquares:
    """Ordinary least squares with an intercept and no regularization.

    Constant and entirely missing features get coefficient 0. Collinear features share their
    effect. With no features, the model predicts the target mean.
    """

    def fit(
        self, df: DataFrame, features: Sequence[str], target: str = TARGET
    ) -> LinearModel:
        """Fit the model on the labelled rows."""
        df = keep_columns(filter_labelled(df, target), [*features, target])
        scaler = Scaler.fit(df, df.columns)
        target_stats = scaler.stats[target]
        if not target_stats.n_rows:
            raise InputError(NO_TRAINING_ROWS_MESSAGE)
        slopes = (
            fit_ols_coefficients(scaler.standardize(df), features, target)
            if features
            else {}
        )
        coefficients = {
            name: slope * target_stats.deviation for name, slope in slopes.items()
        }
        return LinearModel(scaler.only(features), coefficients, target_stats.mean)


def fit_ols_coefficients(
    df: DataFrame, terms: Sequence[str], target: str
) -> dict[str, float]:
    """Fit OLS with an intercept in a single scan and return each term's coefficient.

    No values may be missing, and terms must be roughly zero-centred, like z-scores and their products.
    """
    gram = _compute_gram_matrix(
        df.selectExpr("1D AS _one", *map(quoted, [*terms, target]))
    )
    if not len(gram):
        raise InputError(NO_TRAINING_ROWS_MESSAGE)
    n_rows = gram[0, 0]
    totals = gram[0, 1:]
    products = gram[1:, 1:]
    centred = products - np.outer(totals, totals) / n_rows
    active = np.flatnonzero(
        (centred.diagonal() > _SINGULARITY_TOLERANCE * products.diagonal())[:-1]
    )
    scales = np.sqrt(centred.diagonal()[active])
    slopes = np.zeros(len(terms))
    correlation = centred[np.ix_(active, active)] / np.outer(scales, scales)
    slopes[active] = (
        np.linalg.lstsq(
            correlation, centred[active, -1] / scales, _SINGULARITY_TOLERANCE
        )[0]
        / scales
    )
    return dict(zip(terms, slopes.tolist(), strict=True))


def _compute_gram_matrix(df: DataFrame) -> np.ndarray:
    """Compute the Gram matrix of all columns, aggregating with one group per matrix row."""
    gram_df = (
        df.selectExpr(
            "*", f"posexplode({column_array(df.columns)}) AS (_line, _factor)"
        )
        .groupBy("_line")
        .agg(*(expr(f"sum(_factor * {quoted(name)})") for name in df.columns))
    )
    return np.array([row[1:] for row in sorted(gram_df.collect())])
