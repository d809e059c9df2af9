"""Ridge regression on a wide one-hot matrix, fitted in two scans.

Each row has only a few non-zero terms, so the normal equations are sparse, with one entry per pair
of co-occurring terms. Spark aggregates the rows by combination of category levels and sums those
aggregates into matrix entries. The system is solved with the conjugate gradient method, and its
size depends on the number of lines and stations, not the number of visits.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator, Sequence
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql.functions import col, expr

from stopcast.cluster import limit_partitions
from stopcast.functions.sql_text import quoted
from stopcast.models.base import NO_TRAINING_ROWS_MESSAGE
from stopcast.operators.one_hot import Vocabulary, position_column
from stopcast.operators.scaling import Scaler
from stopcast.schema import TARGET
from stopcast.sources.storage import materialize
from stopcast.sources.tables import create_local_table
from stopcast.validation import InputError

# Systems with up to this many entries are collected to the driver. Larger ones stay distributed,
# and each solver iteration scans the entries.
MAX_COLLECTED_ENTRIES = 2_000_000
# The solver keeps vectors with one element per term in memory and broadcasts them.
MAX_TERMS = 10_000_000

# Maximum distance of the coefficients from the optimum, and the solver's iteration limit.
_TOLERANCE = 1e-5
_MAX_ITERATIONS = 20_000
# A residual below this fraction of the right-hand side is floating-point rounding error.
_ROUNDING_TOLERANCE = 1e-14
_ONE = "1D"


def _sum_products_by_levels(
    df: DataFrame, categorical_cols: Sequence[str], dense_terms: Sequence[str]
) -> DataFrame:
    """Compute ``products``, the dense terms' Gram matrix, per combination of category levels."""
    row_exprs = (
        ", ".join(f"sum({min(a, b)} * {max(a, b)})" for b in dense_terms)
        for a in dense_terms
    )
    products = ", ".join(f"array({row_expr})" for row_expr in row_exprs)
    return df.groupBy(*map(quoted, categorical_cols)).agg(
        expr(f"array({products}) AS products")
    )


def _build_normal_equations(
    sums: DataFrame, dense_terms: Sequence[str], vocabulary: Vocabulary
) -> DataFrame:
    """Return Gram matrix entries ``(i, j, total)`` for i <= j. Indicator terms come first."""
    # An indicator is always 1 within its group, so its products equal those of the intercept.
    terms = [
        (quoted(position_column(name)), dense_terms.index(_ONE))
        for name in vocabulary.blocks
    ]
    terms += enumerate(range(len(dense_terms)), vocabulary.width)
    term_structs = ", ".join(
        f"named_struct('term', {term}, 'line', {idx})" for term, idx in terms
    )
    return (
        vocabulary.locate(sums)
        .selectExpr("*", f"inline(array({term_structs})) AS (_i, _line_i)")
        .selectExpr("*", f"inline(array({term_structs})) AS (_j, _line_j)")
        .filter("_i <= _j")
        .groupBy(col("_i").alias("i"), col("_j").alias("j"))
        .agg(expr("sum(products[_line_i][_line_j]) AS total"))
    )


def _symmetric_matvec(
    entries: pa.Table | pa.RecordBatch, vector: np.ndarray
) -> np.ndarray:
    """Multiply a symmetric matrix by ``vector``, given all or part of its upper triangle."""
    i, j, total = (column.to_numpy() for column in entries.columns)
    upper = np.bincount(i, total * vector[j], len(vector))
    return upper + np.bincount(j, total * vector[i] * (i != j), len(vector))


def _matvec_batches(vector: Broadcast, batches) -> Iterator[pa.RecordBatch]:
    product = sum(
        (_symmetric_matvec(batch, vector.value) for batch in batches), np.zeros(1)
    )
    yield pa.record_batch({"i": product.nonzero()[0], "x": product[product != 0]})


def _distributed_matvec(entries: DataFrame, vector: np.ndarray) -> np.ndarray:
    vector_bc = entries.sparkSession.sparkContext.broadcast(vector)
    partials = limit_partitions(entries).mapInArrow(
        partial(_matvec_batches, vector_bc), "i long, x double"
    )
    i, x = (
        column.to_numpy() for column in partials.groupBy("i").sum("x").toArrow().columns
    )
    vector_bc.destroy()
    return np.bincount(i, x, len(vector))


def _solve_conjugate_gradient(
    matvec: Callable[[np.ndarray], np.ndarray],
    right_side: np.ndarray,
    diagonal: np.ndarray,
    small_residual: float,
) -> np.ndarray:
    solution = np.zeros_like(right_side)
    residual = right_side
    direction = preconditioned = residual / diagonal
    rounding_floor = _ROUNDING_TOLERANCE * np.linalg.norm(right_side)
    for _ in range(_MAX_ITERATIONS):
        if np.linalg.norm(residual) <= max(small_residual, rounding_floor):
            return solution
        product = matvec(direction)
        residual_dot = residual @ preconditioned
        step_size = residual_dot / (direction @ product)
        solution = solution + step_size * direction
        residual = residual - step_size * product
        preconditioned = residual / diagonal
        direction = (
            preconditioned + (residual @ preconditioned) / residual_dot * direction
        )
    raise ArithmeticError("the ridge fit does not converge; use a larger penalty")


def fit_one_hot_ridge(
    df: DataFrame,
    numeric_cols: Sequence[str],
    categorical_cols: Sequence[str],
    penalty: float,
    collected_entries: int = MAX_COLLECTED_ENTRIES,
) -> DataFrame:
    """Return ``(term, coefficient)`` rows for z-scored numerics, unscaled indicators and intercept.

    The fit minimizes the mean squared error plus ``penalty`` times the sum of squared coefficients,
    excluding the intercept. ``df`` must have no missing values and be cheap to scan.
    """
    scaler = Scaler.fit(df, [*numeric_cols, TARGET])
    target_stats = scaler.stats[TARGET]
    if not target_stats.n_values:
        raise InputError(NO_TRAINING_ROWS_MESSAGE)
    # Term order: indicators, numeric features, intercept, target.
    dense_terms = [*map(quoted, numeric_cols), _ONE, TARGET]
    sums = materialize(
        _sum_products_by_levels(scaler.standardize(df), categorical_cols, dense_terms)
    )
    vocabulary = Vocabulary.fit(sums, categorical_cols)
    if vocabulary.width > MAX_TERMS:
        raise InputError(
            f"{vocabulary.width} levels are too many to give each its own effect"
        )

    n_terms = vocabulary.width + len(numeric_cols) + 1
    entries = materialize(_build_normal_equations(sums, dense_terms, vocabulary))
    if entries.count() <= collected_entries:
        matvec = partial(_symmetric_matvec, entries.toArrow().combine_chunks())
    else:
        matvec = partial(_distributed_matvec, entries)

    penalties = np.append(np.full(n_terms - 1, penalty * target_stats.n_rows), 0)
    solution = target_stats.deviation * _solve_conjugate_gradient(
        lambda vector: matvec(np.append(vector, 0))[:-1] + penalties * vector,
        right_side=matvec(np.append(np.zeros(n_terms), 1))[:-1],
        diagonal=_symmetric_matvec(
            entries.filter("i = j").toArrow(), np.ones(n_terms + 1)
        )[:-1]
        + penalties,
        small_residual=_TOLERANCE * penalties[0] / target_stats.deviation,
    )

    spark, (*coefficients, offset) = df.sparkSession, solution.tolist()
    dense_coefficients = [*coefficients[vocabulary.width :], target_stats.mean + offset]
    dense_rows = zip([*numeric_cols, "intercept"], dense_coefficients, strict=True)
    indexed_df = create_local_table(
        spark, enumerate(coefficients), "feature_index int, coefficient double"
    )
    return create_local_table(
        spark, dense_rows, "term string, coefficient double"
    ).union(
        vocabulary.table.join(indexed_df, "feature_index").select(
            "feature", "coefficient"
        )
    )
