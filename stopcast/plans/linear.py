"""Jobs that analyze boardings with linear regression models."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from stopcast.functions.times import clock_hour
from stopcast.models.curves import fit_polynomials
from stopcast.models.linear import LeastSquares, fit_ols_coefficients
from stopcast.models.ridge import fit_one_hot_ridge
from stopcast.operators.coercion import to_numbers
from stopcast.operators.features import (
    HOUR_TERMS,
    drop_invalid_times,
    pairwise_products,
    training_rows,
    with_arrival_features,
    with_products,
)
from stopcast.operators.labels import filter_labelled
from stopcast.operators.scaling import Scaler
from stopcast.schema import CATEGORY_COLUMNS, MODEL_FEATURES, TARGET
from stopcast.sources.inputs import load_visits
from stopcast.sources.outputs import OutputFolder
from stopcast.sources.storage import materialize
from stopcast.sources.tables import PAST_VISITS, read_table, create_local_table


def linear_coefficients(spark: SparkSession, tables: str) -> DataFrame:
    """Return the signed change in boardings per standard deviation of each of the six features.

    Fits the least-squares baseline used by the forecast and evaluation jobs. Returns one row per
    feature, plus an ``intercept`` row equal to the mean boardings.
    """
    model = LeastSquares().fit(read_table(spark, tables, PAST_VISITS), MODEL_FEATURES)
    terms = [*model.coefficients.items(), ("intercept", model.intercept)]
    return create_local_table(spark, terms, "term string, coefficient double")


def rank_interactions(
    spark: SparkSession, source: str, output_dir: str | None = None, top: int = 10
) -> DataFrame:
    """Rank the six standardized features and their pairwise interactions by absolute coefficient.

    All 21 terms are fitted jointly by least squares. A large coefficient on a product term
    indicates that its two features interact. Returns the ``top`` terms with signed coefficients.

    Also writes the ranking to ``interaction_ranking.csv``. ``source`` may be the tables directory,
    a Parquet table or CSV with a header row.
    """
    visits = filter_labelled(
        to_numbers(load_visits(spark, source, PAST_VISITS), [TARGET])
    )
    interactions = pairwise_products(MODEL_FEATURES)
    features_df = with_products(
        Scaler.fit(visits, MODEL_FEATURES).standardize(visits), interactions
    )
    coefs = fit_ols_coefficients(features_df, [*MODEL_FEATURES, *interactions], TARGET)

    terms = [
        (index, name, coef, abs(coef))
        for index, (name, coef) in enumerate(coefs.items())
    ]
    ranking = sorted(terms, key=lambda term: term[-1], reverse=True)[:top]
    header = ["term_index", "Feature", "Coefficient", "Importance"]
    OutputFolder(spark, output_dir).report("interaction_ranking", header, ranking)
    return create_local_table(
        spark,
        [(*term, rank) for rank, term in enumerate(ranking, 1)],
        "term_index int, feature string, coefficient double, importance double, rank int",
    )


def one_hot_regression(
    spark: SparkSession, tables: str, penalty: float = 0.0001
) -> DataFrame:
    """Fit a ridge regression on the prepared training data with one-hot encoded categories.

    Returns one row per category level, standardized numeric feature and hour term, plus the
    ``intercept``.

    Each column's indicators sum to one, so a small ridge penalty is needed for a unique solution.
    """
    numeric_cols = [*MODEL_FEATURES, *HOUR_TERMS]
    features_df = with_arrival_features(
        training_rows(read_table(spark, tables, PAST_VISITS))
    )
    train_df = materialize(features_df.select(*numeric_cols, *CATEGORY_COLUMNS, TARGET))
    return fit_one_hot_ridge(train_df, numeric_cols, CATEGORY_COLUMNS, penalty)


def hour_curve_by_cluster(spark: SparkSession, tables: str) -> DataFrame:
    """Fit boardings as a cubic in arrival hour per cluster, and compare with the hourly means.

    Returns one row per cluster and hour with labelled visits. A gap between ``fitted_up`` and
    ``mean_up`` shows where the polynomial underfits the cluster's daily pattern.
    """
    visits = drop_invalid_times(filter_labelled(read_table(spark, tables, PAST_VISITS)))
    visits_with_hour = visits.withColumn("arrival_hour", clock_hour("arrival_time"))
    curves = fit_polynomials(
        visits_with_hour, "arrival_hour", TARGET, by=["cluster"], degree=3
    )
    return curves.toDF("cluster", "arrival_hour", "n_visits", "mean_up", "fitted_up")
