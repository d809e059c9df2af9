"""Mean imputation and feature standardization jobs."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from stopcast.operators.cleaning import count_nulls
from stopcast.operators.coercion import to_numbers
from stopcast.operators.columns import cells, keep_columns, other_columns
from stopcast.operators.features import with_products
from stopcast.operators.labels import filter_labelled
from stopcast.operators.sampling import DEFAULT_SEED, holdout_side, with_holdout
from stopcast.operators.scaling import Scaler
from stopcast.schema import HELD_OUT, KEY, MODEL_FEATURES, ROW_ID, TARGET
from stopcast.sources.outputs import OutputFolder
from stopcast.sources.storage import materialize, read_json
from stopcast.sources.tables import (
    PAST_VISITS,
    PENDING_VISITS,
    RAW_VISITS,
    read_table,
    spread,
)


def impute_mean(spark: SparkSession, tables: str) -> DataFrame:
    """Impute missing features and targets with the column mean and add missing-value indicators.

    No rows are dropped. ``n_missing_features`` and ``target_missing`` let downstream steps
    distinguish observed values from imputed ones. All-null columns stay null.
    """
    columns = [*MODEL_FEATURES, TARGET]
    visits = keep_columns(
        read_table(spark, tables, PAST_VISITS), [ROW_ID, KEY, *columns]
    )
    missing_indicators = {
        "n_missing_features": count_nulls(MODEL_FEATURES),
        "target_missing": col(TARGET).isNull(),
    }
    return Scaler.fit(visits, columns).fill(
        to_numbers(visits, columns).withColumns(missing_indicators)
    )


def standardize(spark: SparkSession, tables: str) -> DataFrame:
    """Mean-impute and standardize the six model features over all past visits.

    This makes effects comparable across features. Uses the population standard deviation after
    imputation. Imputed values and constant features become 0.
    """
    visits = keep_columns(
        read_table(spark, tables, PAST_VISITS), [ROW_ID, KEY, *MODEL_FEATURES]
    )
    return Scaler.fit(visits, MODEL_FEATURES).standardize(visits)


def scale_new_visits(
    spark: SparkSession, tables: str, output_dir: str | None = None
) -> DataFrame:
    """Fit a scaler on past visits, save it as ``scaler.json``, and apply it to new visits.

    New visits are excluded from the fit because inference must use the same scale as training.
    """
    scaler = Scaler.fit(read_table(spark, tables, PAST_VISITS), MODEL_FEATURES)
    path = OutputFolder(spark, output_dir).write_json("scaler", scaler.to_dict())
    return apply_saved_scaler(spark, tables, path)


def apply_saved_scaler(spark: SparkSession, tables: str, scaler_file: str) -> DataFrame:
    """Standardize new visits with a saved scaler, without reading past visits."""
    scaler = Scaler.from_dict(read_json(spark, scaler_file))
    visits = read_table(spark, tables, PENDING_VISITS)
    return scaler.standardize(keep_columns(visits, [ROW_ID, KEY, *scaler.stats]))


def holdout_train_scaled(
    spark: SparkSession, tables: str, seed: int = DEFAULT_SEED
) -> DataFrame:
    """Split and standardize visits, fitting the scaler on training rows only to avoid leakage.

    Returns one row per labelled visit with its target, ``side`` and six z-scores. The ``test``
    split holds 20 percent of the rows.
    """
    visits = with_holdout(filter_labelled(read_table(spark, tables, PAST_VISITS)), seed)
    scaler = Scaler.fit(visits.filter(~col(HELD_OUT)), MODEL_FEATURES)
    return scaler.standardize(
        visits.select(ROW_ID, TARGET, holdout_side(), *MODEL_FEATURES)
    )


def numeric_feature_matrix(
    spark: SparkSession, tables: str, output_dir: str | None = None
) -> DataFrame:
    """Standardize every raw visit column with a numeric value, plus the two interaction features.

    The feature set depends on the data, so the result is in long format, with one row per visit and
    feature. The ``numeric_features`` CSV output is in wide format, with one column per feature.
    """
    raw_df = spread(read_table(spark, tables, RAW_VISITS)).drop(KEY, TARGET)
    numeric_df = materialize(
        with_products(to_numbers(raw_df, other_columns(raw_df, [ROW_ID])))
    )
    candidates = other_columns(numeric_df, [ROW_ID])
    scaler = Scaler.fit(numeric_df, candidates)
    features = scaler.non_empty(candidates)
    matrix = keep_columns(
        scaler.only(features).standardize(numeric_df), [ROW_ID, *features]
    )
    OutputFolder(spark, output_dir).write_csv("numeric_features", matrix)
    return cells(matrix, features, keep=[ROW_ID]).toDF(ROW_ID, "feature", "z_score")
