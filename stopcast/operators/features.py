"""Feature engineering for visits."""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from itertools import combinations

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from stopcast.functions.numbers import flag_bit, safe_multiply
from stopcast.functions.times import clock_hour, is_clock_time
from stopcast.operators.cleaning import (
    drop_duplicate_rows,
    drop_incomplete,
    nullify_non_finite,
)
from stopcast.operators.coercion import to_numbers
from stopcast.operators.columns import drop_columns, keep_columns, other_columns
from stopcast.operators.one_hot import Vocabulary, indicator_names
from stopcast.schema import CATEGORY_COLUMNS, IDENTIFIER_COLUMNS, PRODUCTS, TARGET
from stopcast.sources.outputs import OutputFolder
from stopcast.validation import require_columns

HOUR_TERMS = ("arrival_hour", "arrival_hour_2", "arrival_hour_3")


def with_products(
    table: DataFrame, products: Mapping[str, tuple[str, str]] = PRODUCTS
) -> DataFrame:
    """Add interaction features as products of column pairs, casting the inputs to double."""
    input_columns = list(
        dict.fromkeys(column for pair in products.values() for column in pair)
    )
    return to_numbers(table, input_columns).withColumns(
        {name: safe_multiply(*pair) for name, pair in products.items()}
    )


def pairwise_products(features: Sequence[str]) -> dict[str, tuple[str, str]]:
    """Return all pairs of distinct features in input order, keyed by their space-joined names."""
    return {" ".join(pair): pair for pair in combinations(features, 2)}


def with_arrival_features(visits: DataFrame) -> DataFrame:
    """Add the arrival hour with its square and cube, and encode the estimate flag as 1 or 0."""
    require_columns(visits, ["arrival_time", "arrival_is_estimated"])
    return visits.withColumn("arrival_hour", clock_hour("arrival_time")).withColumns(
        {
            "arrival_hour_2": expr("arrival_hour * arrival_hour"),
            "arrival_hour_3": expr("arrival_hour * arrival_hour * arrival_hour"),
            "arrival_is_estimated": flag_bit(visits.schema["arrival_is_estimated"]),
        }
    )


def drop_invalid_times(visits: DataFrame) -> DataFrame:
    """Drop visits whose ``arrival_time`` is not a valid time of day."""
    require_columns(visits, ["arrival_time"])
    return visits.filter(is_clock_time("arrival_time"))


def training_rows(visits: DataFrame) -> DataFrame:
    """Return complete, deduplicated visits with a valid arrival time for training."""
    return drop_duplicate_rows(drop_invalid_times(drop_incomplete(visits)))


def training_vocabulary(
    visits: DataFrame, output: OutputFolder | None = None
) -> Vocabulary:
    """Fit the category vocabulary on complete visits, including those with invalid times."""
    return Vocabulary.fit(drop_incomplete(visits), CATEGORY_COLUMNS, output)


def encode_visits(visits: DataFrame, vocabulary: Vocabulary | None = None) -> DataFrame:
    """Encode visits as model features, keeping every row.

    Drops identifiers, encodes categories as ``indicators`` and replaces the arrival time with
    polynomial hour terms. If a vocabulary is given, only its levels are encoded and ``active``
    holds their indices. The target column, if present, is placed last.
    """
    require_columns(visits, [*IDENTIFIER_COLUMNS, *CATEGORY_COLUMNS])
    if vocabulary is None:
        encoded_df = visits.withColumn("indicators", indicator_names(CATEGORY_COLUMNS))
    else:
        encoded_df = vocabulary.encode(visits)
    features_df = drop_columns(
        with_arrival_features(nullify_non_finite(encoded_df)),
        [*IDENTIFIER_COLUMNS, *CATEGORY_COLUMNS, "arrival_time"],
    )
    if TARGET not in features_df.columns:
        return features_df
    return keep_columns(features_df, [*other_columns(features_df, [TARGET]), TARGET])
