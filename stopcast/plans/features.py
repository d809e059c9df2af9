"""Feature engineering jobs: interaction terms, polynomial hour features and one-hot encoding."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import count, lit

from stopcast.functions.times import clock_text
from stopcast.operators.columns import keep_columns, levels
from stopcast.operators.features import (
    HOUR_TERMS,
    drop_invalid_times,
    encode_visits,
    pairwise_products,
    training_rows,
    training_vocabulary,
    with_arrival_features,
    with_products,
)
from stopcast.operators.one_hot import Vocabulary
from stopcast.schema import (
    CATEGORY_COLUMNS,
    KEY,
    MODEL_FEATURES,
    PRODUCTS,
    ROW_ID,
    UNLABELLED_COLUMNS,
)
from stopcast.sources.inputs import load_typed_visits
from stopcast.sources.outputs import OutputFolder
from stopcast.sources.tables import (
    PAST_VISITS,
    PENDING_VISITS,
    RAW_VISITS,
    has_table,
    read_table,
)
from stopcast.validation import InputError, require_rows


def product_features(spark: SparkSession, tables: str) -> DataFrame:
    """Compute the two interaction features used by the all-numeric models.

    ``latitude_longitude`` lets a tree make diagonal geographic splits. ``arrival_station_product``
    is the station index if the arrival was estimated, otherwise 0. A product is null if either
    input is missing.
    """
    return with_products(read_table(spark, tables, PAST_VISITS)).select(
        ROW_ID, KEY, *PRODUCTS
    )


def pairwise_interactions(spark: SparkSession, tables: str) -> DataFrame:
    """Expand the six model features into 21 terms: the originals, then all pairwise products.

    The products let a linear model capture feature interactions. Terms are indexed as in
    ``rank_interactions``, but are not imputed or scaled. Squared terms are excluded.
    """
    products = pairwise_products(MODEL_FEATURES)
    terms = [*MODEL_FEATURES, *products]
    expanded_df = with_products(read_table(spark, tables, PAST_VISITS), products)
    output_cols = (f"term_{index}" for index in range(len(terms)))
    return keep_columns(expanded_df, [ROW_ID, *terms]).toDF(ROW_ID, *output_cols)


def arrival_hour_features(spark: SparkSession, tables: str) -> DataFrame:
    """Derive polynomial hour features and a 0/1 estimated-arrival flag for every raw visit.

    The squared and cubed terms let a linear model capture rush-hour peaks. The hour terms and the
    normalized ``arrival_clock`` are null for invalid times. The flag is 0 unless it parses as true.
    """
    return with_arrival_features(read_table(spark, tables, RAW_VISITS)).select(
        ROW_ID,
        clock_text("arrival_time").alias("arrival_clock"),
        *HOUR_TERMS,
        "arrival_is_estimated",
    )


def one_hot_vocabulary(
    spark: SparkSession, tables: str, output_dir: str | None = None
) -> DataFrame:
    """Index every level of the six categorical columns and save the result as ``vocabulary``.

    There is no minimum frequency; ``n_rows`` is each level's row count. Other tables are encoded
    with the saved vocabulary to keep feature indices consistent.
    """
    visits_df = read_table(spark, tables, PAST_VISITS)
    return Vocabulary.fit(
        visits_df, CATEGORY_COLUMNS, OutputFolder(spark, output_dir)
    ).table


def one_hot_sparse(spark: SparkSession, tables: str) -> DataFrame:
    """Encode each visit's categorical columns as the active indices of a sparse one-hot vector.

    With thousands of stations, storing up to six ``active`` indices takes far less space than
    ``width`` dense columns. The indices match ``one_hot_vocabulary``.
    """
    visits_df = read_table(spark, tables, PAST_VISITS)
    vocabulary = Vocabulary.fit(visits_df, CATEGORY_COLUMNS)
    return vocabulary.encode(visits_df).selectExpr(
        ROW_ID, f"{vocabulary.width} AS width", "active"
    )


def unseen_levels(spark: SparkSession, tables: str) -> DataFrame:
    """Find category levels, such as lines or stations, in pending visits but not in past visits.

    A one-hot model has no features for these levels, so they signal that it needs retraining.
    Returns one row per level with its pending visit count and earliest report time.
    """
    known_df = levels(
        read_table(spark, tables, PAST_VISITS), CATEGORY_COLUMNS
    ).distinct()
    return (
        levels(
            read_table(spark, tables, PENDING_VISITS),
            CATEGORY_COLUMNS,
            keep=["reported_at"],
        )
        .groupBy(*known_df.columns)
        .agg(
            count("*").alias("n_rows"), F.min("reported_at").alias("first_reported_at")
        )
        # An anti join would be pushed below the aggregation, where frequent levels cause data skew.
        .join(known_df.withColumn("known", lit(True)), known_df.columns, "left")
        .filter("known IS NULL")
        .drop("known")
    )


def prepare_features(spark: SparkSession, source: str) -> DataFrame:
    """Build model features for every visit with a valid arrival time.

    Drops identifiers, encodes the six categorical columns as ``indicators`` (the active one-hot
    column names), and replaces the arrival time with its hour, hour squared and hour cubed.
    Duplicates and rows with missing values are kept.
    """
    return encode_visits(
        drop_invalid_times(load_typed_visits(spark, source, PAST_VISITS))
    )


def prepare_train(
    spark: SparkSession, source: str, output_dir: str | None = None
) -> DataFrame:
    """Build the training table from complete, deduplicated visits with a valid arrival time.

    The schema matches ``prepare_features``. Rows with a missing value in any column are dropped,
    and deduplication keeps the first occurrence.

    Category levels are saved as ``vocabulary`` so other tables can be encoded consistently.
    """
    visits_df = load_typed_visits(spark, source, PAST_VISITS)
    require_rows(visits_df)
    training_vocabulary(visits_df, OutputFolder(spark, output_dir))
    return encode_visits(training_rows(visits_df))


def prepare_test(
    spark: SparkSession, source: str, vocabulary_dir: str | None = None
) -> DataFrame:
    """Encode pending visits with the same feature columns as the training table.

    Every visit needs a prediction, so no rows are dropped: invalid times produce null hour terms,
    and unseen levels set no indicator.

    Loads the vocabulary saved by ``prepare_train`` from ``vocabulary_dir`` if given, otherwise fits
    it on past visits.
    """
    if vocabulary_dir:
        vocabulary = Vocabulary.load(spark, vocabulary_dir)
    elif has_table(spark, source, PAST_VISITS):
        vocabulary = training_vocabulary(read_table(spark, source, PAST_VISITS))
    else:
        raise InputError(
            "without past visits, the levels must be given as vocabulary_dir"
        )
    visits_df = load_typed_visits(spark, source, PENDING_VISITS, UNLABELLED_COLUMNS)
    return encode_visits(visits_df, vocabulary).drop("active")
