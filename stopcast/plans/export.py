"""Jobs that export flat training and test matrices for tools outside Spark."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr, lit, struct, trim, when

from stopcast.cluster import map_concurrently
from stopcast.functions.numbers import parse_decimal
from stopcast.functions.times import is_clock_time, strip_date_prefix
from stopcast.operators.cleaning import count_nulls, drop_incomplete
from stopcast.operators.coercion import apply_types
from stopcast.operators.features import (
    encode_visits,
    training_rows,
    training_vocabulary,
)
from stopcast.operators.one_hot import Vocabulary
from stopcast.plans.splits import EXPERIMENT_SEED, with_experiment_split
from stopcast.schema import (
    CATEGORY_COLUMNS,
    KEY,
    ROW_ID,
    TARGET,
    VISIT_COLUMNS,
    VISIT_TYPES,
)
from stopcast.sources.deliveries import profile_file_structure, read_records
from stopcast.sources.inputs import RECORD_ID, load_files, load_typed_visits
from stopcast.sources.matrices import write_matrix
from stopcast.sources.outputs import OutputFolder
from stopcast.sources.storage import Scratch, materialize
from stopcast.sources.tables import PAST_VISITS
from stopcast.validation import InputError, require_rows

_NUMBERS = [
    name for name, dtype in VISIT_TYPES.items() if dtype in ("bigint", "double")
]
_EXPORTED_NAMES = {
    "arrival_hour_2": "arrival_hour^2",
    "arrival_hour_3": "arrival_hour^3",
}


def _export_matrix(features_df: DataFrame, vocabulary: Vocabulary, path: str) -> int:
    renamed_df = features_df.withColumnsRenamed(_EXPORTED_NAMES)
    return write_matrix(renamed_df, vocabulary.feature_names, path)


def export_training_set(
    spark: SparkSession,
    source: str,
    output_dir: str | None = None,
    seed: int = EXPERIMENT_SEED,
    encoding: str = "cp1252",
) -> DataFrame:
    """Sample the visits and export the train and test splits as flat feature matrices.

    ``train_X`` contains the cleaned training split and ``test_X`` the full test split, with the
    same columns. Both exclude IDs and the target. Returns each visit's ``role`` in the export.
    ``source`` may also be a Parquet table or a CSV file with a header.
    """
    visits_df = load_typed_visits(spark, source, PAST_VISITS, encoding=encoding)
    require_rows(visits_df)
    split_df = with_experiment_split(visits_df, seed)
    sample_df = materialize(split_df.filter("side != 'unsampled'"))
    train_df = sample_df.filter("side = 'train'")
    test_df = sample_df.filter("side = 'test'")

    output = OutputFolder(spark, output_dir)
    vocabulary = training_vocabulary(train_df, output)
    encoded_df = materialize(
        encode_visits(training_rows(train_df).union(test_df), vocabulary)
    )

    def export_split(split_name: str) -> int:
        features_df = encoded_df.filter(col("side") == split_name).drop(
            ROW_ID, TARGET, "side"
        )
        return _export_matrix(features_df, vocabulary, output.path(f"{split_name}_X"))

    n_columns, _ = map_concurrently(spark, export_split, ["train", "test"])
    joined_df = train_df.select(ROW_ID).join(
        encoded_df.filter("side = 'train'"), ROW_ID, "left"
    )
    role = expr("if(side IS NULL, 'dropped', 'exported') AS role")
    non_train_df = split_df.filter("side != 'train'").selectExpr(ROW_ID, "side AS role")
    return (
        joined_df.select(ROW_ID, role, "arrival_hour", "indicators")
        .unionByName(non_train_df, allowMissingColumns=True)
        .withColumn("export_width", lit(n_columns))
    )


def _with_roles(df: DataFrame) -> DataFrame:
    """Add a ``role`` column and strip any date prefix from ``arrival_time``."""
    grouped = drop_incomplete(df).groupBy(*VISIT_COLUMNS)
    first_ids_df = grouped.agg(F.min(struct(*RECORD_ID)).alias("id")).selectExpr(
        "id.*", "true AS first"
    )
    role = (
        when(col(TARGET).isNull(), "test")
        .when(count_nulls(VISIT_COLUMNS) > 0, "incomplete")
        .when(col("first").isNull(), "repeated")
        .when(~is_clock_time("arrival_time"), "bad_time")
        .otherwise("train")
    )
    flagged_df = df.join(first_ids_df, list(RECORD_ID), "left")
    normalized_df = flagged_df.withColumn(
        "arrival_time", strip_date_prefix("arrival_time")
    )
    return normalized_df.withColumn("role", role).drop("first")


def prepare_deliveries(
    spark: SparkSession,
    source: str,
    output_dir: str | None = None,
    vocabulary_dir: str | None = None,
) -> DataFrame:
    """Convert delivered CSV files into aligned train (labelled) and test (unlabelled) matrices.

    Returns one row per record that fits its header. ``role`` is ``test`` if the target is null,
    otherwise ``incomplete``, ``repeated``, ``bad_time`` or ``train``. Arrival times may have a date
    prefix. Deduplication and category levels use the raw string values.

    ``train`` contains the features and the target; ``test`` contains the key and the same features.
    The levels are saved as ``vocabulary``; pass its path as ``vocabulary_dir`` to encode other
    files consistently.
    """
    files_df = load_files(spark, source)
    output = OutputFolder(spark, output_dir)
    raw_df = apply_types(
        read_records(files_df, VISIT_COLUMNS), dict.fromkeys(VISIT_COLUMNS, "string")
    )
    valid_number_exprs = {
        name: when(parse_decimal(name).isNotNull(), col(name)) for name in _NUMBERS
    }
    with Scratch(spark) as scratch:
        records_df = scratch.keep(raw_df.withColumns(valid_number_exprs))
        if (
            records_df.isEmpty()
            and profile_file_structure(files_df).filter("n_records > 0").isEmpty()
        ):
            raise InputError(
                "the input is empty: no delivered file holds a data record"
            )
        if vocabulary_dir:
            vocabulary = Vocabulary.load(spark, vocabulary_dir)
        else:
            complete_df = drop_incomplete(records_df)
            vocabulary = Vocabulary.fit(complete_df, CATEGORY_COLUMNS, output, _NUMBERS)
        trim_exprs = {
            name: trim(name) for name in _NUMBERS if name not in CATEGORY_COLUMNS
        }
        visits_df = _with_roles(records_df).withColumns({**trim_exprs, "key": col(KEY)})
        encoded_df = materialize(encode_visits(visits_df, vocabulary))

    feature_cols = encoded_df.drop(*RECORD_ID, "role", "key", TARGET).columns
    train_df = encoded_df.filter("role = 'train'").select(*feature_cols, TARGET)
    test_df = encoded_df.filter("role = 'test'").select(
        col("key").alias(KEY), *feature_cols
    )
    _export_matrix(train_df, vocabulary, output.path("train"))
    _export_matrix(test_df, vocabulary, output.path("test"))
    indicators_expr = "if(role IN ('train', 'test'), indicators, NULL) AS indicators"
    return encoded_df.selectExpr(*RECORD_ID, "role", "arrival_hour", indicators_expr)
