"""End-to-end jobs that produce holdout predictions, error metrics and feature importances.

``source`` is the tables directory, a single Parquet table, or a CSV file or directory with header
rows. Imputation, scaling and feature selection are fitted on all rows before the train/test split,
so they do not depend on which rows are held out. Reruns overwrite the outputs in ``output_dir``.

Jobs that infer features from the data take two more options. ``exclude`` lists columns that must
not be used as features, such as numeric IDs. ``missing_target`` controls how unlabelled visits are
handled: ``mean`` imputes the mean target for both training and evaluation; ``drop`` removes them.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql.functions import col, lit

from stopcast.cluster import map_concurrently
from stopcast.models import presets
from stopcast.models.base import NO_TRAINING_ROWS_MESSAGE, Learner
from stopcast.models.forest import RandomForest
from stopcast.models.holdout import HoldoutResult, run_holdout
from stopcast.operators.coercion import to_floats, to_numbers
from stopcast.operators.columns import (
    as_text,
    drop_columns,
    keep_columns,
    other_columns,
)
from stopcast.operators.correlation import (
    SELECTION_THRESHOLD,
    Correlation,
    correlate_all,
)
from stopcast.operators.features import with_products
from stopcast.operators.labels import filter_labelled
from stopcast.operators.metrics import ErrorMetrics, best_model
from stopcast.operators.sampling import (
    DEFAULT_SEED,
    generate_seeds,
    with_nested_samples,
)
from stopcast.operators.scaling import Scaler
from stopcast.plans.splits import SAMPLE_PERCENTS
from stopcast.schema import (
    HELD_OUT,
    KEY,
    MODEL_FEATURES,
    PREDICTION,
    ROW_ID,
    TARGET,
    TEXT_COLUMNS,
)
from stopcast.sources.inputs import (
    RECORD_ID,
    read_all_records,
    delivered_name,
    load_files,
    load_visits,
)
from stopcast.sources.outputs import OutputFolder, predictions_name
from stopcast.sources.storage import materialize
from stopcast.sources.tables import PAST_VISITS, RAW_VISITS, create_local_table, spread
from stopcast.validation import InputError, require_columns

# Models to compare, in tie-breaking order.
CANDIDATE_MODELS = {
    "random_forest": presets.DEPTH10_FOREST,
    "gradient_boosting": presets.GRADIENT_BOOSTING,
    "regularized_boosting": presets.REGULARIZED_BOOSTING,
}
_ID_COLUMNS = (ROW_ID, *RECORD_ID, KEY)


def _get_candidate_features(df: DataFrame) -> list[str]:
    return other_columns(df, [*_ID_COLUMNS, TARGET])


def _to_floats_with_products(visits: DataFrame) -> DataFrame:
    """Cast all columns except the IDs and key to 32-bit floats and add interaction features."""
    require_columns(visits, [ROW_ID, KEY, TARGET])
    numeric_df = with_products(
        to_floats(spread(visits), other_columns(visits, _ID_COLUMNS))
    )
    return to_floats(
        numeric_df, [name for name, dtype in numeric_df.dtypes if dtype == "double"]
    )


def _materialize_usable_data(
    df: DataFrame, exclude: list[str] | None, missing_target: str
) -> DataFrame:
    """Apply ``exclude`` and ``missing_target``, then materialize to avoid re-parsing the input."""
    if missing_target not in ("mean", "drop"):
        raise InputError(f"missing_target must be mean or drop, not {missing_target}")
    df = drop_columns(df, exclude or [])
    return materialize(filter_labelled(df) if missing_target == "drop" else df)


def _fill_and_scale(
    df: DataFrame, candidates: Sequence[str]
) -> tuple[DataFrame, list[str]]:
    """Mean-impute the target and standardize the candidates with at least one numeric value."""
    scaler = Scaler.fit(df, [*candidates, TARGET])
    if not scaler.non_empty([TARGET]):
        raise InputError(NO_TRAINING_ROWS_MESSAGE)
    features = scaler.non_empty(candidates)
    if not features:
        raise InputError("no feature holds a number")
    return scaler.only([TARGET]).fill(scaler.only(features).standardize(df)), features


def _predict_held_out(
    learner: Learner, df: DataFrame, seed: int, id_cols: Sequence[str] = (ROW_ID,)
) -> HoldoutResult:
    scaled_df, features = _fill_and_scale(df, _get_candidate_features(df))
    return run_holdout({PREDICTION: learner}, scaled_df, features, seed, id_cols)


def _write_holdout_results(
    output: OutputFolder, holdout: HoldoutResult, seed: int, run_name: str | None = None
) -> None:
    output.write_predictions(holdout.test, run_name)
    output.report(
        "metrics",
        ["split_seed", *ErrorMetrics._fields],
        [[seed, *holdout.errors[PREDICTION]]],
    )


def _get_feature_importances(holdout: HoldoutResult) -> list[tuple[str, float]]:
    importances = holdout.models[PREDICTION].summary.importances
    return [
        (delivered_name(feature), importance) for feature, importance in importances
    ]


def predict_boardings(
    spark: SparkSession,
    source: str,
    output_dir: str | None = None,
    seed: int = DEFAULT_SEED,
    encoding: str = "cp1255",
    learner: Learner = presets.DEEP_FOREST,
) -> DataFrame:
    """Predict boardings for held-out visits using a deep random forest on six fixed features.

    This is the simplest way to measure how well boardings can be predicted. Holds out 20 percent
    of the visits. Returns one row per visit with a holdout flag and, if held out, ``predicted_up``.

    Unlabelled visits are dropped. Writes ``predicted_passengers_up`` and ``metrics.csv``.
    """
    visits = load_visits(spark, source, PAST_VISITS, encoding)
    labelled_df = filter_labelled(
        keep_columns(visits, [ROW_ID, KEY, *MODEL_FEATURES, TARGET])
    )
    holdout = _predict_held_out(learner, labelled_df, seed)
    _write_holdout_results(OutputFolder(spark, output_dir), holdout, seed)
    return holdout.all_rows()


def predict_all_numeric(
    spark: SparkSession,
    source: str,
    output_dir: str | None = None,
    seed: int = DEFAULT_SEED,
    exclude: list[str] | None = None,
    missing_target: str = "mean",
    forest: RandomForest = presets.DEPTH10_FOREST,
) -> DataFrame:
    """Predict boardings from source files of unknown encoding, using every numeric column.

    Features are inferred automatically: every column with at least one numeric value, plus the two
    interaction features. Returns one row per well-formed record, with ``predicted_up`` set for the
    20 percent holdout.

    Writes ``predicted_passengers_up_random_forest``, ``metrics.csv`` and ``importances.csv``.
    """
    records = read_all_records(load_files(spark, source))
    require_columns(records, [KEY, TARGET])
    parsed_df = with_products(to_numbers(records, other_columns(records, _ID_COLUMNS)))
    numeric_df = _materialize_usable_data(parsed_df, exclude, missing_target)
    holdout = _predict_held_out(forest, numeric_df, seed, RECORD_ID)

    output = OutputFolder(spark, output_dir)
    _write_holdout_results(output, holdout, seed, "random_forest")
    output.report(
        "importances", ["feature", "importance"], _get_feature_importances(holdout)
    )
    return holdout.all_rows()


def predict_tuned(
    spark: SparkSession,
    source: str,
    output_dir: str | None = None,
    seed: int | None = None,
    exclude: list[str] | None = None,
    missing_target: str = "mean",
    forest: RandomForest = presets.TUNED_FOREST,
) -> DataFrame:
    """Predict boardings from raw visits with the tuned random forest.

    A random split seed is generated unless ``seed`` is given. Numeric values are downcast to 32-bit
    floats; the key stays a string. Returns one row per visit with the ``split_seed`` needed to
    reproduce the run, and ``predicted_up`` set for the 20 percent holdout.

    Writes ``predicted_passengers_up_best_random_forest``, ``metrics.csv`` and ``importances.csv``.
    """
    if seed is None:
        (seed,) = generate_seeds(1)
    parsed_df = _to_floats_with_products(load_visits(spark, source, RAW_VISITS))
    holdout = _predict_held_out(
        forest, _materialize_usable_data(parsed_df, exclude, missing_target), seed
    )

    output = OutputFolder(spark, output_dir)
    _write_holdout_results(output, holdout, seed, "best_random_forest")
    output.report(
        "importances", ["feature", "importance"], _get_feature_importances(holdout)
    )
    split_seed = lit(seed).alias("split_seed")
    return holdout.all_rows().select(ROW_ID, KEY, split_seed, HELD_OUT, PREDICTION)


def _select_features(
    corr_matrix: Sequence[Row], candidates: Sequence[str], threshold: float
) -> list[str]:
    correlations = {
        col_a: Correlation(*stats)
        for col_a, col_b, *stats in corr_matrix
        if col_b == TARGET
    }
    if correlations[TARGET].value is None:
        raise InputError(
            f"{TARGET} is constant or missing, so nothing correlates with it"
        )
    selected = [name for name in candidates if correlations[name].exceeds(threshold)]
    if not selected:
        raise InputError(
            f"no feature is selected: no correlation with {TARGET} exceeds {threshold}"
        )
    return selected


def compare_models(
    spark: SparkSession,
    source: str,
    output_dir: str | None = None,
    seed: int = DEFAULT_SEED,
    threshold: float = SELECTION_THRESHOLD,
    exclude: list[str] | None = None,
    missing_target: str = "mean",
    learners: Mapping[str, Learner] = CANDIDATE_MODELS,
) -> DataFrame:
    """Select features by correlation, compare models, and export the best model's predictions.

    Compares a random forest and two boosting models by default. All models use the same split, and
    the one with the lowest mean absolute error is selected. Returns one row per visit with the
    selected ``features`` and ``best_model``; held-out visits also have each model's prediction in a
    column named after the model.

    Writes ``predicted_passengers_up_<best model>``, ``metrics.csv`` and ``correlations.csv``. If
    a previous run selected a different model, its stale prediction output is truncated.
    """
    visits = load_visits(spark, source, RAW_VISITS)
    require_columns(visits, [ROW_ID, KEY, TARGET])
    parsed_df = to_numbers(spread(visits), other_columns(visits, _ID_COLUMNS))
    numeric_df = _materialize_usable_data(parsed_df, exclude, missing_target)
    corr_matrix = sorted(
        correlate_all(numeric_df, other_columns(numeric_df, [ROW_ID])).collect()
    )
    selected = _select_features(
        corr_matrix, _get_candidate_features(numeric_df), threshold
    )
    scaled_df, features = _fill_and_scale(numeric_df, selected)
    holdout = run_holdout(learners, scaled_df, features, seed)
    best_model_name = best_model(holdout.errors)

    output = OutputFolder(spark, output_dir)
    for name in learners:
        if name == best_model_name or output.has(predictions_name(name)):
            predictions = holdout.test.filter(lit(name == best_model_name))
            output.write_predictions(predictions, name, prediction=name)
    metrics = [
        [name, *errors, name == best_model_name]
        for name, errors in holdout.errors.items()
    ]
    output.report("metrics", ["model", *ErrorMetrics._fields, "is_best"], metrics)
    output.report("correlations", list(corr_matrix[0].asDict()), corr_matrix)
    return holdout.all_rows().withColumns(
        {
            "features": lit(",".join(map(delivered_name, features))),
            "best_model": lit(best_model_name),
        }
    )


def learning_curve(
    spark: SparkSession,
    source: str,
    output_dir: str | None = None,
    split_seeds: list[int] | None = None,
    exclude: list[str] | None = None,
    missing_target: str = "mean",
    forest: RandomForest = presets.TUNED_FOREST,
) -> DataFrame:
    """Compute error metrics and feature importances on 5, 20, 50 and 75 percent samples.

    If the error is still decreasing at the largest sample, more data should improve the model.
    Returns one row per sample; each sample is a subset of the next.

    Each sample is scaled and split independently, with a random seed unless ``split_seeds`` gives
    all four. Writes ``predicted_passengers_up_random_forest_<percent>`` and ``metrics.csv``.
    """
    split_seeds = split_seeds or generate_seeds(len(SAMPLE_PERCENTS))
    if len(split_seeds) != len(SAMPLE_PERCENTS):
        raise InputError(
            f"give one split seed for each of the samples {SAMPLE_PERCENTS}"
        )
    seeds = dict(zip(SAMPLE_PERCENTS, split_seeds, strict=True))
    visits = as_text(load_visits(spark, source, RAW_VISITS), TEXT_COLUMNS)
    # Text columns are never parsed as numbers, and only the key is needed downstream.
    parsed_df = _to_floats_with_products(visits.drop(*set(TEXT_COLUMNS) - {KEY}))
    samples = with_nested_samples(
        _materialize_usable_data(parsed_df, exclude, missing_target), SAMPLE_PERCENTS
    )
    output = OutputFolder(spark, output_dir)

    def evaluate_sample(percent: int) -> tuple:
        sample = samples.filter(col("smallest_percent") <= percent).drop(
            "smallest_percent"
        )
        holdout = _predict_held_out(forest, sample, seeds[percent])
        run_name = f"random_forest_{percent}"
        output.write_predictions(holdout.test, run_name)
        errors = holdout.errors[PREDICTION]
        n_train = holdout.models[PREDICTION].summary.n_train
        sample_info = (
            percent,
            n_train + errors.n_counted,
            errors.n_counted,
            seeds[percent],
        )
        return (
            *sample_info,
            errors.mae,
            errors.rmse,
            _get_feature_importances(holdout),
            predictions_name(run_name),
        )

    curve = create_local_table(
        spark,
        map_concurrently(spark, evaluate_sample, SAMPLE_PERCENTS),
        "percent int, sample_rows long, test_rows long, split_seed int, mae double, rmse double, "
        "importances array<struct<feature: string, importance: double>>, output_name string",
    )
    summary = curve.drop("importances")
    output.report("metrics", summary.columns, summary.collect())
    return curve
