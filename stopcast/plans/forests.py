"""Jobs that train random forests on past visits, compare presets and tune hyperparameters."""

from __future__ import annotations

import statistics
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, explode, expr, lit

from stopcast.cluster import map_concurrently
from stopcast.models import presets
from stopcast.models.base import Learner, score, add_model_predictions
from stopcast.models.binning import fit_learners
from stopcast.models.forest import RandomForest
from stopcast.models.forest_model import is_saved, load_forest
from stopcast.models.holdout import run_holdout
from stopcast.models.node_forest import NodeForest
from stopcast.models.search import search_forests
from stopcast.operators.columns import numeric_columns
from stopcast.operators.features import with_products
from stopcast.operators.labels import filter_labelled, with_counts
from stopcast.operators.metrics import (
    ErrorMetrics,
    best_model,
    error_aggregates,
    compute_error_metrics,
)
from stopcast.operators.sampling import DEFAULT_SEED, generate_seeds
from stopcast.operators.scaling import Scaler
from stopcast.plans.training import fit_on_past_visits, predict_new_visits
from stopcast.schema import HELD_OUT, KEY, MODEL_FEATURES, PREDICTION, ROW_ID, TARGET
from stopcast.sources.inputs import load_visits, resolve_parquet_path
from stopcast.sources.outputs import OutputFolder
from stopcast.sources.storage import materialize
from stopcast.sources.tables import (
    COUNTS,
    FOREST_NODES,
    PAST_VISITS,
    PENDING_VISITS,
    read_table,
    create_local_table,
    spread,
)
from stopcast.validation import InputError

# Presets to compare, in tie-breaking order.
FOREST_PRESETS = {
    "deep": presets.DEEP_FOREST,
    "depth10": presets.DEPTH10_FOREST,
    "tuned": presets.TUNED_FOREST,
}


def score_new_visits(
    spark: SparkSession,
    tables: str,
    output_dir: str | None = None,
    forest: RandomForest = presets.DEPTH10_FOREST,
) -> DataFrame:
    """Train a forest on all past visits, save it as ``model``, and score the pending visits.

    Returns one row per pending visit with ``raw_prediction`` and the passenger count
    ``predicted_up``. Scoring and its outputs are delegated to ``score_with_saved_forest``.
    """
    output = OutputFolder(spark, output_dir)
    fit_on_past_visits(spark, tables, forest).save(spark, output.path("model"))
    scored_df = score_with_saved_forest(
        spark, tables, output.path("model"), output.root
    )
    return scored_df.drop("forest_id")


def _load_node_forest(spark: SparkSession, location: str) -> NodeForest:
    if path := resolve_parquet_path(spark, location, FOREST_NODES):
        return NodeForest.latest(spark.read.parquet(path))
    raise InputError(f"there is no saved forest at {location}")


def score_with_saved_forest(
    spark: SparkSession,
    source: str,
    model_dir: str | None = None,
    output_dir: str | None = None,
) -> DataFrame:
    """Score pending visits with a saved forest, without reading past visits.

    ``model_dir`` points to a model saved by ``score_new_visits`` or to a node table, in which case
    the latest ``forest_id`` is used. It defaults to the ``forest_nodes`` table in ``source``.

    Writes ``predicted_passengers_up``, and ``metrics.csv`` if labels are available.
    """
    if model_dir and is_saved(spark, model_dir):
        model = load_forest(spark, model_dir)
        forest_id = None
    else:
        model = _load_node_forest(spark, model_dir or source)
        forest_id = model.forest_id
    output = OutputFolder(spark, output_dir)
    scored_df = predict_new_visits(spark, source, model, output)
    output.write_predictions(scored_df)
    forest_id_col = lit(forest_id).cast("long").alias("forest_id")
    return scored_df.select(ROW_ID, KEY, forest_id_col, *scored_df.columns[2:])


def explain_predictions(
    spark: SparkSession, source: str, model_dir: str | None = None
) -> DataFrame:
    """Decompose a saved forest's predictions for pending visits into signed feature contributions.

    ``base_value`` (the mean of the root node values) and the six contributions sum to
    ``raw_prediction``. Uses the latest forest in the node table at ``model_dir``, which defaults
    to ``forest_nodes``.
    """
    forest = _load_node_forest(spark, model_dir or source)
    visits_df = spread(load_visits(spark, source, PENDING_VISITS))
    return forest.explain(visits_df).select(ROW_ID, "explanation.*")


def retrain_with_late_counts(
    spark: SparkSession,
    tables: str,
    output_dir: str | None = None,
    forest: RandomForest = presets.DEPTH10_FOREST,
) -> DataFrame:
    """Retrain on past and newly labelled visits, then score all pending visits.

    Retraining lets the forest learn new lines and stations. Returns one row per pending visit with
    its prediction and, if available, its actual count.

    Saves the forest as ``model`` and writes only unlabelled visits to ``predicted_passengers_up``.
    """
    training_cols = [*MODEL_FEATURES, TARGET]
    pending_df = spread(read_table(spark, tables, PENDING_VISITS))
    joined_df = with_counts(pending_df, read_table(spark, tables, COUNTS), "left")
    joined_df = materialize(joined_df.select(ROW_ID, KEY, *training_cols))
    past_df = spread(read_table(spark, tables, PAST_VISITS)).select(training_cols)
    model = forest.fit(past_df.union(joined_df.select(training_cols)), MODEL_FEATURES)

    output = OutputFolder(spark, output_dir)
    model.save(spark, output.path("model"))
    label_col = col(TARGET).alias("counted_up")
    scored_df = materialize(
        score(model, joined_df).select(ROW_ID, KEY, label_col, PREDICTION)
    )
    output.write_predictions(scored_df.filter("counted_up IS NULL"))
    return scored_df.withColumn("n_train", lit(model.summary.n_train).cast("long"))


def forest_importances(
    spark: SparkSession, tables: str, forest: RandomForest = presets.DEPTH10_FOREST
) -> DataFrame:
    """Rank the numeric columns and two interaction features by impurity-based importance.

    Importances sum to 1 unless no tree splits. They are computed on the training data, so they are
    biased toward high-cardinality features such as IDs.
    """
    visits_df = with_products(spread(read_table(spark, tables, PAST_VISITS)))
    model = forest.fit(
        visits_df, numeric_columns(visits_df, excluded=[ROW_ID, TARGET], flags=True)
    )
    ranked_rows = [
        (*pair, rank) for rank, pair in enumerate(model.summary.importances, 1)
    ]
    return create_local_table(
        spark, ranked_rows, "feature string, importance double, rank int"
    )


def feature_outage_errors(
    spark: SparkSession, tables: str, learner: Learner = presets.DEPTH10_FOREST
) -> DataFrame:
    """Measure the MAE increase on labelled pending visits when each feature is nulled in turn.

    The model is trained once on all features and imputes the missing one with its training mean.
    Unlike ``forest_importances``, this evaluates features on out-of-sample data.
    """
    model = fit_on_past_visits(spark, tables, learner)
    pending_df = spread(read_table(spark, tables, PENDING_VISITS))
    masked_feature = explode(lit([None, *MODEL_FEATURES])).alias("feature")
    masked_df = (
        with_counts(pending_df, read_table(spark, tables, COUNTS))
        .select(masked_feature, *MODEL_FEATURES, TARGET)
        .withColumns(
            {c: expr(f"if(feature = '{c}', NULL, {c})") for c in MODEL_FEATURES}
        )
    )
    metrics_df = (
        score(model, masked_df)
        .groupBy("feature")
        .agg(*error_aggregates("n_counted", "mae"))
    )
    metrics = {row.feature: row for row in metrics_df.collect()}
    rows = [
        (*row, row.mae - metrics[None].mae)
        for feature, row in metrics.items()
        if feature
    ]
    return create_local_table(
        spark,
        sorted(rows, key=lambda row: -row[-1]),
        "feature string, n_counted long, mae double, mae_increase double",
    )


def compare_forest_presets(
    spark: SparkSession, tables: str, output_dir: str | None = None
) -> DataFrame:
    """Train the deep, depth-10 and tuned presets on the same data and compare their errors.

    Returns one row per labelled pending visit with its label, each forest's prediction and the name
    of the preset with the lowest MAE. Error metrics are written to ``metrics.csv``.
    """
    past_df = spread(read_table(spark, tables, PAST_VISITS))
    models = fit_learners(FOREST_PRESETS, past_df, MODEL_FEATURES)
    pending_df = spread(read_table(spark, tables, PENDING_VISITS))
    labelled_df = with_counts(pending_df, read_table(spark, tables, COUNTS))
    scored_df = materialize(
        add_model_predictions(models, labelled_df).select(ROW_ID, TARGET, *models)
    )

    metrics_by_preset = compute_error_metrics(scored_df, list(models))
    rows = [[name, *metrics] for name, metrics in metrics_by_preset.items()]
    OutputFolder(spark, output_dir).report(
        "metrics", ["forest", *ErrorMetrics._fields], rows
    )
    return scored_df.withColumn("best_preset", lit(best_model(metrics_by_preset)))


def repeated_holdout(
    spark: SparkSession,
    tables: str,
    output_dir: str | None = None,
    split_seeds: list[int] | None = None,
    learner: Learner = presets.DEPTH10_FOREST,
) -> DataFrame:
    """Run holdout validation once per seed (three by default) to measure variation across splits.

    Models whose errors differ by less than this variation are indistinguishable. Returns one row
    per run and labelled visit, with a prediction only if the visit was in that run's holdout set.

    Writes each run's seed and errors to ``metrics.csv``, and summary statistics to ``spread.csv``.
    """
    seeds = split_seeds or generate_seeds(3)
    visits_df = filter_labelled(read_table(spark, tables, PAST_VISITS))
    imputed_df = Scaler.fit(visits_df, MODEL_FEATURES).fill(visits_df)
    holdouts = map_concurrently(
        spark,
        lambda seed: run_holdout(
            {PREDICTION: learner}, imputed_df, MODEL_FEATURES, seed
        ),
        seeds,
    )

    errors = [holdout.errors[PREDICTION] for holdout in holdouts]
    runs = [
        (run, seed, e.mae, e.rmse)
        for run, (seed, e) in enumerate(zip(seeds, errors), 1)
    ]
    output = OutputFolder(spark, output_dir)
    output.report("metrics", ["run", "split_seed", "mae", "rmse"], runs)
    metrics = {"mae": [e.mae for e in errors], "rmse": [e.rmse for e in errors]}
    output.report(
        "spread",
        ["metric", "min", "mean", "max", "deviation"],
        [
            [m, min(v), statistics.mean(v), max(v), statistics.pstdev(v)]
            for m, v in metrics.items()
        ],
    )
    run_dfs = (
        holdout.all_rows().select(
            lit(run), ROW_ID, lit(seed), HELD_OUT, PREDICTION, lit(mae)
        )
        for holdout, (run, seed, mae, _) in zip(holdouts, runs, strict=True)
    )
    output_cols = ["run", ROW_ID, "split_seed", HELD_OUT, PREDICTION, "run_mae"]
    return reduce(DataFrame.union, run_dfs).toDF(*output_cols)


def search_forest_settings(
    spark: SparkSession,
    tables: str,
    output_dir: str | None = None,
    n_trials: int = 8,
    seed: int = DEFAULT_SEED,
) -> DataFrame:
    """Tune depth, leaf size, split size, bootstrap and tree count using the six model features.

    Returns one row per trial, ranked by validation error on a 20% holdout of the labelled visits.
    The same rows are written to ``forest_trials.csv``.
    """
    visits_df = filter_labelled(read_table(spark, tables, PAST_VISITS))
    trials = search_forests(visits_df, MODEL_FEATURES, n_trials, seed)
    rows = [
        (
            rank,
            f.n_trees,
            f.depth,
            f.min_leaf,
            f.min_split,
            f.bootstrap,
            e.n_counted,
            e.mae,
            e.rmse,
        )
        for rank, (f, e) in enumerate(trials, 1)
    ]
    trials_df = create_local_table(
        spark,
        rows,
        "rank int, n_trees int, depth int, min_leaf int, min_split int, bootstrap boolean, "
        "n_valid long, mae double, rmse double",
    )
    OutputFolder(spark, output_dir).report("forest_trials", trials_df.columns, rows)
    return trials_df
