"""Jobs that train boosted trees on all past visits."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from stopcast.models.boosting import BoostedModel, GradientBoosting
from stopcast.models.presets import GRADIENT_BOOSTING, REGULARIZED_BOOSTING
from stopcast.models.stumps import find_best_thresholds
from stopcast.operators.labels import with_counts
from stopcast.plans.training import fit_on_past_visits, predict_new_visits
from stopcast.schema import MODEL_FEATURES
from stopcast.sources.outputs import OutputFolder
from stopcast.sources.storage import read_json
from stopcast.sources.tables import (
    COUNTS,
    PAST_VISITS,
    PENDING_VISITS,
    read_table,
    create_local_table,
    spread,
)


def _train_and_predict(
    tables: str, booster: GradientBoosting, output: OutputFolder
) -> DataFrame:
    model = fit_on_past_visits(output.spark, tables, booster)
    output.write_json("model", model.to_dict())
    return predict_new_visits(output.spark, tables, model, output)


def gradient_boosting(
    spark: SparkSession, tables: str, output_dir: str | None = None
) -> DataFrame:
    """Train gradient-boosted trees, save them as ``model.json`` and score new visits.

    Starting from the mean, fits 100 trees of depth 5 with a learning rate of 0.1. Returns one row
    per new visit with its ``raw_prediction`` and the passenger count ``predicted_up``. If actual
    counts are available, error metrics are written to ``metrics.csv``.
    """
    return _train_and_predict(
        tables, GRADIENT_BOOSTING, OutputFolder(spark, output_dir)
    )


def regularized_boosting(
    spark: SparkSession, tables: str, output_dir: str | None = None
) -> DataFrame:
    """Train L2-regularized boosted trees, save them as ``model.json`` and score new visits.

    Uses a higher learning rate than ``gradient_boosting`` and shrinks leaves with few rows to limit
    the effect of outliers from a faulty passenger counter. The outputs are the same.
    """
    return _train_and_predict(
        tables, REGULARIZED_BOOSTING, OutputFolder(spark, output_dir)
    )


def score_with_saved_booster(
    spark: SparkSession, source: str, model_file: str, output_dir: str | None = None
) -> DataFrame:
    """Score new visits with a saved boosted model, without reading past visits.

    Writes ``predicted_passengers_up``, and ``metrics.csv`` if actual counts are available.
    """
    model = BoostedModel.from_dict(read_json(spark, model_file))
    output = OutputFolder(spark, output_dir)
    scored_df = predict_new_visits(spark, source, model, output)
    output.write_predictions(scored_df)
    return scored_df


def boosting_loss_curve(
    spark: SparkSession, tables: str, booster: GradientBoosting = GRADIENT_BOOSTING
) -> DataFrame:
    """Compute training (past visits) and validation (labelled new visits) loss per boosting round.

    Returns one row per tree count, starting at 0, with the mean squared errors of the unrounded
    predictions. Use it to choose the number of trees: those beyond the lowest ``valid_mse`` overfit.
    """
    model = fit_on_past_visits(spark, tables, booster)
    losses = [
        (n_trees, model.n_train, mse) for n_trees, mse in enumerate(model.train_losses)
    ]
    train_loss_df = create_local_table(
        spark, losses, "n_trees long, n_train long, train_mse double"
    )
    pending_df = spread(read_table(spark, tables, PENDING_VISITS))
    labelled_df = with_counts(pending_df, read_table(spark, tables, COUNTS))
    valid_loss_df = model.loss_curve(labelled_df).toDF(
        "n_trees", "n_valid", "valid_mse"
    )
    return train_loss_df.join(valid_loss_df, "n_trees", "left").selectExpr(
        "int(n_trees) AS round_no",
        "n_train",
        "coalesce(n_valid, 0) AS n_valid",
        "train_mse",
        "valid_mse",
    )


def boosting_stump(
    spark: SparkSession, tables: str, booster: GradientBoosting = REGULARIZED_BOOSTING
) -> DataFrame:
    """Find each feature's best decision stump, to reveal effects that correlation misses.

    Every distinct value is a candidate split. Returns one row per feature with the threshold, its
    gain, and each leaf's row count and prediction, as in the first ``regularized_boosting`` tree.
    """
    visits_df = read_table(spark, tables, PAST_VISITS)
    return find_best_thresholds(visits_df, MODEL_FEATURES, booster.rate, booster.l2)
