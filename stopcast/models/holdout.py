"""Holdout evaluation: fit models on a training set and score them on a test set."""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from stopcast.models.base import Learner, Model, add_model_predictions
from stopcast.models.binning import fit_learners
from stopcast.operators.metrics import ErrorMetrics, compute_error_metrics
from stopcast.operators.sampling import with_holdout
from stopcast.schema import HELD_OUT, KEY, ROW_ID, TARGET
from stopcast.sources.storage import materialize
from stopcast.sources.tables import spread


@dataclass(frozen=True)
class HoldoutResult:
    """Fitted models and error metrics by name, with the training rows and scored test rows."""

    models: Mapping[str, Model]
    errors: Mapping[str, ErrorMetrics]
    train: DataFrame
    test: DataFrame

    def all_rows(self) -> DataFrame:
        """Return the union of the test and training sets. Only test rows have predictions."""
        return self.test.unionByName(self.train, allowMissingColumns=True).drop(TARGET)


def run_holdout(
    learners: Mapping[str, Learner],
    df: DataFrame,
    features: Sequence[str],
    seed: int,
    id_cols: Sequence[str] = (ROW_ID,),
) -> HoldoutResult:
    """Hold out 20% of the rows, train each learner on the rest, and compute its test errors.

    The output has ``id_cols``, the visit key, ``held_out``, and a predicted passenger count column
    named after each learner. Predictions are materialized so they are computed only once.
    """
    df = with_holdout(df, seed, ids=id_cols)
    train_df = df.filter(~col(HELD_OUT))
    test_df = df.filter(HELD_OUT)
    models = fit_learners(learners, spread(train_df, *id_cols), features)
    base_cols = [*id_cols, KEY, HELD_OUT]
    scored_df = materialize(
        add_model_predictions(models, spread(test_df, *id_cols)).select(
            *base_cols, TARGET, *models
        )
    )
    return HoldoutResult(
        models,
        compute_error_metrics(scored_df, list(models)),
        train_df.select(base_cols),
        scored_df,
    )
