"""Random search over forest hyperparameters."""

from __future__ import annotations

import random
from collections.abc import Sequence
from dataclasses import replace
from itertools import product

from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from stopcast.cluster import map_concurrently
from stopcast.models.base import add_model_predictions
from stopcast.models.binning import BinnedTable, binned
from stopcast.models.forest import RandomForest
from stopcast.models.presets import TUNED_FOREST
from stopcast.operators.metrics import ErrorMetrics, compute_error_metrics
from stopcast.operators.sampling import with_holdout
from stopcast.schema import HELD_OUT
from stopcast.sources.tables import spread

SEARCH_SPACE = {
    "n_trees": (10, 20, 40, 80, 117),
    "depth": (6, 8, 10, 12, 14, 18),
    "min_leaf": (1, 2, 4, 8),
    "min_split": (2, 6, 12, 24),
    "bootstrap": (True, False),
}

Trial = tuple[RandomForest, ErrorMetrics]


def _evaluate_forests(
    forests: Sequence[RandomForest], train: BinnedTable, validation_df: DataFrame
) -> list[Trial]:
    fitted = map_concurrently(
        validation_df.sparkSession, lambda forest: forest.fit_binned(train), forests
    )
    models = {f"trial_{i}": model for i, model in enumerate(fitted)}
    errors = compute_error_metrics(
        add_model_predictions(models, validation_df), list(models)
    )
    return list(zip(forests, errors.values(), strict=True))


def _trial_sort_key(trial: Trial) -> tuple:
    forest, errors = trial
    return errors.mae, forest.n_trees, forest.depth


def search_forests(
    df: DataFrame, features: Sequence[str], n_trials: int, seed: int
) -> list[Trial]:
    """Return all trials sorted by holdout MAE, breaking ties in favour of the smaller forest.

    The tuned forest and ``n_trials - 1`` random combinations of all five hyperparameters are each
    trained at full size on the entire training set, which is binned only once.
    """
    param_grid = (
        dict(zip(SEARCH_SPACE, values, strict=True))
        for values in product(*SEARCH_SPACE.values())
    )
    candidates = [
        f
        for f in (replace(TUNED_FOREST, **params) for params in param_grid)
        if f != TUNED_FOREST
    ]
    forests = [TUNED_FOREST, *random.Random(seed).sample(candidates, n_trials - 1)]

    df = spread(with_holdout(df, seed))
    with binned(df.filter(~col(HELD_OUT)), features) as train:
        return sorted(
            _evaluate_forests(forests, train, df.filter(HELD_OUT)), key=_trial_sort_key
        )
