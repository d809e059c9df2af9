"""Common interfaces that let jobs use learners and models interchangeably."""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from typing import Protocol

from pyspark.sql import DataFrame

from stopcast.functions.numbers import to_passengers
from stopcast.schema import PREDICTION, RAW_PREDICTION, TARGET

NO_TRAINING_ROWS_MESSAGE = "there are no rows with a target to train on"


class Model(Protocol):
    """A fitted model. Missing feature values are imputed with the training means."""

    def transform(self, rows: DataFrame, output: str = RAW_PREDICTION) -> DataFrame:
        """Add the unrounded prediction as the ``output`` column."""


class Learner(Protocol):
    """An estimator that holds hyperparameters and fits a model."""

    def fit(
        self, rows: DataFrame, features: Sequence[str], target: str = TARGET
    ) -> Model:
        """Fit a model on the labelled rows."""


def score(model: Model, rows: DataFrame) -> DataFrame:
    """Add ``raw_prediction`` and its conversion to a passenger count, ``predicted_up``."""
    return model.transform(rows).withColumn(PREDICTION, to_passengers(RAW_PREDICTION))


def add_model_predictions(models: Mapping[str, Model], rows: DataFrame) -> DataFrame:
    """Add each model's predicted passenger count as a column named after the model."""
    for name, model in models.items():
        rows = model.transform(rows, name)
    return rows.withColumns({name: to_passengers(name) for name in models})
