"""Adapts any MLlib regressor to the learner interface, for jobs that accept a learner."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.ml import Estimator, Transformer
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame
from pyspark.sql.functions import array

from stopcast.operators.coercion import to_numbers
from stopcast.operators.labels import filter_labelled
from stopcast.operators.scaling import Scaler
from stopcast.schema import RAW_PREDICTION, TARGET

_FEATURES_COLUMN = "_features"


def _add_feature_vector(scaler: Scaler, df: DataFrame) -> DataFrame:
    return df.withColumn(
        _FEATURES_COLUMN, array_to_vector(array(*scaler.z_scores(df).values()))
    )


@dataclass(frozen=True)
class MLlibModel:
    """A fitted MLlib regressor and its feature scaler."""

    scaler: Scaler
    model: Transformer

    def transform(self, df: DataFrame, output_col: str = RAW_PREDICTION) -> DataFrame:
        """Add the unrounded prediction."""
        param_map = {self.model.getParam("predictionCol"): output_col}
        return self.model.transform(
            _add_feature_vector(self.scaler, df), param_map
        ).drop(_FEATURES_COLUMN)


@dataclass(frozen=True)
class MLlibLearner:
    """Fits ``estimator`` on mean-imputed, z-scored features."""

    estimator: Estimator

    def fit(
        self, df: DataFrame, features: Sequence[str], target: str = TARGET
    ) -> MLlibModel:
        """Fit the model on the labelled rows."""
        df = to_numbers(filter_labelled(df, target), [target])
        scaler = Scaler.fit(df, features)
        column_params = {"featuresCol": _FEATURES_COLUMN, "labelCol": target}
        param_map = {
            self.estimator.getParam(param): name
            for param, name in column_params.items()
        }
        return MLlibModel(
            scaler, self.estimator.fit(_add_feature_vector(scaler, df), param_map)
        )
