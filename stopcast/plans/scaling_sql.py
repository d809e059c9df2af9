"""DuckDB reference queries for the imputation and scaling jobs."""

from stopcast.plans.common_sql import (
    RAW_COLUMNS,
    unpivot_features,
    finite_or_null,
    comma_separated,
    z_scores,
)
from stopcast.plans.conversion_sql import VISITS_AS_DOUBLES
from stopcast.schema import KEY, MODEL_FEATURES, PRODUCTS, TARGET

_FILLED = comma_separated(
    f"coalesce({finite_or_null(name)}, avg({finite_or_null(name)}) OVER ()) AS {name}"
    for name in (*MODEL_FEATURES, TARGET)
)
_N_MISSING = " + ".join(
    f"({finite_or_null(f'v.{name}')} IS NULL)::INT" for name in MODEL_FEATURES
)
MEAN_FILLED_VISITS = f"""
SELECT row_id, {KEY}, {_FILLED}, {_N_MISSING} AS n_missing_features,
       v.passengers_up IS NULL AS target_missing
FROM stop_visits v"""


def _scaled_by_past_visits(table: str) -> str:
    pivot_exprs = comma_separated(
        f"max(z) FILTER (WHERE feature = '{name}') AS {name}" for name in MODEL_FEATURES
    )
    z_scores_sql = z_scores(unpivot_features(table), unpivot_features("stop_visits"))
    return f"SELECT row_id, {KEY}, {pivot_exprs} FROM {z_scores_sql} GROUP BY row_id, {KEY}"


SCALED_PAST_VISITS = _scaled_by_past_visits("stop_visits")
SCALED_NEW_VISITS = _scaled_by_past_visits("pending_visits")

_CANDIDATES = [name for name in (*RAW_COLUMNS, *PRODUCTS) if name not in (KEY, TARGET)]
NUMERIC_FEATURE_MATRIX = f"""
WITH numbers AS MATERIALIZED (
    SELECT *, latitude * longitude AS latitude_longitude,
           arrival_is_estimated * station_index AS arrival_station_product
    FROM ({VISITS_AS_DOUBLES})),
candidates AS (SELECT row_id, feature, value FROM {unpivot_features("numbers", _CANDIDATES)})
SELECT row_id, feature, z AS z_score FROM {z_scores("candidates", "candidates")}
WHERE mean IS NOT NULL"""
