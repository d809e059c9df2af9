"""DuckDB reference queries for the baseline evaluation jobs."""

from stopcast.plans.common_sql import (
    ERROR_METRICS,
    HOUR,
    LABELLED_VISITS,
    LATEST_COUNTS,
    baseline,
    to_passenger_count,
)
from stopcast.schema import LOAD

REGRESSION_METRICS = f"""
WITH {baseline("pending_visits")}, {LATEST_COUNTS}
SELECT count(*) AS n_scored, count(*) FILTER (WHERE round_even(raw_prediction, 0) < 0) AS n_clipped,
       count(passengers_up) AS n_counted, avg(abs(predicted_up - passengers_up)) AS mae,
       avg(pow(predicted_up - passengers_up, 2)) AS mse, sqrt(mse) AS rmse
FROM scored LEFT JOIN latest_counts USING (row_id)"""

ERRORS_BY_LINE_AND_HOUR = f"""
WITH {baseline("pending_visits")}, {LATEST_COUNTS}
SELECT line_id, {HOUR} AS arrival_hour, count(*) AS n_counted,
       avg(predicted_up - passengers_up) AS bias, {ERROR_METRICS}
FROM scored JOIN latest_counts USING (row_id) GROUP BY ALL"""

ERRORS_BY_PREDICTION = f"""
WITH {baseline("pending_visits")}, {LATEST_COUNTS}
SELECT predicted_up, avg(passengers_up) AS mean_up, count(*) AS n_counted, {ERROR_METRICS}
FROM scored JOIN latest_counts USING (row_id) GROUP BY ALL"""

PAST_ERRORS = f"""
WITH {baseline(LABELLED_VISITS)}
SELECT line_id, station_id, predicted_up - passengers_up AS error FROM scored"""

WORST_STATIONS = f"""
SELECT station_id, row_number() OVER (ORDER BY sum(abs(error)) DESC, station_id)::INT AS rank,
       count(*) AS n_visits, sum(abs(error))::BIGINT AS total_abs_error,
       avg(abs(error)) AS mae, avg(error) AS bias
FROM ({PAST_ERRORS}) WHERE station_id IS NOT NULL GROUP BY station_id ORDER BY rank LIMIT 10"""

_IS_USABLE = f"line_id IS NOT NULL AND isfinite({LOAD})"


def _linear_fit_sql(
    model_name: str, position: int, window_spec: str, fit_slope: str
) -> str:
    return f"""SELECT line_id, '{model_name}' AS model, {position} AS position,
           avg({LOAD}) OVER fit AS mean_load, avg(passengers_up) OVER fit AS mean_up,
           CASE WHEN {fit_slope} AND min({LOAD}) OVER fit < max({LOAD}) OVER fit
                THEN regr_slope(passengers_up, {LOAD}) OVER fit ELSE 0 END AS slope
    FROM {LABELLED_VISITS} WHERE {_IS_USABLE} WINDOW fit AS ({window_spec})
    QUALIFY row_number() OVER (PARTITION BY line_id) = 1"""


MODELS_PER_LINE = f"""
WITH {LATEST_COUNTS},
models AS (
    ({_linear_fit_sql("network_fit", 1, "", "true")})
    UNION ALL ({_linear_fit_sql("line_fit", 2, "PARTITION BY line_id", "true")})
    UNION ALL ({_linear_fit_sql("line_mean", 3, "PARTITION BY line_id", "false")})),
scored AS (
    SELECT *, {to_passenger_count(f"mean_up + slope * ({LOAD} - mean_load)")} AS predicted_up
    FROM pending_visits JOIN latest_counts USING (row_id) JOIN models USING (line_id)
    WHERE {_IS_USABLE})
SELECT line_id, model, count(*) AS n_counted, {ERROR_METRICS},
       row_number() OVER (PARTITION BY line_id ORDER BY mae, position) = 1 AS is_best
FROM scored GROUP BY line_id, model, position"""
