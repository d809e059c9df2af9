"""DuckDB reference queries for the correlation jobs."""

from stopcast.plans.common_sql import (
    LABELLED_VISITS,
    RAW_COLUMNS,
    correlation,
    unpivot_features,
    number,
    union_all,
)
from stopcast.plans.features_sql import levels
from stopcast.schema import MODEL_FEATURES, TARGET, VISIT_TYPES

_NUMBERS = union_all(
    f"SELECT row_id, '{name}' AS name, {number(name)} AS value FROM raw_visits"
    for name in RAW_COLUMNS
)
CORRELATION_MATRIX = f"""
WITH numbers AS MATERIALIZED ({_NUMBERS})
SELECT a.name AS col_a, b.name AS col_b, count(a.value + b.value) AS n_pairs,
       {correlation("a.value", "b.value")} AS correlation
FROM numbers a JOIN numbers b USING (row_id) GROUP BY a.name, b.name"""

_TARGET_CORRELATION_AGGREGATES = f"""count(value + passengers_up) AS n_pairs,
           {correlation("value", "passengers_up")} AS correlation"""
_SELECTED = "coalesce(abs(correlation) > 0.1, false) AS selected"

_CANDIDATES = [
    name for name, dtype in VISIT_TYPES.items() if dtype != "string" and name != TARGET
]
SELECTED_FEATURES = f"""
WITH found AS (
    SELECT feature, {_TARGET_CORRELATION_AGGREGATES}
    FROM {unpivot_features("stop_visits", _CANDIDATES)} GROUP BY feature)
SELECT *, {_SELECTED},
       CASE WHEN selected THEN row_number() OVER (
           PARTITION BY selected ORDER BY list_position({_CANDIDATES}, feature)) - 1
       END::INT AS feature_index
FROM found"""

SELECTED_INDICATORS = f"""
WITH used AS (
    SELECT *, count(*) OVER () AS n,
           (passengers_up - avg(passengers_up) OVER ())
               / nullif(stddev_pop(passengers_up) OVER (), 0) AS z
    FROM {LABELLED_VISITS})
SELECT feature, count(*) AS n_rows, avg(passengers_up) AS mean_up,
       sum(z) / nullif(sqrt(n_rows * (n - n_rows)), 0) AS correlation, {_SELECTED}
FROM {levels("used")} GROUP BY feature, n"""

CORRELATIONS_BY_LINE = f"""
WITH pairs AS (SELECT * FROM {unpivot_features("stop_visits", ["station_index", *MODEL_FEATURES])}),
by_line AS (SELECT line_id, feature, {_TARGET_CORRELATION_AGGREGATES} FROM pairs GROUP BY line_id, feature),
network AS (SELECT feature, {_TARGET_CORRELATION_AGGREGATES} FROM pairs GROUP BY feature)
SELECT by_line.*, network.correlation AS network_correlation
FROM by_line JOIN network USING (feature)"""
