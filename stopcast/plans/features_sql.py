"""DuckDB reference queries for the feature engineering jobs."""

from itertools import combinations

from stopcast.plans.cleaning_sql import CLEAN_VISITS
from stopcast.plans.common_sql import (
    HOUR,
    VALID_TIME,
    finite_or_null,
    is_complete,
    comma_separated,
    union_all,
    nullify_non_finite_sql,
)
from stopcast.schema import CATEGORY_COLUMNS, KEY, LOAD, MODEL_FEATURES

PRODUCT_FEATURES = f"""
SELECT row_id, {KEY}, {finite_or_null("latitude * longitude")} AS latitude_longitude,
       arrival_is_estimated::DOUBLE * station_index AS arrival_station_product
FROM stop_visits"""

_TERMS = [
    *MODEL_FEATURES,
    *(f"{a}::DOUBLE * {b}::DOUBLE" for a, b in combinations(MODEL_FEATURES, 2)),
]
PAIRWISE_INTERACTIONS = f"""
SELECT row_id, {comma_separated(f"{finite_or_null(term)} AS term_{index}" for index, term in enumerate(_TERMS))}
FROM stop_visits"""

_HOUR_POLYNOMIAL = f"""{HOUR} AS arrival_hour, arrival_hour * arrival_hour AS arrival_hour_2,
       arrival_hour * arrival_hour * arrival_hour AS arrival_hour_3"""

ARRIVAL_HOUR_FEATURES = f"""
WITH split AS (SELECT *, string_split(trim(arrival_time), ':') AS parts FROM raw_visits)
SELECT row_id,
       CASE WHEN {VALID_TIME}
            THEN concat_ws(':', lpad(parts[1], 2, '0'), parts[2], coalesce(parts[3], '00'))
       END AS arrival_clock,
       {_HOUR_POLYNOMIAL},
       coalesce(lower(trim(arrival_is_estimated, ' ')) = 'true', false)::INT AS arrival_is_estimated
FROM split"""


def levels(table: str) -> str:
    """Build SQL that unpivots non-null categorical values, with feature names and sort keys."""
    column_queries = (
        f"""SELECT *, '{name}' AS source_column, {name}::VARCHAR AS level,
           '{name}_' || {name} AS feature, {position} AS column_no,
           dense_rank() OVER (ORDER BY {name}) AS level_no
    FROM {table} WHERE {name} IS NOT NULL"""
        for position, name in enumerate(CATEGORY_COLUMNS)
    )
    return f"({union_all(column_queries)})"


VOCABULARY = f"""
SELECT source_column, level, feature,
       (row_number() OVER (ORDER BY column_no, level_no) - 1)::INT AS feature_index,
       count(*) AS n_rows
FROM {levels("stop_visits")} GROUP BY source_column, level, feature, column_no, level_no"""

SPARSE_INDICATORS = f"""
WITH vocabulary AS ({VOCABULARY}),
positions AS (
    SELECT row_id, list(feature_index ORDER BY feature_index) AS active
    FROM {levels("stop_visits")} JOIN vocabulary USING (source_column, level) GROUP BY row_id)
SELECT row_id, (SELECT count(*) FROM vocabulary)::INT AS width, coalesce(active, []) AS active
FROM stop_visits LEFT JOIN positions USING (row_id)"""

UNSEEN_LEVELS = f"""
SELECT source_column, level, count(*) AS n_rows,
       make_timestamp(epoch_us(min(reported_at))) AS first_reported_at
FROM {levels("pending_visits")} ANTI JOIN {levels("stop_visits")} USING (source_column, level)
GROUP BY source_column, level"""


def _prepared_visits_sql(
    visits_query: str, vocabulary_source: str, target_sql: str
) -> str:
    return f"""
WITH chosen AS MATERIALIZED ({visits_query}),
named AS (
    SELECT row_id, list(feature ORDER BY column_no) AS indicators
    FROM {levels("chosen")} SEMI JOIN {levels(vocabulary_source)} USING (feature) GROUP BY row_id)
SELECT row_id, direction, door_closing_time,
       coalesce(arrival_is_estimated, false)::INT AS arrival_is_estimated,
       latitude, longitude, mekadem_nipuach_luz, {LOAD}, coalesce(indicators, []) AS indicators,
       {_HOUR_POLYNOMIAL}{target_sql}
FROM chosen LEFT JOIN named USING (row_id)"""


PREPARED_VISITS = _prepared_visits_sql(
    f"SELECT * FROM {nullify_non_finite_sql('stop_visits')} WHERE {VALID_TIME}",
    "chosen",
    ", passengers_up",
)
TRAINING_TABLE = _prepared_visits_sql(CLEAN_VISITS, "chosen", ", passengers_up")
TEST_TABLE = _prepared_visits_sql(
    f"SELECT * FROM {nullify_non_finite_sql('pending_visits')}",
    f"(SELECT * FROM {nullify_non_finite_sql('stop_visits')} WHERE {is_complete()})",
    "",
)
