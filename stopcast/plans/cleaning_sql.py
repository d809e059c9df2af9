"""DuckDB reference queries for the cleaning jobs."""

from stopcast.plans.common_sql import (
    VALID_TIME,
    is_complete,
    comma_separated,
    union_all,
    nullify_non_finite_sql,
)
from stopcast.schema import KEY, VISIT_COLUMNS

_VISITS_CTE = f"""visits AS (
    SELECT *, row_id > min(row_id) OVER copies AS is_repeat, count(*) OVER copies AS n_copies,
           {" + ".join(f"({name} IS NULL)::INT" for name in VISIT_COLUMNS)} AS n_gaps
    FROM {nullify_non_finite_sql("stop_visits")}
    WINDOW copies AS (PARTITION BY {comma_separated(VISIT_COLUMNS)}))"""

MISSING_VALUES = f"WITH {_VISITS_CTE}\n" + union_all(
    f"""SELECT '{name}' AS column_name, count(*) - count({name}) AS n_missing,
       avg(({name} IS NULL)::INT) AS missing_share,
       count(*) FILTER (WHERE {name} IS NULL AND n_gaps = 1) AS n_sole_gap FROM visits"""
    for name in VISIT_COLUMNS
)

DEDUPLICATED_VISITS = f"""
WITH {_VISITS_CTE}
SELECT row_id, {KEY}, passengers_up, n_copies FROM visits WHERE NOT is_repeat"""

CLEAN_VISITS = f"""
WITH {_VISITS_CTE}
SELECT row_id, {comma_separated(VISIT_COLUMNS)} FROM visits
WHERE {is_complete()} AND NOT is_repeat AND {VALID_TIME}"""

DUPLICATE_KEYS = f"""
WITH {_VISITS_CTE}
SELECT {KEY}, count(*) AS n_rows, count(*) FILTER (WHERE NOT is_repeat) AS n_versions,
       min(row_id) AS first_row_id, min(passengers_up) AS min_up, max(passengers_up) AS max_up
FROM visits WHERE {KEY} IS NOT NULL GROUP BY {KEY} HAVING count(*) > 1"""

DROPPED_ROWS_BY_LINE = f"""
WITH {_VISITS_CTE},
verdicts AS (
    SELECT *, CASE WHEN n_gaps > 0 THEN 'incomplete' WHEN is_repeat THEN 'repeated'
                   WHEN NOT {VALID_TIME} THEN 'bad_time' ELSE 'kept' END AS verdict
    FROM visits)
SELECT line_id, count(*) AS n_rows,
       count(*) FILTER (WHERE verdict = 'incomplete') AS n_incomplete,
       count(*) FILTER (WHERE verdict = 'repeated') AS n_repeated,
       count(*) FILTER (WHERE verdict = 'bad_time') AS n_bad_time,
       count(*) FILTER (WHERE verdict = 'kept') AS n_kept,
       avg(passengers_up) AS mean_up_before,
       avg(passengers_up) FILTER (WHERE verdict = 'kept') AS mean_up_kept
FROM verdicts GROUP BY line_id"""
