"""DuckDB reference queries for the type conversion jobs."""

from stopcast.plans.common_sql import (
    RAW_COLUMNS,
    decimal,
    comma_separated,
    number,
    union_all,
)
from stopcast.schema import KEY, TARGET, TEXT_COLUMNS

_IS_BLANK = "coalesce(cell, '') IN ('', 'NA', 'N/A', '#N/A', 'NaN', 'nan', 'NULL', 'null', 'None')"
_CELLS = union_all(
    f"SELECT '{name}' AS column_name, {position} AS position, {name} AS cell FROM raw_visits"
    for position, name in enumerate(RAW_COLUMNS, 1)
)

INFERRED_TYPES = f"""
WITH kinds AS (
    SELECT *, CASE WHEN {_IS_BLANK} THEN 'missing'
                   WHEN regexp_full_match(cell, ' *[+-]?[0-9]+ *')
                        AND try_cast(cell AS BIGINT) IS NOT NULL THEN 'integer'
                   WHEN {decimal("cell")} IS NOT NULL THEN 'decimal'
                   WHEN lower(trim(cell, ' ')) IN ('true', 'false') THEN 'boolean'
                   ELSE 'text' END AS kind
    FROM ({_CELLS}))
SELECT column_name, position,
       count(*) FILTER (WHERE kind = 'missing') AS n_missing,
       count(*) FILTER (WHERE kind = 'integer') AS n_integer,
       count(*) FILTER (WHERE kind = 'decimal') AS n_decimal,
       count(*) FILTER (WHERE kind = 'boolean') AS n_boolean,
       count(*) FILTER (WHERE kind = 'text') AS n_text,
       CASE WHEN bool_and(kind = 'missing') THEN 'double'
            WHEN bool_and(kind IN ('missing', 'integer')) THEN 'bigint'
            WHEN bool_and(kind IN ('missing', 'integer', 'decimal')) THEN 'double'
            WHEN bool_and(kind IN ('missing', 'boolean')) THEN 'boolean'
            ELSE 'string' END AS inferred_type
FROM kinds GROUP BY column_name, position"""

_DOUBLES = comma_separated(
    name if name == KEY else f"{number(name)} AS {name}" for name in RAW_COLUMNS
)
VISITS_AS_DOUBLES = f"SELECT row_id, {_DOUBLES} FROM raw_visits"

_FLOATS = comma_separated(
    name if name in TEXT_COLUMNS else f"try_cast({number(name)} AS FLOAT) AS {name}"
    for name in RAW_COLUMNS
)
VISITS_AS_FLOATS = f"SELECT row_id, {_FLOATS} FROM raw_visits"

COLUMNS_WITH_NUMBERS = f"""
WITH counts AS (
    SELECT column_name, position, count({number("cell")}) AS n_numbers,
           count(*) FILTER (WHERE {_IS_BLANK}) AS n_blank, count(*) AS n_cells
    FROM ({_CELLS}) WHERE column_name NOT IN ('{KEY}', '{TARGET}')
    GROUP BY column_name, position)
SELECT column_name, n_numbers, n_blank, n_cells - n_numbers - n_blank AS n_lost,
       n_numbers > 0 AS kept,
       CASE WHEN kept THEN row_number() OVER (PARTITION BY kept ORDER BY position) - 1 END::INT
           AS feature_index
FROM counts"""
