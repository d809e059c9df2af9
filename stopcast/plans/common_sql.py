"""DuckDB SQL fragments shared by the reference queries.

They reimplement the logic as simply as possible, ignoring scalability and using none of the
library's operators, so that they provide an independent check on the jobs.
"""

from __future__ import annotations

from collections.abc import Iterable, Sequence

from stopcast.schema import KEY, MODEL_FEATURES, VISIT_COLUMNS, VISIT_TYPES

RAW_COLUMNS = (*VISIT_COLUMNS, "operator_note", "export_version", "vehicle_code")

VALID_TIME = (
    "coalesce(regexp_full_match(arrival_time, "
    "' *([01]?[0-9]|2[0-3]):[0-5][0-9](:[0-5][0-9])? *'), false)"
)
HOUR = f"CASE WHEN {VALID_TIME} THEN split_part(trim(arrival_time), ':', 1)::INT END"
REPORT_DATE = "make_timestamp(epoch_us(reported_at))::DATE"
ERROR_METRICS = """avg(abs(predicted_up - passengers_up)) AS mae,
       sqrt(avg(pow(predicted_up - passengers_up, 2))) AS rmse"""

LATEST_COUNTS = """latest_counts AS (
    SELECT row_id, passengers_up, count_id, counted_at,
           count(DISTINCT count_id) OVER (PARTITION BY row_id) AS n_counts
    FROM boarding_counts
    WHERE row_id IS NOT NULL AND passengers_up IS NOT NULL
    QUALIFY row_number() OVER (
        PARTITION BY row_id ORDER BY counted_at DESC NULLS LAST, count_id DESC) = 1)"""

CURRENT_REPORTS = f"""current_reports AS (
    SELECT * FROM scored WHERE {KEY} IS NOT NULL
    QUALIFY row_number() OVER (
        PARTITION BY {KEY} ORDER BY reported_at DESC NULLS LAST, row_id DESC) = 1)"""


def comma_separated(items: Iterable[str]) -> str:
    """Join the items with commas."""
    return ", ".join(items)


def union_all(queries: Iterable[str]) -> str:
    """Combine the queries with ``UNION ALL``."""
    return "\nUNION ALL ".join(queries)


def finite_or_null(expr: str) -> str:
    """Cast an expression to double, mapping NaN and infinities to null."""
    return f"CASE WHEN isfinite(({expr})::DOUBLE) THEN ({expr})::DOUBLE END"


def decimal(expr: str) -> str:
    """Parse a string expression as a finite decimal number, or null if it is invalid."""
    pattern = r" *[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)? *"
    parsed = finite_or_null(f"try_cast(trim({expr}) AS DOUBLE)")
    return f"CASE WHEN regexp_full_match({expr}, '{pattern}') THEN {parsed} END"


def number(expr: str) -> str:
    """Parse a string expression as a number, mapping booleans to 1 and 0."""
    boolean_cases = "WHEN 'true' THEN 1 WHEN 'false' THEN 0"
    return f"CASE lower(trim({expr}, ' ')) {boolean_cases} ELSE {decimal(expr)} END"


def to_passenger_count(prediction: str) -> str:
    """Round a prediction half to even and clip negative values to 0."""
    return f"greatest(round_even({prediction}, 0), 0)::BIGINT"


def correlation(x: str, y: str) -> str:
    """Build a Pearson correlation aggregate over complete pairs, null if an input is constant."""
    non_constant_checks = (
        f"count(DISTINCT {a}) FILTER (WHERE {b} IS NOT NULL) > 1"
        for a, b in ((x, y), (y, x))
    )
    return f"CASE WHEN {' AND '.join(non_constant_checks)} THEN corr({x}, {y}) END"


def is_complete(columns: Sequence[str] = VISIT_COLUMNS) -> str:
    """Build a predicate that is true when all the columns are non-null."""
    return " AND ".join(f"{name} IS NOT NULL" for name in columns)


def nullify_non_finite_sql(table: str) -> str:
    """Build a subquery that replaces NaN and infinities in a visits table with null."""
    replacements = (
        f"{finite_or_null(name)} AS {name}"
        for name, dtype in VISIT_TYPES.items()
        if dtype == "double"
    )
    return f"(SELECT * REPLACE ({comma_separated(replacements)}) FROM {table})"


def unpivot_features(table: str, features: Sequence[str] = MODEL_FEATURES) -> str:
    """Unpivot to one row per input row and feature, adding ``feature`` and its finite ``value``."""
    queries = (
        f"SELECT *, '{name}' AS feature, {finite_or_null(name)} AS value FROM {table}"
        for name in features
    )
    return f"({union_all(queries)})"


def scaling_stats(feature_values: str) -> str:
    """Each feature's mean and its deviation after filling, which is 1 for a constant."""
    return f"""(
    SELECT feature, avg(value) AS mean,
           CASE WHEN min(value) < max(value) THEN stddev_pop(filled) ELSE 1 END AS deviation
    FROM (SELECT *, coalesce(value, avg(value) OVER (PARTITION BY feature)) AS filled FROM {feature_values})
    GROUP BY feature)"""


def z_scores(feature_values: str, train_values: str) -> str:
    """Add the z-score ``z`` to ``feature_values``, using statistics fitted on ``train_values``."""
    return f"""(
    SELECT *, coalesce((value - mean) / deviation, 0) AS z
    FROM {feature_values} LEFT JOIN {scaling_stats(train_values)} USING (feature))"""


def gauss_jordan_ctes(name: str, equations: str, unknowns: Sequence[str]) -> str:
    """Build CTEs that solve linear systems by Gauss-Jordan elimination.

    ``equations`` has rows ``(fit, i, j, a)``: the matrix of each ``fit``, with ``j = 'y'`` for
    the right-hand side. The final CTE, ``name``, has the columns ``(fit, term, coefficient)``.
    """
    ctes = [f"{name}_0 AS MATERIALIZED ({equations})"]
    for step, k in enumerate(unknowns):
        pivot = f"max(a) FILTER (WHERE i = '{k}' AND j = '{k}') OVER (PARTITION BY fit)"
        pivot_row_value = f"max(a) FILTER (WHERE i = '{k}') OVER (PARTITION BY fit, j)"
        pivot_col_value = f"max(a) FILTER (WHERE j = '{k}') OVER (PARTITION BY fit, i)"
        ratio = f"coalesce({pivot_row_value} / nullif({pivot}, 0), 0)"
        ctes.append(f"""{name}_{step + 1} AS MATERIALIZED (
    SELECT fit, i, j, CASE WHEN i = '{k}' THEN {ratio} ELSE a - {pivot_col_value} * {ratio} END AS a
    FROM {name}_{step})""")
    solution = f"SELECT fit, i AS term, a AS coefficient FROM {name}_{len(unknowns)} WHERE j = 'y'"
    return ",\n".join([*ctes, f"{name} AS ({solution})"])


LABELLED_VISITS = "(SELECT * FROM stop_visits WHERE passengers_up IS NOT NULL)"


def least_squares_ctes(terms: str, features: Sequence[str]) -> str:
    """Build least-squares CTEs ending in ``effects`` from ``(row_id, feature, z, passengers_up)``."""
    equations = """
    SELECT 0 AS fit, p.feature AS i, q.feature AS j, covar_pop(p.z, q.z) AS a
    FROM terms p JOIN terms q USING (row_id) GROUP BY p.feature, q.feature
    UNION ALL SELECT 0, feature, 'y', covar_pop(z, passengers_up) FROM terms GROUP BY feature"""
    solver_ctes = gauss_jordan_ctes("effects", equations, features)
    return f"terms AS MATERIALIZED (SELECT * FROM {terms}),\n{solver_ctes}"


def baseline(table: str, features: Sequence[str] = MODEL_FEATURES) -> str:
    """Build CTEs that fit least squares on past visits and score ``table``, ending in ``scored``."""
    train_values = unpivot_features(LABELLED_VISITS, features)
    return f"""{least_squares_ctes(z_scores(train_values, train_values), features)},
predictions AS (
    SELECT row_id,
           sum(z * coefficient) + (SELECT avg(passengers_up) FROM stop_visits) AS raw_prediction
    FROM {z_scores(unpivot_features(table, features), train_values)} JOIN effects ON term = feature
    GROUP BY row_id),
scored AS (
    SELECT *, {to_passenger_count("raw_prediction")} AS predicted_up
    FROM {table} JOIN predictions USING (row_id))"""
