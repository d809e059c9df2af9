"""DuckDB reference queries for the linear model jobs."""

from itertools import combinations

from stopcast.plans.common_sql import (
    HOUR,
    LABELLED_VISITS,
    VALID_TIME,
    unpivot_features,
    least_squares_ctes,
    gauss_jordan_ctes,
    z_scores,
)
from stopcast.schema import MODEL_FEATURES

_Z_SCORES = z_scores(
    unpivot_features(LABELLED_VISITS), unpivot_features(LABELLED_VISITS)
)

LINEAR_COEFFICIENTS = f"""
WITH {least_squares_ctes(_Z_SCORES, MODEL_FEATURES)}
SELECT term, coefficient FROM effects
UNION ALL SELECT 'intercept', avg(passengers_up) FROM stop_visits"""

_TERMS = [*MODEL_FEATURES, *map(" ".join, combinations(MODEL_FEATURES, 2))]
STRONGEST_INTERACTIONS = f"""
WITH singles AS MATERIALIZED (SELECT row_id, feature, z, passengers_up FROM {_Z_SCORES}),
expanded AS (
    SELECT * FROM singles
    UNION ALL SELECT row_id, p.feature || ' ' || q.feature AS pair, p.z * q.z, p.passengers_up
    FROM singles p JOIN singles q USING (row_id) WHERE list_contains({_TERMS}, pair)),
{least_squares_ctes("expanded", _TERMS)}
SELECT (list_position({_TERMS}, term) - 1)::INT AS term_index, term AS feature, coefficient,
       abs(coefficient) AS importance,
       row_number() OVER (ORDER BY importance DESC, term_index)::INT AS rank
FROM effects ORDER BY rank LIMIT 10"""

_CURVE_EQUATIONS = """
    SELECT p.fit, p.term AS i, q.term AS j, sum(p.n_visits * p.x * q.x) AS a
    FROM powers p JOIN powers q USING (fit, arrival_hour) GROUP BY p.fit, p.term, q.term
    UNION ALL SELECT fit, term, 'y', sum(n_visits * x * mean_up) FROM powers GROUP BY fit, term"""
HOUR_CURVES = f"""
WITH hours AS (
    SELECT cluster, {HOUR} AS arrival_hour, count(*) AS n_visits, avg(passengers_up) AS mean_up,
           dense_rank() OVER (ORDER BY cluster) AS fit,
           count(*) OVER (PARTITION BY cluster) AS n_hours
    FROM {LABELLED_VISITS} WHERE {VALID_TIME} GROUP BY cluster, arrival_hour),
powers AS MATERIALIZED (
    SELECT *, pow(arrival_hour / 12 - 1, term::INT) AS x
    FROM (SELECT *, unnest(['0', '1', '2', '3']) AS term FROM hours)),
{gauss_jordan_ctes("cubics", _CURVE_EQUATIONS, "0123")}
SELECT cluster, arrival_hour, n_visits, mean_up,
       CASE WHEN n_hours <= 4 THEN mean_up ELSE sum(x * coefficient) END AS fitted_up
FROM powers JOIN cubics USING (fit, term)
GROUP BY cluster, arrival_hour, n_visits, mean_up, n_hours"""
