"""DuckDB reference queries for the baseline forecast jobs."""

from stopcast.plans.common_sql import (
    CURRENT_REPORTS,
    HOUR,
    REPORT_DATE,
    baseline,
    to_passenger_count,
)
from stopcast.schema import KEY, LOAD

_OUTPUT_KEY = f"nullif({KEY}, '') AS {KEY}"

WRITTEN_PREDICTIONS = f"""
WITH {baseline("pending_visits")}
SELECT {_OUTPUT_KEY}, predicted_up AS passengers_up FROM scored"""

PREDICTIONS_BY_RUN = f"""
SELECT 'six_features' AS run, * FROM ({WRITTEN_PREDICTIONS})
UNION ALL SELECT 'load_line', * FROM (
    WITH {baseline("pending_visits", [LOAD])}
    SELECT {_OUTPUT_KEY}, predicted_up FROM scored)
UNION ALL SELECT 'train_mean', {_OUTPUT_KEY},
                 (SELECT {to_passenger_count("avg(passengers_up)")} FROM stop_visits)
FROM pending_visits"""

FORECAST_BY_LINE_AND_HOUR = f"""
WITH {baseline("pending_visits")}, {CURRENT_REPORTS}
SELECT {REPORT_DATE} AS report_date, line_id, {HOUR} AS arrival_hour, count(*) AS n_visits,
       sum(predicted_up)::BIGINT AS predicted_total, max(predicted_up) AS predicted_peak
FROM current_reports GROUP BY ALL"""
