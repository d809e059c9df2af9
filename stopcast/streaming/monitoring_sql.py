"""DuckDB SQL equivalents of the monitoring streams' output after all input is processed."""

from stopcast.plans.common_sql import (
    ERROR_METRICS,
    LATEST_COUNTS,
    REPORT_DATE,
    baseline,
    unpivot_features,
    scaling_stats,
)

FEATURE_SHIFT = f"""
SELECT {REPORT_DATE} AS report_date, feature, count(*) AS n_rows,
       count(*) - count(value) AS n_missing, avg(value) AS mean_value,
       avg((value - mean) / deviation) AS shift
FROM {unpivot_features("pending_visits")}
LEFT JOIN {scaling_stats(unpivot_features("stop_visits"))} USING (feature)
GROUP BY ALL"""

DAILY_ERRORS = f"""
WITH {baseline("pending_visits")}, {LATEST_COUNTS}
SELECT {REPORT_DATE} AS report_date, count(*) AS n_scored, count(passengers_up) AS n_counted,
       {ERROR_METRICS}
FROM scored LEFT JOIN latest_counts USING (row_id) GROUP BY ALL"""
