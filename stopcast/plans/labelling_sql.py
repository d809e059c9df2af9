"""DuckDB reference queries for the jobs that join visits with boarding counts."""

from stopcast.plans.common_sql import LATEST_COUNTS, nullify_non_finite_sql
from stopcast.schema import KEY, LOAD

VISITS_JOINED_WITH_COUNTS = f"""
WITH {LATEST_COUNTS}
SELECT coalesce(v.row_id, c.row_id) AS row_id,
       CASE WHEN c.row_id IS NULL THEN 'features_only'
            WHEN v.row_id IS NULL THEN 'label_only' ELSE 'both' END AS side,
       {KEY}, line_id, station_id, {LOAD}, passengers_up
FROM {nullify_non_finite_sql("pending_visits")} v FULL JOIN latest_counts c ON v.row_id = c.row_id"""

COUNTS_WITH_KEYS = f"""
SELECT count_id, row_id, {KEY}, passengers_up
FROM boarding_counts JOIN pending_visits USING (row_id)"""
