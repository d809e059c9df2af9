"""DuckDB SQL equivalents of the upsert streams' output after all input is processed."""

from stopcast.plans.common_sql import CURRENT_REPORTS, LATEST_COUNTS, baseline
from stopcast.schema import KEY

CURRENT_PREDICTIONS = f"""
WITH {baseline("pending_visits")}, {CURRENT_REPORTS}
SELECT {KEY}, row_id, make_timestamp(epoch_us(reported_at)) AS reported_at, predicted_up
FROM current_reports"""

COUNTED_VISITS = f"""
WITH {LATEST_COUNTS}
SELECT row_id, {KEY}, passengers_up, count_id, make_timestamp(epoch_us(counted_at)) AS counted_at,
       coalesce(n_counts, 0) AS n_counts
FROM pending_visits LEFT JOIN latest_counts USING (row_id)"""
