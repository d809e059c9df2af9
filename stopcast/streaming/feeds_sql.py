"""DuckDB SQL equivalent of the clean visits stream's output after all input is processed."""

from stopcast.plans.common_sql import (
    HOUR,
    VALID_TIME,
    is_complete,
    comma_separated,
    nullify_non_finite_sql,
)
from stopcast.schema import UNLABELLED_COLUMNS

CLEAN_NEW_VISITS = f"""
SELECT DISTINCT {comma_separated(UNLABELLED_COLUMNS)}, {HOUR} AS arrival_hour
FROM {nullify_non_finite_sql("pending_visits")} WHERE {is_complete(UNLABELLED_COLUMNS)} AND {VALID_TIME}"""
