"""DuckDB reference query for the decision stump threshold search."""

from stopcast.plans.common_sql import LABELLED_VISITS, unpivot_features

BEST_THRESHOLDS = f"""
WITH filled AS (
    SELECT feature, avg(passengers_up) OVER whole AS mean_up, passengers_up - mean_up AS residual,
           CASE WHEN min(value) OVER whole < max(value) OVER whole
                THEN coalesce(value, avg(value) OVER whole) END AS threshold
    FROM {unpivot_features(LABELLED_VISITS)} WINDOW whole AS (PARTITION BY feature)),
sides AS (
    SELECT feature, threshold, mean_up,
           (sum(count(*)) OVER so_far)::BIGINT AS n_left,
           (sum(count(*)) OVER whole)::BIGINT - n_left AS n_right,
           sum(sum(residual)) OVER so_far AS g_left,
           sum(sum(residual)) OVER whole - g_left AS g_right
    FROM filled GROUP BY feature, threshold, mean_up
    WINDOW whole AS (PARTITION BY feature), so_far AS (PARTITION BY feature ORDER BY threshold)),
best AS (
    SELECT *, g_left * g_left / (n_left + 1) + g_right * g_right / (n_right + 1)
              - pow(g_left + g_right, 2) / (n_left + n_right + 1) AS gain
    FROM sides WHERE n_right > 0
    QUALIFY gain >= max(gain) OVER (PARTITION BY feature) * (1 - 1e-9))
SELECT feature, threshold, gain, n_left, n_right,
       mean_up + 0.3 * g_left / (n_left + 1) AS left_value,
       mean_up + 0.3 * g_right / (n_right + 1) AS right_value
FROM best QUALIFY row_number() OVER (PARTITION BY feature ORDER BY threshold) = 1"""
