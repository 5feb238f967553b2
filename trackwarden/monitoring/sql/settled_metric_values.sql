-- The finite values that each run logged in its last attempt.
SELECT *
FROM metric_history
QUALIFY id = max(id) OVER (PARTITION BY run_id, table_name, metric_name) AND isfinite(metric_value)
