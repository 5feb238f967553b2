WITH latest AS (
    SELECT DISTINCT ON (table_name, dimension, metric_name) *
    FROM metric_history WHERE threshold_value IS NOT NULL ORDER BY run_timestamp DESC, id DESC
)
SELECT table_name, dimension, metric_name,
    if(metric_name = min(metric_name) OVER (PARTITION BY table_name, dimension), dimension, '')
        AS dimension_label,
    metric_value AS score, threshold_value AS threshold, if(passed, 'PASS', 'FAIL') AS status,
    row_number() OVER (PARTITION BY table_name ORDER BY dimension, metric_name)::INTEGER AS position,
    row_number() OVER (PARTITION BY table_name ORDER BY passed, dimension, metric_name)::INTEGER
        AS failed_first_position
FROM latest
