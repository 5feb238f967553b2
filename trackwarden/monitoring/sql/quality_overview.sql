SELECT table_name, dimension, metric_name,
    if(metric_name = min(metric_name) OVER (PARTITION BY dimension), dimension, '') AS dimension_label,
    metric_value AS score, threshold_value AS threshold, if(passed, 'PASS', 'FAIL') AS status,
    (row_number() OVER (ORDER BY dimension, metric_name))::INTEGER AS position,
    (row_number() OVER (ORDER BY status, dimension, metric_name))::INTEGER AS failed_first_position
FROM dq_metrics_summary
