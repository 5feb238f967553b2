SELECT id, table_name, metric_name, run_timestamp, median(metric_value) OVER recent AS expected_value,
    metric_value AS actual_value, 100 * (actual_value - expected_value) / expected_value AS deviation_percent
FROM settled_metric_values
WHERE dimension != 'Timeliness'
WINDOW recent AS (
    PARTITION BY table_name, metric_name ORDER BY run_timestamp, id ROWS BETWEEN 5 PRECEDING AND 1 PRECEDING
)
QUALIFY count(*) OVER recent = 5 AND expected_value > 0
    AND (actual_value < 0.9 * expected_value OR actual_value > 1.1 * expected_value)
