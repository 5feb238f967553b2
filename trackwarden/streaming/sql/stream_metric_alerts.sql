SELECT id, table_name, metric_name, run_timestamp, metric_value,
    if(if(contains(metric_name, 'duplicate'), metric_value > 0.1, metric_value < 0.9), 'raised', 'cleared')
        AS transition
FROM metric_history
WHERE contains(metric_name, 'ratio') AND isfinite(metric_value)
QUALIFY transition != lag(transition, 1, 'cleared')
    OVER (PARTITION BY table_name, metric_name ORDER BY run_timestamp, id)
