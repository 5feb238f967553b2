WITH lines AS (
    SELECT run_id, table_name, metric_name, contains(metric_name, 'duplicate') AS low_is_good,
        CASE WHEN isfinite(metric_value) AND if(low_is_good, metric_value > 0.1, metric_value < 0.9)
            THEN if(low_is_good, '• HIGH ', '• LOW ') || upper(dimension) || ': ' || metric_name || ' = '
                || (100 * metric_value::VARCHAR::DECIMAL(30, 4))::DECIMAL(32, 2) || '%' END AS line
    FROM metric_history
    WHERE contains(metric_name, 'ratio')
    QUALIFY id = max(id) OVER (PARTITION BY run_id, table_name, metric_name)
)
SELECT run_id, table_name, if(count(line) > 0, 'alert', 'passed') AS status, count(line) AS issue_count,
    coalesce(string_agg(line, chr(10) ORDER BY metric_name), 'All metrics within acceptable thresholds.')
        AS body
FROM lines
GROUP BY run_id, table_name
