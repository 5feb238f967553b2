SELECT 'check' AS kind, concat_ws('.', model, kind, column_name) AS subject, upper(severity) AS severity,
    failures::DECIMAL(25, 6) AS value,
    format('[{}] {}: {} records', upper(severity), subject, failures) AS message
FROM full_check_suite WHERE failures > 0
UNION ALL
SELECT 'sla', 'freshness', NULL, hours_since_load,
    'SLA VIOLATION: Data is ' || round(hours_since_load, 1) || ' hours stale (SLA: 24h)'
FROM sla_status WHERE NOT sla_met
UNION ALL
SELECT 'metric', metric_name, NULL, metric_value,
    if(metric_name = 'duplicate_ratio', 'HIGH ', 'LOW ') || upper(dimension) || ': ' || metric_name
        || ' = ' || round(100 * metric_value, 2) || '%'
FROM collect_monitor_metrics
WHERE metric_name LIKE '%ratio'
    AND if(metric_name = 'duplicate_ratio', metric_value > 0.1, metric_value < 0.9)
