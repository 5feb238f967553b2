SELECT run_id, count(*) FILTER (status = 'pass') AS pass_count,
    count(*) FILTER (status = 'warn') AS warn_count, count(*) FILTER (status = 'skipped') AS skip_count,
    count(*) AS total_count, total_count - pass_count - warn_count - skip_count AS error_count,
    if(error_count = 0, 'passed', 'failed') AS gate,
    format('PASS={} WARN={} ERROR={} SKIP={} TOTAL={}',
        pass_count, warn_count, error_count, skip_count, total_count) AS summary
FROM (SELECT run_id, arg_max(status, id) AS status FROM check_history GROUP BY run_id, test_name)
WHERE run_id IS NOT NULL
GROUP BY run_id
