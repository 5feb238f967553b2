SELECT dimension,
    round(if(
        dimension = 'Timeliness', greatest(0, 1 - avg(metric_value) / avg(threshold_value)), avg(metric_value)
    )::DECIMAL(30, 12), 4)::DECIMAL(14, 4) AS avg_score,
    count(*) FILTER (passed) AS tests_passed, count(*) FILTER (NOT passed) AS tests_failed,
    count(*) AS total_tests
FROM dq_metrics_summary
GROUP BY dimension
