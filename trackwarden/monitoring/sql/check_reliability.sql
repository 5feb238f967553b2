WITH results AS (
    SELECT *, status = 'pass' AS passed,
        lag(passed) OVER (PARTITION BY model_name, test_name ORDER BY id) AS passed_before,
        if(isfinite(execution_time_seconds), execution_time_seconds, NULL) AS seconds
    FROM check_history
    WHERE status != 'skipped'
)
SELECT test_name, count(*) AS result_count, count(DISTINCT model_name) AS model_count,
    avg(passed::INTEGER) AS pass_rate, count(model_name) FILTER (passed != passed_before) AS flips,
    median(seconds) AS median_seconds, quantile_cont(seconds, 0.95) AS p95_seconds
FROM results
GROUP BY test_name
