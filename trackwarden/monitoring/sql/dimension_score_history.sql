WITH means AS (
    SELECT run_id, table_name, dimension, min(run_timestamp) AS run_at,
        avg(metric_value) FILTER (isfinite(metric_value)) AS avg_score, avg(threshold_value) AS allowed,
        count(*) FILTER (passed) AS tests_passed, count(*) AS total_tests
    FROM (
        SELECT * FROM metric_history WHERE threshold_value IS NOT NULL
        QUALIFY id = max(id) OVER (PARTITION BY run_id, table_name, metric_name)
    )
    GROUP BY ALL
)
SELECT * EXCLUDE (allowed) REPLACE (
    CASE WHEN dimension != 'Timeliness' THEN avg_score WHEN avg_score IS NULL OR allowed = 0 THEN 0
        ELSE 1 - least(1, avg_score / allowed) END AS avg_score
)
FROM means
