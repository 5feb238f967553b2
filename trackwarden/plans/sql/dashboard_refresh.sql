WITH scores AS (
    SELECT dimension, round(avg(metric_value)::DECIMAL(30, 10), 4) AS score
    FROM dq_metrics_summary GROUP BY dimension
), bounds (dimension, first_bound, second_bound) AS (VALUES
    ('Completeness', 0.9, 0.95), ('Consistency', 0.9, 0.95), ('Accuracy', 0.95, 0.99),
    ('Validity', 0.95, 0.99), ('Uniqueness', 0.99, 1), ('Timeliness', 24, 48)
)
SELECT 'score' AS panel, dimension AS item, score::DECIMAL(38, 4) AS value,
    CASE
        WHEN score IS NULL THEN NULL
        WHEN score >= second_bound THEN if(dimension = 'Timeliness', 'red', 'green')
        WHEN score >= first_bound THEN 'yellow'
        ELSE if(dimension = 'Timeliness', 'green', 'red')
    END AS status
FROM scores JOIN bounds USING (dimension)
UNION ALL SELECT 'metric', metric_name, metric_value, if(passed, 'PASS', 'FAIL') FROM dq_metrics_summary
UNION ALL SELECT 'segment', position::VARCHAR, total_streams::DECIMAL(38, 4), NULL FROM top_streaming_segments
UNION ALL SELECT 'failure', subject, value::DECIMAL(38, 4), severity
FROM quality_monitor_run WHERE kind = 'check'
UNION ALL SELECT 'row_count', table_name, row_count, NULL FROM warehouse_full_refresh
WHERE table_name IN ('fct_tracks', 'dim_artists', 'dim_genres', 'dim_countries', 'dim_labels')
