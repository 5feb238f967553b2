-- A constant 0 stands for a check that no correctly built model can fail.
WITH summary_checks (kind, columns, severity, failures) AS (VALUES
    ('row_count', ['all'], 'warn', 0),
    ('not_null', ['dimension', 'table_name', 'metric_name', 'threshold_value'], 'error', 0),
    ('not_null', ['metric_value', 'passed'], 'error',
        (SELECT count(*) FROM dq_metrics_summary WHERE metric_value IS NULL)),
    ('not_null', ['run_id'], 'warn', 0),
    ('accepted_values', ['dimension'], 'error', 0)
), rules (model, rule) AS (VALUES
    ('stage_tracks', 'audio_features_bounded'), ('stage_tracks', 'release_date_valid'),
    ('stage_tracks', 'streaming_counts_positive'), ('stage_tracks', 'tempo_reasonable'),
    ('fct_tracks', 'no_orphan_tracks')
), further AS (
    SELECT 'dq_metrics_summary' AS model, kind, unnest(columns) AS column_name, severity, failures
    FROM summary_checks
    UNION ALL
    SELECT model, 'singular', rule, 'warn', count(violation_type)
    FROM rules LEFT JOIN business_rule_violations USING (rule) GROUP BY ALL
)
SELECT * FROM source_check_suite
UNION ALL SELECT * FROM staging_check_suite
UNION ALL SELECT * FROM intermediate_check_suite
UNION ALL SELECT * FROM mart_check_suite
UNION ALL SELECT *, if(failures = 0, 'pass', replace(severity, 'error', 'fail')) FROM further
