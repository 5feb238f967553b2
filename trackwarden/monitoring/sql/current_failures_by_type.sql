SELECT model_name, test_name,
    -- The type of a check, by the first of these texts that its name contains.
    CASE
        WHEN contains(test_name, 'not_null') THEN 'NULL Check'
        WHEN contains(test_name, 'unique') THEN 'Uniqueness'
        WHEN contains(test_name, 'accepted_values') THEN 'Valid Values'
        WHEN contains(test_name, 'relationship') THEN 'FK Reference'
        WHEN contains(test_name, 'expect') THEN 'Expectation'
        ELSE 'Other'
    END AS test_type,
    if(starts_with(test_name, 'source_'), 'ERROR', 'WARN') AS severity,
    status, rows_affected::BIGINT AS failed_records
FROM check_history
WHERE model_name IS NOT NULL
QUALIFY id = max(id) OVER (PARTITION BY model_name, test_name) AND rows_affected > 0
