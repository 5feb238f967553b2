SELECT invocation_id, test_name, status, rows_affected::BIGINT AS rows_affected, execution_time_seconds,
    created_at, false AS is_new
FROM check_history
UNION ALL
SELECT invocation_id, check_name, status, failures, execution_time, stored_at, true
FROM archived_checks AS archived
WHERE invocation_id IS NOT NULL AND NOT EXISTS (
    SELECT 1 FROM check_history WHERE invocation_id = archived.invocation_id AND test_name = check_name
)
QUALIFY 1 = row_number() OVER (PARTITION BY invocation_id, check_name ORDER BY stored_at, file_path, position)
