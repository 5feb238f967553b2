SELECT file_path, invocation_id, check_name, upper(status) AS status, coalesce(failures, 0) AS failures
FROM archived_checks
WHERE status != 'pass'
