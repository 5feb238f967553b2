WITH findings AS (
    SELECT DISTINCT ON (track_id) * FROM detect_sudden_changes ORDER BY loaded_at DESC
)
SELECT id AS previous_id, if(id IS NULL, loaded_at, detected_at) AS detected_at,
    coalesce(anomaly_type, 'sudden_change') AS anomaly_type,
    coalesce(table_name, 'track_reloads') AS table_name,
    if(id IS NULL, 'stream_count', column_name) AS column_name,
    coalesce(record_identifier, track_id) AS record_identifier,
    coalesce(findings.expected_value, entry.expected_value) AS expected_value,
    coalesce(findings.actual_value, entry.actual_value) AS actual_value,
    if(id IS NULL, false, resolved) AS resolved,
    CASE WHEN id IS NULL THEN 'inserted' WHEN track_id IS NULL THEN 'kept' ELSE 'updated' END AS action
FROM anomaly_log AS entry
FULL JOIN findings ON track_id = CASE
    WHEN anomaly_type = 'sudden_change' AND table_name = 'track_reloads' AND column_name = 'stream_count'
        AND resolved IS NOT TRUE THEN record_identifier END
