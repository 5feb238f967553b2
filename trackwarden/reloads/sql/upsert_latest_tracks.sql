SELECT history.* EXCLUDE (version, valid_from, valid_to, is_current), valid_from AS loaded_at,
    CASE WHEN known_until IS NULL THEN 'inserted' WHEN valid_from > known_until THEN 'updated' ELSE 'kept'
    END AS action
FROM snapshot_track_history AS history
LEFT JOIN (SELECT track_id, max(loaded_at) AS known_until FROM tracks_raw GROUP BY ALL) USING (track_id)
WHERE is_current
