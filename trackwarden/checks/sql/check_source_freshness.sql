SELECT table_name, split_part(source_file, '/', 2) AS feed, max(loaded_at) AS last_update,
    round((epoch(TIMESTAMP '2025-12-01 12:00' - last_update) / 3600)::DECIMAL(30, 10), 2)::DECIMAL(12, 2)
        AS hours_stale,
    CASE WHEN last_update < '2025-11-29 12:00' THEN 'error'
        WHEN last_update < '2025-11-30 12:00' THEN 'warn' ELSE 'pass' END AS status
FROM delivered_rows
GROUP BY table_name, feed
