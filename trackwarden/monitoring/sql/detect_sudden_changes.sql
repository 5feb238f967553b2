SELECT track_id, loaded_at, lag(loaded_at) OVER in_order AS previous_loaded_at,
    lag(max(stream_count)) OVER in_order AS expected_value, max(stream_count) AS actual_value,
    if(actual_value < expected_value, 'drop', 'jump') AS direction,
    100 * (actual_value - expected_value)::DOUBLE / expected_value AS deviation_percent
FROM track_reloads
WHERE track_id IS NOT NULL AND stream_count >= 0
GROUP BY track_id, loaded_at
WINDOW in_order AS (PARTITION BY track_id ORDER BY loaded_at)
QUALIFY expected_value > 0 AND (actual_value < expected_value OR actual_value >= 2::HUGEINT * expected_value)
