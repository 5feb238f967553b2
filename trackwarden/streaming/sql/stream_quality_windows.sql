SELECT window_start, window_start + INTERVAL 4 HOUR AS window_end, row_count, COLUMNS('_ratio$'),
    low_ratios > 0 AS has_alert
FROM raw_row_ratios
WHERE table_name = 'track_reloads'
