SELECT file AS source_file, row_count, COLUMNS('_ratio$'),
    round((1 - distinct_rows / row_count)::DECIMAL(30, 12), 6)::DECIMAL(7, 6) AS duplicate_ratio,
    (low_ratios + if(duplicate_ratio > 0.1, 1, 0))::INTEGER AS alert_count
FROM raw_row_ratios
WHERE table_name = 'tracks_raw'
