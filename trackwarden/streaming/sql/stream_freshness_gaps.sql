WITH silences AS (
    SELECT feed, loaded_at AS gap_start,
        lead(loaded_at) OVER (PARTITION BY feed ORDER BY loaded_at) AS gap_end,
        (epoch_us(gap_end) - epoch_us(gap_start)) / 3600e6 AS hours
    FROM (SELECT DISTINCT split_part(source_file, '/', 2) AS feed, loaded_at FROM track_reloads)
)
SELECT feed, gap_start, gap_end, round(hours::DECIMAL(30, 10), 2)::DECIMAL(12, 2) AS gap_hours,
    if(hours > 48, 'error', 'warn') AS status
FROM silences
WHERE hours > 24
