SELECT table_name, slot + INTERVAL 4 HOUR AS gap_start,
    lead(slot) OVER (PARTITION BY table_name ORDER BY slot) AS gap_end,
    date_diff('hour', gap_start, gap_end) // 4 AS missed_runs
FROM (
    SELECT DISTINCT table_name, time_bucket(INTERVAL 4 HOUR, run_timestamp) AS slot
    FROM metric_history WHERE metric_name = 'total_rows'
)
QUALIFY missed_runs > 0
