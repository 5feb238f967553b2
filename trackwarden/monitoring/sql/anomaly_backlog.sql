SELECT anomaly_type, coalesce(severity, 'unrated') AS severity, count(*) AS entry_count,
    count(*) FILTER (resolved IS NOT TRUE) AS open_count,
    min(detected_at) FILTER (resolved IS NOT TRUE) AS oldest_open_at,
    median((epoch_us(resolved_at) - epoch_us(detected_at)) / 3600e6)
        FILTER (resolved AND resolved_at >= detected_at) AS median_hours_to_resolve
FROM (SELECT DISTINCT * EXCLUDE (id) FROM anomaly_log)
GROUP BY ALL
