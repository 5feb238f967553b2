SELECT calendar_months.*, count(track_key) AS track_count, sum(streaming_counts)::DECIMAL(38, 0) AS total_streams
FROM calendar_months
LEFT JOIN dedup_tracks ON year = release_year AND month = release_month
GROUP BY ALL
