SELECT track_key, track_name, artists, album_name, genre, popularity_tier,
    count(*) OVER peers AS peer_count, median(streaming_counts) OVER peers AS expected_value,
    streaming_counts AS actual_value,
    100 * (actual_value - expected_value) / expected_value AS deviation_percent
FROM dedup_tracks
WHERE genre IS NOT NULL AND streaming_counts >= 0
WINDOW peers AS (PARTITION BY genre, popularity_tier)
QUALIFY peer_count >= 10 AND expected_value > 0 AND actual_value >= 25 * expected_value
