SELECT release_year, sum(streaming_counts)::DECIMAL(38, 0) AS total_streams, count(*) AS tracks
FROM dedup_tracks
WHERE genre IS NOT NULL AND country IS NOT NULL AND release_year BETWEEN 2015 AND 2025
GROUP BY ALL
