WITH segments AS (
    SELECT input, genre, country, release_year, count(*) AS tracks,
        sum(streaming_counts)::DECIMAL(38, 0) AS streams,
        round(avg(popularity_score)::DECIMAL(30, 10), 2)::DECIMAL(12, 2) AS popularity
    FROM best_rows_by_input
    WHERE genre IS NOT NULL AND country IS NOT NULL AND release_year IS NOT NULL
    GROUP BY ALL
)
SELECT genre, country, release_year,
    CASE WHEN a.tracks IS NULL THEN 'added' WHEN b.tracks IS NULL THEN 'removed' ELSE 'changed'
    END AS change_type,
    a.tracks AS old_track_count, b.tracks AS new_track_count,
    a.streams AS old_total_streams, b.streams AS new_total_streams,
    a.popularity AS old_avg_popularity, b.popularity AS new_avg_popularity
FROM (SELECT * FROM segments WHERE input = 'catalog') AS a
FULL JOIN (SELECT * FROM segments WHERE input = 'both') AS b USING (genre, country, release_year)
WHERE (a.tracks, a.streams, a.popularity) IS DISTINCT FROM (b.tracks, b.streams, b.popularity)
