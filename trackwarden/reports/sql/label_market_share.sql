WITH labels AS (
    SELECT country, release_year, record_label, count(*) AS track_count,
        sum(streaming_counts)::DECIMAL(38, 0) AS label_streams,
        sum(label_streams) OVER (PARTITION BY country, release_year) AS market_streams
    FROM dedup_tracks
    WHERE country IS NOT NULL AND release_year BETWEEN 2015 AND 2025 AND streaming_counts > 0
    GROUP BY country, release_year, record_label
)
SELECT *, round((label_streams::DOUBLE / market_streams)::DECIMAL(30, 13), 4)::DECIMAL(5, 4) AS market_share,
    row_number() OVER (PARTITION BY country, release_year ORDER BY label_streams DESC, record_label)::INTEGER
        AS position
FROM labels
WHERE record_label != ''
QUALIFY position <= 3
