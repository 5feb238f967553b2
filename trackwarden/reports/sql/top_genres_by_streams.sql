SELECT row_number() OVER (ORDER BY total_streams DESC, genre)::INTEGER AS position, *
FROM (
    SELECT genre, sum(total_streams) AS total_streams, sum(track_count)::BIGINT AS tracks
    FROM fct_streaming_metrics GROUP BY ALL
)
WHERE total_streams IS NOT NULL
QUALIFY position <= 10
