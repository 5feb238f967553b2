SELECT row_number() OVER (ORDER BY total_streams DESC, genre, country, release_year)::INTEGER AS position,
    genre, country, release_year, track_count, total_streams, avg_popularity
FROM fct_streaming_metrics
WHERE total_streams IS NOT NULL
QUALIFY position <= 20
