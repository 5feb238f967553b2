SELECT coalesce(region, 'Unknown') AS region, coalesce(genre_category, 'Unknown') AS genre_category,
    year, season, count(*) AS track_count, count(*) FILTER (is_genre_hit) AS hit_count,
    sum(streaming_counts)::DECIMAL(38, 0) AS total_streams,
    round(avg(popularity_score)::DECIMAL(30, 10), 2)::DECIMAL(12, 2) AS avg_popularity
FROM fct_tracks
JOIN dim_date ON date_sk = release_date_sk
LEFT JOIN dim_countries USING (country_sk)
LEFT JOIN valid_genres ON genre_name = genre
GROUP BY ALL
