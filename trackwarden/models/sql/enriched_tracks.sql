-- Deduplicated tracks with their labels and standing.
WITH placed AS (
    SELECT *,
        count(*) OVER peers AS genre_size,
        count(popularity_score) OVER peers AS scored,
        sum(popularity_score) OVER peers AS score_total,
        avg(streaming_counts) OVER peers AS mean_streams,
        rank() OVER (peers ORDER BY popularity_score) - 1 AS less_popular,
        rank() OVER (ORDER BY streaming_counts) - 1 AS less_streamed,
        count(*) OVER () AS catalog_size
    FROM dedup_tracks
    WINDOW peers AS (PARTITION BY genre)
)
SELECT * EXCLUDE (genre_size, scored, score_total, mean_streams, less_popular, less_streamed, catalog_size),
    -- The descriptive labels of a track and their bounds.
    CASE
        WHEN streaming_counts >= 1000000000 THEN 'Billion Club'
        WHEN streaming_counts >= 500000000 THEN '500M+'
        WHEN streaming_counts >= 100000000 THEN '100M+'
        WHEN streaming_counts >= 50000000 THEN '50M+'
        WHEN streaming_counts >= 10000000 THEN '10M+'
        WHEN streaming_counts >= 1000000 THEN '1M+'
        WHEN streaming_counts >= 100000 THEN '100K+'
        ELSE 'Under 100K'
    END AS streaming_tier,
    CASE
        WHEN release_year >= 2020 THEN '2020s'
        WHEN release_year >= 2015 THEN '2015-2019'
        ELSE 'Pre-2015'
    END AS release_decade,
    CASE
        WHEN instrumentalness > 0.5 THEN 'Instrumental'
        WHEN energy > 0.7 AND danceability > 0.6 THEN 'High Energy Dance'
        WHEN valence > 0.7 AND energy > 0.5 THEN 'Upbeat'
        WHEN valence < 0.3 AND energy < 0.4 THEN 'Melancholic'
        WHEN danceability > 0.7 THEN 'Dance'
        WHEN energy < 0.4 THEN 'Chill'
        ELSE 'Balanced'
    END AS audio_profile,
    CASE
        WHEN loudness_db >= -5 THEN 'Very Loud'
        WHEN loudness_db >= -8 THEN 'Loud'
        WHEN loudness_db >= -12 THEN 'Moderate'
        WHEN loudness_db >= -20 THEN 'Quiet'
        ELSE 'Very Quiet'
    END AS loudness_category,
    CASE
        WHEN danceability >= 0.8 THEN 'Very Danceable'
        WHEN danceability >= 0.6 THEN 'Danceable'
        WHEN danceability >= 0.4 THEN 'Moderate'
        ELSE 'Low Danceability'
    END AS danceability_category,
    CASE
        WHEN valence >= 0.8 THEN 'Very Positive'
        WHEN valence >= 0.6 THEN 'Positive'
        WHEN valence >= 0.4 THEN 'Neutral'
        WHEN valence >= 0.2 THEN 'Melancholic'
        ELSE 'Very Dark'
    END AS valence_category,
    if(genre IS NULL, NULL, genre_size) AS genre_track_count,
    if(genre IS NULL, NULL, score_total / scored) AS genre_avg_popularity,
    if(genre IS NULL, NULL, mean_streams) AS genre_avg_streams,
    CASE WHEN genre IS NULL OR scored = 0 THEN 'Unknown'
        WHEN 2 * scored * popularity_score >= 3 * score_total THEN 'Above Average'
        WHEN 4 * scored * popularity_score >= 3 * score_total THEN 'Average'
        ELSE 'Below Average' END AS relative_popularity,
    round((100 * less_popular / greatest(genre_size - 1, 1))::DECIMAL(30, 10), 2)::DECIMAL(5, 2)
        AS popularity_percentile_in_genre,
    round((100 * less_streamed / greatest(catalog_size - 1, 1))::DECIMAL(30, 10), 2)::DECIMAL(5, 2)
        AS streaming_percentile,
    genre_size > 1 AND 10 * less_popular >= 9 * (genre_size - 1) AS is_genre_hit
FROM placed
