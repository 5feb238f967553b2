-- All measures of tracks, by genre, by label, by country and by market segment.
-- A mean goes through a wide decimal so that floating-point noise cannot decide a tie.
SELECT
    CASE WHEN grouping(release_year) = 0 THEN 'segment' WHEN grouping(genre) = 0 THEN 'genre'
        WHEN grouping(country) = 0 THEN 'country' ELSE 'label' END AS grain,
    genre, country, record_label, release_year,
    count(*) AS track_count,
    count(DISTINCT artists) AS artist_count,
    count(DISTINCT genre) AS genre_count,
    count(DISTINCT country) AS country_count,
    count(DISTINCT record_label) AS label_count,
    count(DISTINCT release_year) AS years_active,
    mode(genre ORDER BY genre) AS commonest_genre,
    mode(release_decade ORDER BY release_decade) AS dominant_decade,
    min(release_year) AS first_release_year,
    max(release_year) AS last_release_year,
    round(avg(popularity_score)::DECIMAL(30, 10), 2)::DECIMAL(12, 2) AS avg_popularity,
    round(stddev_samp(popularity_score)::DECIMAL(30, 10), 2)::DECIMAL(12, 2) AS stddev_popularity,
    max(popularity_score) AS max_popularity,
    min(popularity_score) AS min_popularity,
    sum(streaming_counts)::DECIMAL(38, 0) AS total_streams,
    ((2 * sum(streaming_counts) + sign(sum(streaming_counts)) * count(streaming_counts))
        // (2 * count(streaming_counts)))::DECIMAL(19, 0) AS avg_streams_per_track,
    max(streaming_counts) AS max_streams,
    min(streaming_counts) AS min_streams,
    round(avg(COLUMNS('^(danceability|energy|valence|instrumentalness|mood_score)$'))::DECIMAL(30, 12), 4)
        ::DECIMAL(5, 4) AS "avg_\1",
    round(avg(COLUMNS('^(tempo|loudness)_(?:bpm|db)$'))::DECIMAL(30, 10), 2)::DECIMAL(6, 2) AS "avg_\1",
    count(*) FILTER (popularity_tier = 'Very Popular') AS very_popular_count,
    count(*) FILTER (popularity_tier = 'Popular') AS popular_count,
    count(*) FILTER (streaming_counts >= 1e9) AS billion_club_count,
    count(*) FILTER (is_genre_hit) AS hit_count,
    count(*) FILTER (energy_category = 'High Energy') AS high_energy_count,
    count(*) FILTER (danceability >= 0.6) AS danceable_count,
    count(*) FILTER (valence >= 0.6) AS positive_mood_count,
    round((hit_count / track_count)::DECIMAL(30, 12), 4)::DECIMAL(5, 4) AS hit_rate,
    round((very_popular_count / track_count)::DECIMAL(30, 12), 4)::DECIMAL(5, 4) AS very_popular_rate,
    round((high_energy_count / track_count)::DECIMAL(30, 12), 4)::DECIMAL(5, 4) AS high_energy_rate,
    round((danceable_count / track_count)::DECIMAL(30, 12), 4)::DECIMAL(5, 4) AS danceable_rate,
    round((positive_mood_count / track_count)::DECIMAL(30, 12), 4)::DECIMAL(5, 4) AS positive_mood_rate
FROM enriched_tracks
GROUP BY GROUPING SETS (genre, record_label, country, (genre, country, release_year))
