WITH measured AS (
    SELECT unnest([
        ('Completeness', 'track_name_completeness', 0.95, avg((track_name IS NOT NULL)::INTEGER)),
        ('Completeness', 'genre_completeness', 0.9, avg((genre IS NOT NULL)::INTEGER)),
        ('Completeness', 'country_completeness', 0.85, avg((country IS NOT NULL)::INTEGER)),
        ('Accuracy', 'popularity_in_range', 0.999, avg(if(popularity_score BETWEEN 0 AND 100, 1, 0))),
        ('Accuracy', 'audio_features_valid', 0.999,
            avg(if(danceability BETWEEN 0 AND 1 AND energy BETWEEN 0 AND 1 AND valence BETWEEN 0 AND 1, 1, 0))),
        ('Accuracy', 'tempo_reasonable', 0.95, avg(if(tempo_bpm BETWEEN 40 AND 250, 1, 0))),
        ('Consistency', 'genre_fk_valid', 0.99, avg(((genre IS NULL) = (genre_sk IS NULL))::INTEGER)),
        ('Consistency', 'country_fk_valid', 0.99, avg(((country IS NULL) = (country_sk IS NULL))::INTEGER)),
        ('Timeliness', 'data_freshness_hours', 48,
            epoch(TIMESTAMP '2025-12-02' - max(source_loaded_at)) / 3600),
        ('Validity', 'popularity_tier_valid', 1, avg((popularity_tier IS NOT NULL)::INTEGER)),
        ('Validity', 'streaming_counts_positive', 1, avg(if(streaming_counts >= 0, 1, 0))),
        ('Validity', 'release_year_valid', 0.95, avg((release_year BETWEEN 2015 AND 2025)::INTEGER)),
        ('Uniqueness', 'track_id_unique', 1, count(DISTINCT track_key) / nullif(count(*), 0))
    ]) AS m
    FROM fct_tracks
)
SELECT m[1] AS dimension, 'fct_tracks' AS table_name, m[2] AS metric_name,
    round(m[4]::DECIMAL(30, 12), 4)::DECIMAL(14, 4) AS metric_value, m[3]::DECIMAL(6, 3) AS threshold_value,
    if(dimension = 'Timeliness', m[4] <= m[3], m[4] >= m[3]) AS passed
FROM measured
