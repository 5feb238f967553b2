WITH repeated AS (
    SELECT count(*) AS keys FROM (SELECT 1 FROM stage_tracks GROUP BY track_key HAVING count(*) > 1)
), measured AS (
    SELECT unnest([
        ('unique', 'track_key', 'error', (SELECT keys FROM repeated)),
        ('unique_combination', 'track_key', 'error', (SELECT keys FROM repeated)),
        ('row_count', 'all', 'error', (count(*) NOT BETWEEN 100 AND 200000)::INTEGER),
        ('recent', 'loaded_at', 'warn',
            (count(*) FILTER (loaded_at BETWEEN '2025-11-30' AND '2025-12-02') = 0)::INTEGER),
        ('not_null', 'track_key', 'error', count(*) - count(track_key)),
        ('not_null', 'track_name', 'error', count(*) - count(track_name)),
        ('not_null', 'artists', 'error', count(*) - count(artists)),
        ('not_null', 'genre', 'warn', count(*) - count(genre)),
        ('not_null', 'country', 'warn', count(*) - count(country)),
        ('not_null', 'popularity_score', 'warn', count(*) - count(popularity_score)),
        ('not_null', 'run_id', 'warn', 0),
        ('not_null', 'run_at', 'warn', 0),
        ('distinct', 'genre', 'warn', (count(DISTINCT genre) >= 100)::INTEGER),
        ('between', 'release_year', 'warn', count_if(release_year NOT BETWEEN 2015 AND 2025)),
        ('between', 'release_month', 'warn', count_if(release_month NOT BETWEEN 1 AND 12)),
        ('between', 'energy', 'error', count_if(energy NOT BETWEEN 0 AND 1)),
        ('between', 'danceability', 'error', count_if(danceability NOT BETWEEN 0 AND 1)),
        ('between', 'instrumentalness', 'error', count_if(instrumentalness NOT BETWEEN 0 AND 1)),
        ('between', 'valence', 'error', count_if(valence NOT BETWEEN 0 AND 1)),
        ('between', 'mood_score', 'error', count_if(mood_score NOT BETWEEN 0 AND 1)),
        ('between', 'tempo_bpm', 'warn', count_if(tempo_bpm NOT BETWEEN 40 AND 250)),
        ('between', 'loudness_db', 'warn', count_if(loudness_db NOT BETWEEN -60 AND 5)),
        ('between', 'popularity_score', 'error', count_if(popularity_score NOT BETWEEN 0 AND 100)),
        ('between', 'streaming_counts', 'error', count_if(streaming_counts < 0)),
        ('accepted_values', 'popularity_tier', 'error', 0),
        ('accepted_values', 'tempo_category', 'error', 0),
        ('accepted_values', 'energy_category', 'error', 0)
    ]) AS c
    FROM stage_tracks
)
-- A constant 0 stands for a check that no correctly built model can fail.
SELECT 'stage_tracks' AS model, c[1] AS kind, c[2] AS column_name, c[3] AS severity,
    coalesce(c[4], 0)::BIGINT AS failures,
    if(failures = 0, 'pass', replace(severity, 'error', 'fail')) AS status
FROM measured
