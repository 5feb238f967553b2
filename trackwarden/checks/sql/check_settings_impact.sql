WITH staged AS (
    SELECT unnest([
        ('row_count', 'all', 'error',
            (count(*) NOT BETWEEN 100 AND 200000)::INTEGER, (count(*) NOT BETWEEN 5000 AND 10000000000)::INTEGER),
        ('recent', 'loaded_at', 'warn',
            (count(*) FILTER (loaded_at BETWEEN '2025-11-30' AND '2025-12-02') = 0)::INTEGER,
            (count(*) FILTER (loaded_at BETWEEN '2025-12-01' AND '2025-12-02') = 0)::INTEGER),
        ('between', 'release_year', 'warn',
            count_if(release_year NOT BETWEEN 2015 AND 2025), count_if(release_year NOT BETWEEN 1990 AND 2026)),
        ('between', 'tempo_bpm', 'warn',
            count_if(tempo_bpm NOT BETWEEN 40 AND 250), count_if(tempo_bpm NOT BETWEEN 30 AND 260)),
        ('between', 'loudness_db', 'warn',
            count_if(loudness_db NOT BETWEEN -60 AND 5), count_if(loudness_db NOT BETWEEN -40 AND 0)),
        ('between', 'popularity_score', 'error',
            count_if(popularity_score NOT BETWEEN 0 AND 100), count_if(popularity_score NOT BETWEEN 1 AND 100)),
        ('between', 'energy', 'error',
            count_if(energy NOT BETWEEN 0 AND 1), count_if(energy NOT BETWEEN -0.001 AND 1.001)),
        ('between', 'danceability', 'error',
            count_if(danceability NOT BETWEEN 0 AND 1), count_if(danceability NOT BETWEEN -0.001 AND 1.001)),
        ('between', 'instrumentalness', 'error',
            count_if(instrumentalness NOT BETWEEN 0 AND 1), count_if(instrumentalness NOT BETWEEN -0.001 AND 1.001)),
        ('between', 'valence', 'error',
            count_if(valence NOT BETWEEN 0 AND 1), count_if(valence NOT BETWEEN -0.001 AND 1.001))
    ]) AS c
    FROM stage_tracks
), measured (model, kind, column_name, severity, old, new) AS (
    SELECT 'stage_tracks', c[1], c[2], c[3], c[4], c[5] FROM staged
    UNION ALL
    SELECT 'dedup_tracks', 'row_count', 'all', 'error',
        (count(*) NOT BETWEEN 1 AND 200000)::INTEGER, (count(*) NOT BETWEEN 1 AND 10000000000)::INTEGER
    FROM dedup_tracks
    UNION ALL
    SELECT 'fct_tracks', 'row_count', 'all', 'error', (count(*) < 100)::INTEGER, (count(*) < 5000)::INTEGER
    FROM fct_tracks
)
SELECT model, kind, column_name, severity,
    coalesce(old, 0)::BIGINT AS old_failures,
    if(old_failures = 0, 'pass', replace(severity, 'error', 'fail')) AS old_status,
    coalesce(new, 0)::BIGINT AS new_failures,
    if(new_failures = 0, 'pass', replace(severity, 'error', 'fail')) AS new_status
FROM measured
