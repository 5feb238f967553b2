WITH measured AS (
    SELECT unnest([
        ('not_null', 'track_name', 'error', count(*) - count(track_name)),
        ('not_null', 'artist_name', 'error', count(*) - count(artist_name)),
        ('not_null', 'album_name', 'warn', count(*) - count(album_name)),
        ('not_null', 'genre', 'warn', count(*) - count(genre)),
        ('not_null', 'release_date', 'warn', count(*) - count(release_date)),
        ('not_null', 'country', 'warn', count(*) - count(country)),
        ('not_null', 'label', 'warn', count(*) - count(label)),
        ('not_null', 'loaded_at', 'warn', count(*) - count(loaded_at)),
        ('length', 'track_name', 'warn', count_if(length(track_name) NOT BETWEEN 1 AND 500)),
        ('length', 'artist_name', 'warn', count_if(length(artist_name) NOT BETWEEN 1 AND 1000)),
        ('between', 'energy', 'error', count_if(energy NOT BETWEEN 0 AND 1)),
        ('between', 'danceability', 'error', count_if(danceability NOT BETWEEN 0 AND 1)),
        ('between', 'instrumentalness', 'error', count_if(instrumentalness NOT BETWEEN 0 AND 1)),
        ('between', 'tempo', 'warn', count_if(tempo NOT BETWEEN 40 AND 250)),
        ('between', 'loudness', 'warn', count_if(loudness NOT BETWEEN -60 AND 5)),
        ('between', 'popularity', 'error', count_if(popularity NOT BETWEEN 0 AND 100)),
        ('between', 'stream_count', 'error', count_if(stream_count < 0)),
        ('distinct', 'genre', 'warn', (count(DISTINCT genre) >= 100)::INTEGER),
        ('distinct', 'country', 'warn', (count(DISTINCT country) >= 200)::INTEGER),
        ('median', 'energy', 'warn', (median(energy) NOT BETWEEN 0.2 AND 0.9)::INTEGER),
        ('mean', 'tempo', 'warn', (avg(tempo) NOT BETWEEN 80 AND 160)::INTEGER),
        ('mean', 'popularity', 'warn', (avg(popularity) NOT BETWEEN 10 AND 80)::INTEGER),
        ('quantile', 'stream_count', 'warn',
            (quantile_cont(stream_count, 0.99) NOT BETWEEN 0 AND 1e10)::INTEGER)
    ]) AS c
    FROM source_values
)
SELECT 'tracks_raw' AS model, c[1] AS kind, c[2] AS column_name, c[3] AS severity,
    coalesce(c[4], 0)::BIGINT AS failures,
    if(failures = 0, 'pass', replace(severity, 'error', 'fail')) AS status
FROM measured
