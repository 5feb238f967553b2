WITH tested AS (
    SELECT *, unnest([
        ('not_null', 'track_name', 'error', NULL, track_name IS NULL),
        ('not_null', 'artist_name', 'error', NULL, artist_name IS NULL),
        ('not_null', 'album_name', 'warn', NULL, album_name IS NULL),
        ('not_null', 'genre', 'warn', NULL, genre IS NULL),
        ('not_null', 'release_date', 'warn', NULL, release_date IS NULL),
        ('not_null', 'country', 'warn', NULL, country IS NULL),
        ('not_null', 'label', 'warn', NULL, label IS NULL),
        ('not_null', 'loaded_at', 'warn', NULL, loaded_at IS NULL),
        ('length', 'track_name', 'warn', length(track_name), length(track_name) NOT BETWEEN 1 AND 500),
        ('length', 'artist_name', 'warn', length(artist_name), length(artist_name) NOT BETWEEN 1 AND 1000),
        ('between', 'energy', 'error', energy, energy NOT BETWEEN 0 AND 1),
        ('between', 'danceability', 'error', danceability, danceability NOT BETWEEN 0 AND 1),
        ('between', 'instrumentalness', 'error', instrumentalness, instrumentalness NOT BETWEEN 0 AND 1),
        ('between', 'tempo', 'warn', tempo, tempo NOT BETWEEN 40 AND 250),
        ('between', 'loudness', 'warn', loudness, loudness NOT BETWEEN -60 AND 5),
        ('between', 'popularity', 'error', popularity, popularity NOT BETWEEN 0 AND 100),
        ('between', 'stream_count', 'error', stream_count, stream_count < 0)
    ]) AS c
    FROM source_values
)
SELECT c[1] AS kind, c[2] AS column_name, c[3] AS severity, track_id, track_name, artist_name, source_file,
    c[4]::DOUBLE AS tested_value
FROM tested
WHERE c[5]
