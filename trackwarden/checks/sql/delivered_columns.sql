-- Every column of the two raw tables, and whether it holds text, numbers or times.
WITH kinds (holds, names) AS (VALUES
    ('text', ['track_id', 'track_name', 'artist_name', 'album_name', 'genre', 'release_date', 'country',
        'label', 'source_file']),
    ('number', ['explicit', 'energy', 'danceability', 'instrumentalness', 'tempo', 'loudness', 'duration_ms',
        'musical_key', 'musical_mode', 'popularity', 'stream_count', 'batch_no']),
    ('time', ['loaded_at'])
)
SELECT table_name, column_name, holds
FROM kinds, unnest(names) AS names (column_name), unnest(['tracks_raw', 'track_reloads']) AS raw (table_name)
WHERE (table_name, column_name) != ('tracks_raw', 'batch_no')
