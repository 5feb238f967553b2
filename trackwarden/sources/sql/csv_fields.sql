-- The fields of every well-shaped line after the header, and what each can be read as.
WITH fields AS (
    SELECT source_file, line_no, line, delivered_at,
        unnest(range(19)) AS field_no,
        unnest([
            'track_id', 'track_name', 'artist_name', 'album_name', 'genre', 'release_date', 'country',
            'label', 'explicit', 'energy', 'danceability', 'instrumentalness', 'tempo', 'loudness',
            'duration_ms', 'musical_key', 'musical_mode', 'popularity', 'stream_count'
        ]) AS column_name,
        unnest(regexp_extract_all(line || ',', '("(?:[^"]|"")*"|[^",]*),', 1)) AS field
    FROM track_csv_lines
    WHERE line_no != 1 AND regexp_full_match(line || ',', '(("([^"]|"")*"|[^",]*),){19}')
)
SELECT *,
    nullif(if(field LIKE '"%', replace(field[2:-2], '""', '"'), field), '') AS text,
    CASE WHEN field_no < 8 THEN 'string' WHEN column_name IN ('duration_ms', 'stream_count') THEN 'bigint'
        WHEN column_name IN ('explicit', 'musical_key', 'musical_mode') THEN 'int' ELSE 'double'
    END AS declared,
    regexp_full_match(text, '-?[0-9]+') AND try_cast(text AS BIGINT) IS NOT NULL AS is_bigint,
    regexp_full_match(text, '-?[0-9]+(\.[0-9]+)?([eE][+-]?[0-9]+)?')
        AND coalesce(isfinite(try_cast(text AS DOUBLE)), false) AS is_double,
    text IS NULL OR CASE declared WHEN 'string' THEN true WHEN 'double' THEN is_double
        WHEN 'bigint' THEN is_bigint ELSE is_bigint AND try_cast(text AS INTEGER) IS NOT NULL END AS readable
FROM fields
