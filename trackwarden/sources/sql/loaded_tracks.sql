SELECT f[1] AS track_id, f[2] AS track_name, f[3] AS artist_name, f[4] AS album_name, f[5] AS genre,
    f[6] AS release_date, f[7] AS country, f[8] AS label, f[9]::INTEGER AS explicit, f[10]::DOUBLE AS energy,
    f[11]::DOUBLE AS danceability, f[12]::DOUBLE AS instrumentalness, f[13]::DOUBLE AS tempo,
    f[14]::DOUBLE AS loudness, f[15]::BIGINT AS duration_ms, f[16]::INTEGER AS musical_key,
    f[17]::INTEGER AS musical_mode, f[18]::DOUBLE AS popularity, f[19]::BIGINT AS stream_count,
    delivered_at AS loaded_at, source_file, line_no
FROM (
    SELECT source_file, line_no, delivered_at, list(text ORDER BY field_no) AS f
    FROM csv_fields GROUP BY ALL HAVING bool_and(readable)
)
