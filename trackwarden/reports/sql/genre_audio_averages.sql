SELECT row_number() OVER (ORDER BY avg_danceability DESC, genre)::INTEGER AS position, *
FROM (
    SELECT genre,
        round(avg(COLUMNS('^(danceability|energy|valence)$'))::DECIMAL(30, 12), 3)::DECIMAL(5, 3) AS "avg_\1",
        round(avg(tempo_bpm)::DECIMAL(30, 10), 1)::DECIMAL(6, 1) AS avg_tempo
    FROM dedup_tracks GROUP BY genre
)
WHERE avg_danceability IS NOT NULL
QUALIFY position <= 10
