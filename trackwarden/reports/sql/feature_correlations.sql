WITH features AS (
    SELECT unnest([
        'danceability', 'energy', 'valence', 'tempo_bpm', 'loudness_db',
        'popularity_score', 'streaming_counts'
    ]) AS name, unnest(range(1, 8)) AS place
), tracks AS (
    SELECT [danceability, energy, valence, tempo_bpm, loudness_db, popularity_score, streaming_counts]
        ::DOUBLE[] AS v
    FROM dedup_tracks
    WHERE danceability IS NOT NULL
)
SELECT a.name AS x, b.name AS y, count(v) AS pair_count,
    nullif(corr(v[a.place], v[b.place]), 'NaN') AS correlation
FROM features AS a
JOIN features AS b ON true
LEFT JOIN tracks ON v[a.place] IS NOT NULL AND v[b.place] IS NOT NULL
GROUP BY ALL
