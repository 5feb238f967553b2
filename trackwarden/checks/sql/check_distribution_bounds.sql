WITH usable AS (
    SELECT trim(genre, ' ') AS genre, if(isfinite(energy), energy, NULL) AS energy,
        if(isfinite(tempo), tempo, NULL) AS tempo, if(isfinite(popularity), popularity, NULL) AS popularity,
        stream_count
    FROM tracks_raw
), measured AS (
    SELECT if(grouping(genre) = 1, 'all', 'genre') AS scope, genre, [
        ('energy_median', count(energy), median(energy), 0.2, 0.9),
        ('tempo_mean', count(tempo), avg(tempo), 80, 160),
        ('popularity_mean', count(popularity), avg(popularity), 10, 80),
        ('stream_count_p99', count(stream_count), quantile_cont(stream_count, 0.99), 0, 1e10)
    ] AS statistics
    FROM usable
    GROUP BY ROLLUP (genre)
)
SELECT scope, genre, s[1] AS statistic, s[2] AS value_count, s[3] AS value,
    coalesce(round(s[3], 6) BETWEEN s[4] AND s[5], true) AS passed
FROM measured, unnest(statistics) AS listed (s)
WHERE scope = 'all' OR genre IS NOT NULL
