WITH matches AS (
    SELECT 'genre' AS request, * FROM fct_tracks WHERE genre = 'fogjazz'
    UNION ALL SELECT 'country', * FROM fct_tracks WHERE country = 'XD'
    UNION ALL SELECT 'tier', * FROM fct_tracks WHERE popularity_tier = 'Very Popular'
    UNION ALL SELECT 'year', * FROM fct_tracks WHERE release_year = 2018
    UNION ALL SELECT 'combined', * FROM fct_tracks
    WHERE genre IN ('glasspop', 'brickrock') AND country IN ('XA', 'XB')
        AND popularity_tier IN ('Moderate', 'Popular') AND release_year BETWEEN 2020 AND 2025
)
SELECT request, track_sk, track_name, artists, album_name, genre, country, popularity_tier, release_year,
    popularity_score, streaming_counts, streaming_percentile
FROM matches
