SELECT genre, count(*) AS row_count,
    (SELECT min(genre_name) FROM valid_genres WHERE lower(genre_name) = lower(genre)) AS listed_as
FROM stage_tracks
WHERE genre IS NOT NULL AND genre NOT IN (SELECT genre_name FROM valid_genres)
GROUP BY genre
