SELECT row_number() OVER (ORDER BY popularity_score DESC, track_name, artists, genre, country)::INTEGER
        AS position,
    track_name, artists, genre, country, popularity_score
FROM stage_tracks
WHERE album_name IS NULL
QUALIFY position <= 20
