SELECT row_number() OVER (ORDER BY streaming_counts DESC, track_name, artists, album_name)::INTEGER
        AS position,
    track_name, artists, album_name, genre, streaming_counts, popularity_score
FROM dedup_tracks
WHERE streaming_counts IS NOT NULL
QUALIFY position <= 10
