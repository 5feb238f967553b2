SELECT (row_number() OVER (ORDER BY track_key, track_name, artists, album_name))::INTEGER AS position,
    track_key, track_name, artists, album_name, genre, country, popularity_score, popularity_tier,
    streaming_counts, danceability, energy, valence, tempo_bpm
FROM dedup_tracks
QUALIFY position <= 20
