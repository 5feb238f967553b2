SELECT track_key, track_name, artists, album_name, genre, genre_track_count, genre_avg_popularity,
    genre_avg_streams, relative_popularity, popularity_percentile_in_genre, streaming_percentile, is_genre_hit
FROM enriched_tracks
