SELECT track_key, track_name, artists, album_name, position, artist_name, artist_name_normalized, artist_id
FROM credited_tracks
