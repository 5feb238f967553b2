SELECT track_key, track_name, artists, album_name, streaming_tier, release_decade, audio_profile,
    loudness_category, danceability_category, valence_category
FROM enriched_tracks
