SELECT track_key, source_id, track_name, artists, album_name, genre, country, record_label,
    popularity_score, streaming_counts, loaded_at, duplicate_count
FROM best_rows_by_input
WHERE input = 'reloads'
