SELECT md5(track_key) AS track_sk, genre_sk, country_sk, label_sk, date_sk AS release_date_sk,
    track.* EXCLUDE (source_id, duplicate_rank, duplicate_count, loaded_at), loaded_at AS source_loaded_at
FROM enriched_tracks AS track
LEFT JOIN dim_genres ON genre_name = genre
LEFT JOIN dim_countries ON country_code = country
LEFT JOIN dim_labels ON label_name = record_label
LEFT JOIN dim_date ON year = release_year AND month = release_month
