-- Each line stands for all of its kinds on all of its columns.
-- A constant 0 stands for a check that no correctly built model can fail.
WITH measured (model, kinds, columns, severity, failures) AS (VALUES
    ('dedup_tracks', ['unique', 'unique_combination'], ['track_key'], 'error',
        (SELECT track_keys FROM repeated_key_counts)),
    ('dedup_tracks', ['not_null'], ['track_key'], 'error', 0),
    ('dedup_tracks', ['row_count'], ['all'], 'error',
        (SELECT (count(*) NOT BETWEEN 1 AND 200000)::INTEGER FROM dedup_tracks)),
    ('dedup_tracks', ['accepted_values'], ['duplicate_rank'], 'error', 0),
    ('dedup_tracks', ['not_null'], ['had_duplicates'], 'warn', 0),
    ('parse_artists', ['unique', 'unique_combination'], ['artist_id'], 'error',
        (SELECT artist_ids FROM repeated_key_counts)),
    ('parse_artists', ['not_null'], ['artist_id', 'artist_name'], 'error', 0),
    ('parse_artists', ['between'], ['track_count'], 'error', 0),
    ('parse_artists', ['between'], ['avg_popularity'], 'warn',
        (SELECT count(*) FROM parse_artists WHERE avg_popularity NOT BETWEEN 0 AND 100)),
    ('parse_artists', ['accepted_values'], ['artist_tier', 'streaming_tier'], 'error', 0),
    ('enrich_tracks', ['unique', 'unique_combination'], ['track_key'], 'error',
        (SELECT track_keys FROM repeated_key_counts)),
    ('enrich_tracks', ['not_null'], ['track_key'], 'error', 0),
    ('enrich_tracks', ['equal_rows'], ['all'], 'error', 0),
    ('enrich_tracks', ['accepted_values'], [
        'streaming_tier', 'release_decade', 'audio_profile',
        'loudness_category', 'danceability_category', 'valence_category'
    ], 'error', 0),
    ('enrich_tracks', ['between'], ['popularity_percentile_in_genre', 'streaming_percentile'], 'error', 0),
    ('enrich_tracks', ['not_null'], ['is_genre_hit'], 'warn', 0)
)
SELECT model, kind, column_name, severity, failures::BIGINT AS failures,
    if(failures = 0, 'pass', replace(severity, 'error', 'fail')) AS status
FROM measured, unnest(kinds) AS each_kind (kind), unnest(columns) AS each_column (column_name)
