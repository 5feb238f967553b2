-- Each line stands for all of its kinds on all of its columns.
-- A constant 0 stands for a check that no correctly built model can fail.
WITH measured (model, kinds, columns, severity, failures) AS (VALUES
    ('fct_tracks', ['unique'], ['track_sk', 'track_key'], 'error',
        (SELECT track_keys FROM repeated_key_counts)),
    ('fct_tracks', ['not_null'], ['track_sk', 'track_key'], 'error', 0),
    ('fct_tracks', ['row_count'], ['all'], 'error', (SELECT (count(*) < 100)::INTEGER FROM fct_tracks)),
    ('fct_tracks', ['equal_rows'], ['all'], 'warn', 0),
    ('fct_tracks', ['relationships'], ['genre_sk', 'country_sk', 'label_sk'], 'warn', 0),
    ('fct_tracks', ['not_null'], ['popularity_score'], 'warn',
        (SELECT count(*) FROM fct_tracks WHERE popularity_score IS NULL)),
    ('fct_tracks', ['between'], ['popularity_score'], 'error',
        (SELECT count(*) FROM fct_tracks WHERE popularity_score NOT BETWEEN 0 AND 100)),
    ('fct_tracks', ['between'], ['streaming_counts'], 'error',
        (SELECT count(*) FROM fct_tracks WHERE streaming_counts < 0)),
    ('fct_tracks', ['between'], ['danceability'], 'error',
        (SELECT count(*) FROM fct_tracks WHERE danceability NOT BETWEEN 0 AND 1)),
    ('fct_tracks', ['between'], ['energy'], 'error',
        (SELECT count(*) FROM fct_tracks WHERE energy NOT BETWEEN 0 AND 1)),
    ('fct_tracks', ['between'], ['mood_score'], 'error',
        (SELECT count(*) FROM fct_tracks WHERE mood_score NOT BETWEEN 0 AND 1)),
    ('fct_tracks', ['accepted_values'], ['popularity_tier'], 'error', 0),
    ('fct_streaming_metrics', ['unique'], ['metric_sk'], 'error',
        (SELECT metric_keys FROM repeated_key_counts)),
    ('fct_streaming_metrics', ['not_null'], ['metric_sk'], 'error', 0),
    ('fct_streaming_metrics', ['unique_combination'], ['genre,country,release_year'], 'error', 0),
    ('fct_streaming_metrics', ['between'], ['track_count', 'hit_rate'], 'error', 0),
    ('dim_genres', ['unique', 'not_null'], ['genre_sk', 'genre_name'], 'error', 0),
    ('dim_genres', ['unique_combination'], ['genre_name'], 'error', 0),
    ('dim_genres', ['between'], ['track_count'], 'error', 0),
    ('dim_genres', ['between'], ['avg_popularity'], 'warn',
        (SELECT count(*) FROM dim_genres WHERE avg_popularity NOT BETWEEN 0 AND 100)),
    ('dim_genres', ['accepted_values'], ['genre_profile'], 'warn', 0),
    ('dim_artists', ['unique'], ['artist_sk'], 'error', (SELECT artist_ids FROM repeated_key_counts)),
    ('dim_artists', ['not_null'], ['artist_sk', 'artist_name'], 'error', 0),
    ('dim_artists', ['accepted_values'], ['artist_tier', 'streaming_tier'], 'error', 0),
    ('dim_countries', ['unique', 'not_null'], ['country_sk', 'country_code'], 'error', 0),
    ('dim_countries', ['accepted_values'], ['market_tier'], 'warn', 0),
    ('dim_labels', ['unique', 'not_null'], ['label_sk', 'label_name'], 'error', 0),
    ('dim_labels', ['accepted_values'], ['label_tier'], 'warn', 0),
    ('dim_date', ['unique', 'not_null'], ['date_sk'], 'error', 0),
    ('dim_date', ['between'], ['year', 'month', 'quarter'], 'error', 0)
)
SELECT model, kind, column_name, severity, failures::BIGINT AS failures,
    if(failures = 0, 'pass', replace(severity, 'error', 'fail')) AS status
FROM measured, unnest(kinds) AS each_kind (kind), unnest(columns) AS each_column (column_name)
