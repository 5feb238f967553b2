SELECT table_name, count(present) AS row_count, sum(streams)::DECIMAL(38, 0) AS total_streams
FROM unnest([
    'dim_artists', 'dim_genres', 'dim_labels', 'dim_countries', 'dim_date',
    'fct_tracks', 'fct_streaming_metrics', 'dq_metrics_summary'
]) AS marts (table_name)
LEFT JOIN (
    SELECT 'dim_artists' AS present, total_streams AS streams FROM dim_artists
    UNION ALL SELECT 'dim_genres', total_streams FROM dim_genres
    UNION ALL SELECT 'dim_labels', total_streams FROM dim_labels
    UNION ALL SELECT 'dim_countries', total_streams FROM dim_countries
    UNION ALL SELECT 'dim_date', NULL FROM dim_date
    UNION ALL SELECT 'fct_tracks', streaming_counts FROM fct_tracks
    UNION ALL SELECT 'fct_streaming_metrics', total_streams FROM fct_streaming_metrics
    UNION ALL SELECT 'dq_metrics_summary', NULL FROM dq_metrics_summary
) ON present = table_name
GROUP BY table_name
