WITH tested AS (
    SELECT track_key, track_name, unnest([
        ('audio_features_bounded', 'energy', energy, 0, 1, 'BELOW_ZERO', 'ABOVE_ONE'),
        ('audio_features_bounded', 'danceability', danceability, 0, 1, 'BELOW_ZERO', 'ABOVE_ONE'),
        ('audio_features_bounded', 'instrumentalness', instrumentalness, 0, 1, 'BELOW_ZERO', 'ABOVE_ONE'),
        ('audio_features_bounded', 'valence', valence, 0, 1, 'BELOW_ZERO', 'ABOVE_ONE'),
        ('release_date_valid', 'release_year', release_year, 2015, 2025, 'YEAR_TOO_EARLY', 'YEAR_TOO_LATE'),
        ('streaming_counts_positive', 'streaming_counts', streaming_counts, 0, NULL, 'NEGATIVE_STREAMS', ''),
        ('tempo_reasonable', 'tempo_bpm', tempo_bpm, 40, 250, 'TEMPO_TOO_LOW', 'TEMPO_TOO_HIGH')
    ]) AS r
    FROM stage_tracks
)
SELECT r[1] AS rule, track_key, track_name, r[2] AS column_name, r[3]::DECIMAL(23, 4) AS tested_value,
    if(r[3] < r[4], r[6], r[7]) AS violation_type
FROM tested
WHERE r[3] < r[4] OR r[3] > r[5]
