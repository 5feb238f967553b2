WITH measured AS (
    SELECT unnest([
        ('Completeness', 'total_rows', count(*)),
        ('Completeness', 'track_name_ratio', count(track_name) / count(*)),
        ('Completeness', 'genre_ratio', count(genre) / count(*)),
        ('Completeness', 'country_ratio', count(country) / count(*)),
        ('Uniqueness', 'total_records', count(*)),
        ('Uniqueness', 'unique_records', count(DISTINCT track_key)),
        ('Uniqueness', 'duplicate_ratio', 1 - count(DISTINCT track_key) / count(*)),
        ('Accuracy', 'popularity_valid_ratio', avg(if(popularity_score BETWEEN 0 AND 100, 1, 0))),
        ('Accuracy', 'danceability_valid_ratio', avg(if(danceability BETWEEN 0 AND 1, 1, 0))),
        ('Accuracy', 'energy_valid_ratio', avg(if(energy BETWEEN 0 AND 1, 1, 0)))
    ]) AS m
    FROM dedup_tracks
    HAVING count(*) > 0
)
SELECT m[1] AS dimension, 'fct_tracks' AS table_name, m[2] AS metric_name,
    if(metric_name = 'duplicate_ratio', round(m[3]::DECIMAL(30, 12), 6), round(m[3]::DECIMAL(30, 12), 4))
        ::DECIMAL(25, 6) AS metric_value,
    if(metric_name = 'duplicate_ratio', metric_value <= 0.1, metric_value >= 0.95) AS passed
FROM measured
