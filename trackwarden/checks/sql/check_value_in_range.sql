WITH tested AS (
    SELECT track_id, unnest([
        ('popularity', popularity, 0, 100, true), ('energy', energy, 0, 1, true),
        ('tempo', tempo, 40, 250, false), ('loudness', loudness, -60, 5, false)
    ]) AS r
    FROM source_values
)
SELECT r[1] AS column_name, track_id, r[2] AS tested_value,
    r[3]::DOUBLE AS min_bound, r[4]::DOUBLE AS max_bound,
    CASE WHEN r[2] < r[3] THEN 'BELOW_MIN' WHEN r[2] > r[4] THEN 'ABOVE_MAX'
        WHEN r[2] IS NULL AND r[5] THEN 'NULL_VALUE' END AS failure_reason
FROM tested
WHERE failure_reason IS NOT NULL
