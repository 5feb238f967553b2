SELECT *, count(*) AS row_count, 'Foreign key not found in parent table' AS failure_reason
FROM (
    SELECT 'country' AS relation, country AS orphaned_value
    FROM tracks_raw ANTI JOIN valid_countries ON country = country_code
    UNION ALL
    SELECT 'track', track_id
    FROM track_reloads ANTI JOIN tracks_raw USING (track_id) WHERE track_id IS NOT NULL
    UNION ALL
    SELECT 'label', label FROM track_reloads ANTI JOIN tracks_raw USING (label) WHERE label IS NOT NULL
)
GROUP BY relation, orphaned_value
