-- The rows of both raw tables, with the name of their table.
SELECT 'tracks_raw' AS table_name, * FROM tracks_raw
UNION ALL BY NAME SELECT 'track_reloads' AS table_name, * FROM track_reloads
