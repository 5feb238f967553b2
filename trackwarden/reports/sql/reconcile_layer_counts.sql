SELECT genre, count(*) AS raw_rows, count(*) - count(track_name) AS unnamed_rows,
    count(track_name) AS staged_rows, staged_rows - coalesce(max(kept), 0) AS dropped_duplicates,
    coalesce(max(kept), 0) AS fact_rows, coalesce(max(complete), 0) AS aggregated_rows,
    fact_rows - aggregated_rows AS unaggregated_rows
FROM (SELECT trim(genre, ' ') AS genre, track_name FROM tracks_raw)
LEFT JOIN (
    SELECT genre AS kept_genre, count(*) AS kept, count(genre || country || release_year) AS complete
    FROM dedup_tracks GROUP BY genre
) ON genre IS NOT DISTINCT FROM kept_genre
GROUP BY genre
