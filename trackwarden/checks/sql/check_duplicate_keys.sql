SELECT if(grouping(track_id) = 0, 'unique', 'unique_combination') AS check_name,
    track_id, track_name, artist_name, album_name, count(*) AS row_count
FROM tracks_raw
GROUP BY GROUPING SETS (track_id, (track_name, artist_name, album_name))
HAVING row_count > 1 AND (grouping(track_id) = 1 OR track_id IS NOT NULL)
