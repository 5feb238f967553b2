SELECT artist_id, artist_name_normalized, mode(artist_name ORDER BY artist_name) AS artist_name,
    count(DISTINCT artist_name) AS spelling_count, count(*) AS credit_count
FROM credited_tracks
GROUP BY artist_id, artist_name_normalized
