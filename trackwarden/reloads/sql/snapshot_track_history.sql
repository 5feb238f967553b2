WITH versions AS (
    SELECT DISTINCT ON (track_id, loaded_at) track_id, loaded_at AS valid_from, track_name, artist_name,
        album_name, genre, country, label, if(isnan(popularity), NULL, popularity) AS popularity, stream_count
    FROM delivered_rows
    WHERE track_id IS NOT NULL
    ORDER BY stream_count DESC, if(isnan(popularity), NULL, popularity) DESC,
        track_name, artist_name, album_name, genre, country, label
)
SELECT *, (row_number() OVER in_order)::INTEGER AS version, lead(valid_from) OVER in_order AS valid_to,
    valid_to IS NULL AS is_current
FROM versions
WINDOW in_order AS (PARTITION BY track_id ORDER BY valid_from)
