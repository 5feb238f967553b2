-- The monitor's ratios for each file of the catalogue and each four-hour window of the reloads.
WITH shares AS (
    SELECT table_name, if(table_name = 'tracks_raw', source_file, NULL) AS file,
        if(table_name = 'track_reloads', time_bucket(INTERVAL 4 HOUR, loaded_at), NULL) AS window_start,
        count(*) AS row_count,
        count(DISTINCT (track_name, artist_name, album_name)) AS distinct_rows,
        count(track_name) / count(*) AS track_name_ratio,
        count(genre) / count(*) AS genre_ratio,
        count(country) / count(*) AS country_ratio,
        avg(if(popularity BETWEEN 0 AND 100, 1, 0)) AS popularity_valid_ratio,
        avg(if(danceability BETWEEN 0 AND 1, 1, 0)) AS danceability_valid_ratio,
        avg(if(energy BETWEEN 0 AND 1, 1, 0)) AS energy_valid_ratio
    FROM delivered_rows
    GROUP BY ALL
), rounded AS (
    SELECT table_name, file, window_start, row_count, distinct_rows,
        round(COLUMNS('_ratio$')::DECIMAL(30, 12), 4)::DECIMAL(5, 4)
    FROM shares
)
SELECT *, len(list_filter([*COLUMNS('_ratio$')], lambda ratio: ratio < 0.9)) AS low_ratios FROM rounded
