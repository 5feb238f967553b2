SELECT batch_no,
    CASE WHEN track_name IS NULL THEN 'track_name'
        WHEN artist_name IS NULL THEN 'artist_name'
        WHEN if(isnan(energy), NULL, energy) NOT BETWEEN 0 AND 1 THEN 'energy'
        WHEN if(isnan(danceability), NULL, danceability) NOT BETWEEN 0 AND 1 THEN 'danceability'
        WHEN if(isnan(instrumentalness), NULL, instrumentalness) NOT BETWEEN 0 AND 1 THEN 'instrumentalness'
        WHEN if(isnan(popularity), NULL, popularity) NOT BETWEEN 0 AND 100 THEN 'popularity'
        WHEN stream_count < 0 THEN 'stream_count' ELSE 'accepted' END AS outcome,
    count(*) AS row_count, sum(stream_count)::DECIMAL(38, 0) AS total_streams
FROM track_reloads
GROUP BY ALL
