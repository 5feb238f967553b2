-- The raw tracks with NaN as null.
SELECT * REPLACE (
    if(isnan(energy), NULL, energy) AS energy,
    if(isnan(danceability), NULL, danceability) AS danceability,
    if(isnan(instrumentalness), NULL, instrumentalness) AS instrumentalness,
    if(isnan(tempo), NULL, tempo) AS tempo,
    if(isnan(loudness), NULL, loudness) AS loudness,
    if(isnan(popularity), NULL, popularity) AS popularity
)
FROM tracks_raw
