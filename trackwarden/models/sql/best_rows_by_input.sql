-- The best row of each track among the catalogue rows, among the reloads, and among both.
WITH inputs AS (
    SELECT * EXCLUDE (batch_no), unnest([if(batch_no IS NULL, 'catalog', 'reloads'), 'both']) AS input
    FROM staged_rows
)
SELECT *, 1 AS duplicate_rank, count(*) OVER track AS duplicate_count, duplicate_count > 1 AS had_duplicates
FROM inputs
WINDOW track AS (PARTITION BY input, lower(track_name), lower(artists), lower(coalesce(album_name, '')))
QUALIFY 1 = row_number() OVER (
    track ORDER BY popularity_score DESC, streaming_counts DESC, track_key, source_id, track_name, artists,
        album_name, genre, country, record_label, release_date_raw, release_year, release_month, energy,
        danceability, instrumentalness, valence, mood_score, tempo_bpm, loudness_db, popularity_tier,
        tempo_category, energy_category, loaded_at
)
