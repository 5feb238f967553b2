WITH members (listing, member_name, track_count, avg_popularity, total_streams) AS (
    SELECT 'genres', genre_name, track_count, avg_popularity, total_streams FROM dim_genres
    UNION SELECT 'countries', country_code, track_count, avg_popularity, total_streams FROM dim_countries
    UNION SELECT 'artists', artist_name_normalized, track_count, avg_popularity, total_streams
    FROM dim_artists WHERE total_streams IS NOT NULL
)
SELECT *, row_number() OVER (
    PARTITION BY listing ORDER BY if(listing = 'artists', total_streams, track_count) DESC, member_name
)::INTEGER AS position
FROM members
QUALIFY position <= 15 OR listing = 'countries'
