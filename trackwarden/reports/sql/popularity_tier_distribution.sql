SELECT row_number() OVER (ORDER BY count(*) DESC, popularity_tier)::INTEGER AS position,
    popularity_tier, count(*) AS track_count
FROM dedup_tracks
GROUP BY popularity_tier
