-- How many values of each key that dirty data can repeat occur more than once.
SELECT
    (SELECT count(*) FROM (SELECT 1 FROM dedup_tracks GROUP BY track_key HAVING count(*) > 1)) AS track_keys,
    (SELECT count(*) FROM (SELECT 1 FROM parse_artists GROUP BY artist_id HAVING count(*) > 1)) AS artist_ids,
    (SELECT count(*) FROM (SELECT 1 FROM fct_streaming_metrics GROUP BY metric_sk HAVING count(*) > 1))
        AS metric_keys
