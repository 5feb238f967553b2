SELECT max(loaded_at) AS latest_load,
    round(coalesce(epoch(TIMESTAMP '2025-12-02' - latest_load) / 3600, 999)::DECIMAL(30, 10), 2)
        ::DECIMAL(12, 2) AS hours_since_load,
    24 AS sla_hours, coalesce(latest_load >= '2025-12-01', false) AS sla_met
FROM dedup_tracks
