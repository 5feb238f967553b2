WITH results AS (
    SELECT *, status = 'pass' AS passed
    FROM check_history
    WHERE model_name IS NOT NULL AND run_id IS NOT NULL AND created_at IS NOT NULL
    QUALIFY id = max(id) OVER (PARTITION BY model_name, test_name, run_id) AND status != 'skipped'
), stretches AS (
    SELECT *, lead(created_at) OVER in_order AS next_at,
        row_number() OVER in_order
            - row_number() OVER (PARTITION BY model_name, test_name, passed ORDER BY created_at, id)
            AS stretch
    FROM results
    WINDOW in_order AS (PARTITION BY model_name, test_name ORDER BY created_at, id)
)
SELECT model_name, test_name, first(id ORDER BY created_at, id) AS first_id, min(created_at) AS started_at,
    max(created_at) AS last_failed_at, count(*) AS run_count, max(rows_affected)::BIGINT AS max_rows_affected,
    last(next_at ORDER BY created_at, id) AS recovered_at
FROM stretches
WHERE NOT passed
GROUP BY model_name, test_name, stretch
