WITH breaches AS (
    SELECT job_name, count(*) AS observations
    FROM (
        SELECT *, sum(sla_met::INTEGER) OVER (PARTITION BY job_name ORDER BY created_at, id) AS met_so_far
        FROM sla_history
    )
    WHERE NOT sla_met
    GROUP BY job_name, met_so_far
), timed AS (
    SELECT *, CASE WHEN regexp_full_match(expected_completion_time, '([01][0-9]|2[0-3])(:[0-5][0-9]){2}')
        THEN floor(
            (epoch_us(actual_completion_time::TIME) - epoch_us(expected_completion_time::TIME)) / 60e6
        )::BIGINT END AS deviation
    FROM sla_history
)
SELECT job_name, count(*) FILTER (sla_met) AS met_count, count(*) FILTER (NOT sla_met) AS missed_count,
    count(*) - count(sla_met) AS unknown_count, avg(sla_met::INTEGER) AS compliance,
    (SELECT coalesce(max(observations), 0) FROM breaches WHERE job_name = timed.job_name) AS longest_breach,
    max(epoch_us(created_at) - epoch_us(actual_completion_time)) / 3600e6 AS max_hours_stale,
    max(deviation) AS max_deviation_minutes,
    count(DISTINCT actual_completion_time) FILTER (deviation > 0) AS late_loads
FROM timed
GROUP BY job_name
