WITH days AS (
    SELECT DISTINCT table_name, metric_name, run_timestamp::DATE AS run_day FROM settled_metric_values
), nearby AS (
    SELECT days.*, metric_value, run_day - run_timestamp::DATE AS age
    FROM days JOIN settled_metric_values USING (table_name, metric_name)
    WHERE age BETWEEN 0 AND 6
)
SELECT table_name, metric_name, run_day, count(*) FILTER (age = 0) AS run_count,
    avg(metric_value) FILTER (age = 0) AS mean_value, min(metric_value) FILTER (age = 0) AS min_value,
    max(metric_value) FILTER (age = 0) AS max_value, avg(metric_value) FILTER (age = 1) AS previous_mean,
    avg(metric_value) AS week_mean
FROM nearby
GROUP BY ALL
