SELECT md5(first_day::VARCHAR) AS date_sk, first_day AS date_month_start,
    year(first_day)::INTEGER AS year, month(first_day)::INTEGER AS month,
    quarter(first_day)::INTEGER AS quarter,
    rpad(strftime(first_day, '%B'), 9, ' ') AS month_name, strftime(first_day, '%b') AS month_name_short,
    'Q' || quarter AS quarter_name, strftime(first_day, '%Y-%m') AS year_month,
    if(year < 2020, '2015-2019', '2020s') AS decade, if(quarter < 3, 'H1', 'H2') AS half_year,
    CASE
        WHEN month IN (12, 1, 2) THEN 'Winter'
        WHEN month IN (3, 4, 5) THEN 'Spring'
        WHEN month IN (6, 7, 8) THEN 'Summer'
        ELSE 'Fall'
    END AS season,
    year = 2025 AS is_current_year, day(last_day(first_day))::INTEGER AS days_in_month
FROM (SELECT range::DATE AS first_day FROM range(DATE '2015-01-01', DATE '2026-01-01', INTERVAL 1 MONTH))
