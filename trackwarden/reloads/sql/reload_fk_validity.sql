WITH keys AS (
    SELECT batch_no, unnest(['genre', 'country', 'label']) AS dimension,
        unnest([genre, country, nullif(record_label, '')]) AS member
    FROM staged_rows
    WHERE batch_no IS NOT NULL
), members (dimension, member, known) AS (
    SELECT 'genre', genre_name, true FROM dim_genres
    UNION ALL SELECT 'country', country_code, true FROM dim_countries
    UNION ALL SELECT 'label', label_name, true FROM dim_labels
)
SELECT batch_no, dimension, count(*) AS row_count, count(*) - count(member) AS null_count,
    count(member) - count(known) AS orphan_count,
    count(DISTINCT member) FILTER (known IS NULL) AS orphan_values,
    round((1 - orphan_count / row_count)::DECIMAL(30, 12), 4)::DECIMAL(5, 4) AS valid_ratio,
    100 * orphan_count <= row_count AS passed
FROM keys LEFT JOIN members USING (dimension, member)
GROUP BY batch_no, dimension
