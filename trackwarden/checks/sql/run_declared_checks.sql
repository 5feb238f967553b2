WITH counted AS (
    SELECT rule_id, cell, count(*) AS occurrences
    FROM check_rules JOIN delivered_cells USING (table_name, column_name)
    WHERE only_explicit IS NULL OR only_explicit = row_explicit
    GROUP BY ALL
), judged AS (
    SELECT rule_id, if(severity = 'error', 'error', 'warn') AS severity,
        if(kind = 'length', length(cell), try_cast(cell AS DOUBLE)) AS tested,
        CASE
            WHEN holds IS NULL THEN NULL
            WHEN kind = 'not_null' THEN if(cell IS NULL, coalesce(occurrences, 0), 0)
            WHEN kind = 'unique' THEN if(cell IS NOT NULL AND occurrences > 1, 1, 0)
            WHEN (kind, holds) IN (('between', 'number'), ('length', 'text'))
                THEN if(tested < min_value OR tested > max_value, occurrences, 0)
            WHEN (kind, holds) = ('accepted_values', 'text')
                THEN if(NOT list_contains(coalesce(allowed_values, []), cell), 1, 0)
        END AS found
    FROM check_rules
    LEFT JOIN delivered_columns USING (table_name, column_name)
    LEFT JOIN counted USING (rule_id)
)
SELECT rule_id, severity, sum(found)::BIGINT AS failures,
    CASE WHEN failures IS NULL THEN 'error' WHEN failures = 0 THEN 'pass'
        ELSE replace(severity, 'error', 'fail') END AS status
FROM judged
GROUP BY rule_id, severity
