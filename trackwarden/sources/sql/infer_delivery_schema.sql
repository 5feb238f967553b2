SELECT source_file, column_name, count(text) AS value_count,
    CASE WHEN value_count = 0 THEN 'empty' WHEN value_count = count(*) FILTER (is_bigint) THEN 'bigint'
        WHEN value_count = count(*) FILTER (is_double) THEN 'double' ELSE 'string' END AS inferred_type,
    if(declared = 'int', 'bigint', declared) AS declared_type,
    instr('empty bigint double string', inferred_type) > instr('empty bigint double string', declared_type)
        AS drifted
FROM csv_fields
ANTI JOIN (SELECT * FROM track_csv_lines WHERE line_no = 1) USING (source_file, line)
GROUP BY source_file, column_name, declared
