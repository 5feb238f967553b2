SELECT source_file, line_no, line, if(count(field_no) = 0, 'bad_shape', 'bad_number') AS reason,
    arg_min(column_name, field_no) FILTER (NOT readable) AS column_name
FROM track_csv_lines
LEFT JOIN csv_fields USING (source_file, line_no, line)
WHERE line_no != 1 AND line != ''
GROUP BY source_file, line_no, line
HAVING bool_and(readable) IS NOT TRUE
