SELECT table_name, column_name, count(cells.table_name) AS total_rows, count(cell) AS non_null_rows,
    non_null_rows / nullif(total_rows, 0) AS completeness_ratio,
    coalesce(completeness_ratio >= 0.95, true) AS passed
FROM delivered_columns LEFT JOIN delivered_cells AS cells USING (table_name, column_name)
WHERE column_name NOT IN ('loaded_at', 'source_file', 'batch_no')
GROUP BY table_name, column_name
