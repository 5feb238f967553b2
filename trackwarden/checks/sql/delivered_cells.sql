-- Every value of the two raw tables as text, with NaN as null.
SELECT table_name, column_name, row_explicit, if(holds = 'number', nullif(cell, 'nan'), cell) AS cell
FROM (SELECT table_name, explicit AS row_explicit, COLUMNS(* EXCLUDE table_name)::VARCHAR FROM delivered_rows)
    UNPIVOT INCLUDE NULLS (cell FOR column_name IN (COLUMNS(* EXCLUDE (table_name, row_explicit))))
JOIN delivered_columns USING (table_name, column_name)
