SELECT row_number() OVER (ORDER BY severity, count(*) DESC, kind, column_name)::INTEGER AS position,
    kind, column_name, if(kind = 'not_null', 'NULL Check', 'Expectation') AS test_type,
    upper(severity) AS severity, count(*) AS failed_records,
    coalesce(array_to_string(min(track_id[:25], 3) FILTER (track_id != ''), ', '), '') AS samples
FROM store_source_failures
GROUP BY kind, column_name, store_source_failures.severity
