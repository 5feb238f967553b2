WITH documents AS (
    SELECT file_path, stored_at, if(json_valid(body), body, 'null')::JSON AS document FROM run_results
), results AS (
    SELECT file_path, stored_at, document ->> '$.metadata.invocation_id' AS invocation_id,
        unnest(document -> '$.results[*]') AS result,
        generate_subscripts(json_extract(document, '$.results[*]'), 1) AS position
    FROM documents
    WHERE list_distinct(json_type(document, '$.results[*]')) = ['OBJECT']
)
SELECT file_path, stored_at, invocation_id, position,
    string_split(result ->> 'unique_id', '.')[-1] AS check_name,
    coalesce(result ->> 'status', 'unknown') AS status,
    CASE WHEN regexp_full_match(json_extract(result, 'failures')::VARCHAR, '-?[0-9]+(\.0+)?')
        THEN try_cast(result ->> 'failures' AS BIGINT) END AS failures,
    try_cast(json_extract(result, 'execution_time')::VARCHAR AS DOUBLE) AS execution_time
FROM results
WHERE starts_with(result ->> 'unique_id', 'test.')
