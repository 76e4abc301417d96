WITH answers AS (
    SELECT person_name,
        CASE WHEN http_status = 200 AND json_valid(response) THEN response::JSON END AS body,
        json_extract(body, '$.results[0].profile_path') AS path
    FROM person_search
)
SELECT person_name,
    CASE WHEN json_type(path) = 'VARCHAR'
        THEN 'https://faces.example/w185' || nullif(json_extract_string(path, '$'), '')
    END AS image_url,
    string_split(image_url, '/')[-1] AS file_name,
    json_type(body) IS DISTINCT FROM 'OBJECT' AS failed
FROM answers
