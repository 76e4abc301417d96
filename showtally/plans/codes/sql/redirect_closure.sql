-- Walks hop by hop, and stops before visiting a code twice.
WITH RECURSIVE steps AS (
    SELECT media_code_from AS code, min(media_code_to) AS next_code,
        count(DISTINCT media_code_to) AS target_count
    FROM code_redirect
    WHERE media_code_from IS NOT NULL AND media_code_to IS NOT NULL
    GROUP BY code
), walks AS (
    SELECT [code] AS path FROM steps
    UNION ALL
    SELECT list_append(path, next_code)
    FROM walks
    JOIN steps ON code = path[-1]
    WHERE NOT list_contains(path, next_code)
)
SELECT code AS media_code_from, target_count, path[-1] AS final_code,
    (len(path) - 1)::INT AS hops, path IS NULL AS endless
FROM steps
LEFT JOIN (FROM walks WHERE path[-1] NOT IN (SELECT code FROM steps)) ON code = path[1]
