-- uses: works, title_metadata
WITH codes AS (
    SELECT title, count(DISTINCT media_code) AS code_count,
        count(DISTINCT media_code) FILTER (titles > 1) AS shared_codes
    FROM (SELECT *, count(DISTINCT title) OVER (PARTITION BY media_code) AS titles FROM works)
    GROUP BY title
)
SELECT title, code_count, variant_count, shared_codes
FROM codes
JOIN (SELECT title, count(*) AS variant_count FROM title_metadata GROUP BY title) USING (title)
WHERE code_count > 1 OR variant_count > 1 OR shared_codes > 0
