-- uses: title_cast, padding
SELECT entry.person_name, coalesce(image_url, '') <> '' AS resolved,
    min(credit.person_name) AS likely_name
FROM (
    SELECT *, lower(trim(person_name, (FROM padding))) AS folded
    FROM image_cache ANTI JOIN title_cast USING (person_name)
) AS entry
LEFT JOIN title_cast AS credit ON lower(credit.person_name) = folded
GROUP BY ALL
