-- uses: padding
WITH pieces AS (
    SELECT site_id, slug, unnest(names) AS piece, generate_subscripts(names, 1) AS place
    FROM (SELECT *, regexp_split_to_array(cast_names, '[,|]') AS names FROM catalog_target)
    WHERE status = 'onair'
), billed AS (
    SELECT site_id, slug, trim(piece, (FROM padding)) AS person_name, min(place) AS place
    FROM pieces
    GROUP BY 1, 2, 3
)
SELECT site_id, slug, person_name,
    row_number() OVER (PARTITION BY site_id, slug ORDER BY place)::INT AS billing,
    nullif(image_url, '') AS image_url
FROM billed
LEFT JOIN image_cache USING (person_name)
WHERE person_name <> ''
