-- uses: sync_plan, newest_pushes, catalog_field_values
WITH held AS (
    FROM (SELECT site_id, slug, COLUMNS(* EXCLUDE (site_id, slug))::VARCHAR FROM catalog_target)
    UNPIVOT INCLUDE NULLS (value FOR field_name IN (COLUMNS(* EXCLUDE (site_id, slug))))
), edits AS (
    SELECT site_id, slug, string_agg(field_name, ',' ORDER BY field_name) AS fields
    FROM newest_pushes
    JOIN catalog_field_values AS pushed USING (push_id)
    JOIN held USING (site_id, slug, field_name)
    WHERE pushed.value IS DISTINCT FROM held.value
        AND (pushed.value IS NOT NULL OR field_name NOT IN ('episodes', 'poster'))
    GROUP BY ALL
)
SELECT site_id, slug,
    CASE WHEN action = 'stray' THEN 'stray' WHEN item_id IS NULL THEN 'missing' ELSE 'edited' END
        AS drift,
    coalesce(fields, '') AS edited_fields
FROM sync_plan
LEFT JOIN edits USING (site_id, slug)
WHERE feed = 'lineup'
    AND (action = 'stray' OR action = 'unchanged' AND (item_id IS NULL OR fields IS NOT NULL))
