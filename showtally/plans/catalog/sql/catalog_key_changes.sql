-- uses: accepted_entries, padding
WITH entries AS (
    SELECT * REPLACE (trim(title, (FROM padding)) AS title) FROM accepted_entries
)
SELECT later.site_id, later.push_id, earlier.slug AS old_slug, later.slug AS new_slug, later.title,
    CASE left(earlier.slug, 1) || left(later.slug, 1)
        WHEN 'tp' THEN 'gained_code' WHEN 'pt' THEN 'lost_code' ELSE 'changed_code' END AS cause
FROM entries AS later
JOIN entries AS earlier ON earlier.push_id = later.previous_push_id AND earlier.title = later.title
WHERE NOT EXISTS (FROM entries WHERE push_id = earlier.push_id AND slug = later.slug)
    AND NOT EXISTS (FROM entries WHERE push_id = later.push_id AND slug = earlier.slug)
