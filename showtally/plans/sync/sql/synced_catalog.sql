-- The catalog collections after a sync. New items, whose id is arbitrary, have a null id here.
-- uses: sync_plan, newest_pushes, catalog_records
WITH changes AS (
    FROM sync_plan WHERE feed = 'lineup' AND action IN ('insert', 'update', 'delete')
)
SELECT site_id, slug, item.item_id,
    record.* EXCLUDE (push_id, line_no, slug) REPLACE (
        coalesce(record.episodes, item.episodes) AS episodes,
        coalesce(record.poster, item.poster) AS poster
    ),
    editor_note
FROM changes
JOIN newest_pushes USING (site_id)
JOIN catalog_records AS record USING (push_id, slug)
LEFT JOIN catalog_target AS item USING (site_id, slug)
UNION ALL BY NAME
SELECT * EXCLUDE (previous_rank, is_new, ad_info)
FROM catalog_target ANTI JOIN changes USING (site_id, slug)
